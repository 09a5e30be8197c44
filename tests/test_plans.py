"""Tests for the physical plan properties that performance at scale depends on."""

import re

from termheft.operators import audit
from termheft.operators.counting import count_whole_documents
from termheft.queries import inputs, weights
from termheft.sources.relations import TF
from termheft.sources.tables import read_input
from tests.support import get_physical_plan


def test_scoring_uses_no_python_udfs_or_cross_joins(golden):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(golden.scores)
    )


def test_rankings_apply_window_group_limit_before_shuffle(golden):
    for ranking in (golden.top_terms(), golden.keywords()):
        plan = get_physical_plan(ranking)
        assert re.search(
            r"Exchange hashpartitioning\(doc_id.*\n.*WindowGroupLimit.*Partial", plan
        )


def test_count_whole_documents_avoids_shuffle_and_tokenizes_once(spark, data_root):
    docs = read_input(spark, str(data_root / "sf0.001"), "documents")
    plan = get_physical_plan(count_whole_documents(docs))
    assert "Exchange" not in plan
    assert plan.count("sort_array") == 1


def test_counting_and_ranking_share_one_shuffle(spark, data_root):
    plan = get_physical_plan(
        weights.top_terms_by_count(spark, str(data_root / "sf0.1"))
    )
    assert plan.count("Exchange") == 1


def test_scan_prunes_unused_columns(spark, data_root):
    plan = get_physical_plan(weights.tokenize(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<doc_id:string,line:string>" in plan


def test_file_name_filter_is_pushed_down_to_scan(spark, data_root):
    tf_df = inputs.read_archived_relation(
        spark, str(data_root / "sf0.001"), "tf_lines", TF
    )
    assert "StringStartsWith(file_name,part-)" in get_physical_plan(
        audit.check_tf_sums(tf_df)
    )
