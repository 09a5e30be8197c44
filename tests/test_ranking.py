from itertools import accumulate

from pyspark.sql.functions import col, desc

from termheft.operators.ranking import (
    top_k_by_score,
    global_top_k,
    with_global_row_number,
    top_k,
)
from termheft.operators.vocabulary import build_posting_blocks
from termheft.sources.tables import create_literal_df
from tests.support import collect_sorted, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_ranking_ignores_floating_point_noise(spark):
    scores = [("g", "b", 0.1 + 0.2), ("g", "a", 0.3), ("g", "c", 0.300000002)]
    df = create_literal_df(spark, scores, "group string, name string, score double")
    assert collect_sorted(
        top_k_by_score(df, 2, ["group"], "score", "name"), "rank", "name"
    ) == [(1, "c"), (2, "a")]


def test_top_k_is_exact_for_large_k(spark):
    df = spark.range(9000, numPartitions=3).withColumn("group", col("id") % 2)
    ranked_df = top_k(df, 1200, ["group"], ["id"])
    assert collect_sorted(ranked_df) == [(n, n % 2, n // 2 + 1) for n in range(2400)]


def test_global_top_k_returns_ranked_rows(spark):
    assert collect_sorted(global_top_k(spark.range(50), 2, [desc("id")])) == [
        (1, 49),
        (2, 48),
    ]
    assert global_top_k(spark.range(50), -1, ["id"]).isEmpty()


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_global_row_number(
            spark.range(500), [desc("id")], weight="id"
        )
    assert len(numbered_df.inputFiles()) > 1
    descending_ids = range(499, -1, -1)
    expected = list(zip(range(500), descending_ids, accumulate(descending_ids)))
    assert collect_sorted(numbered_df, "position", "id", "running") == expected


def test_hot_term_posting_list_is_split_into_ordered_blocks(spark):
    postings = [("hot", f"d{n:03d}", n) for n in range(205)] + [("cold", "d007", 1)]
    df = create_literal_df(
        spark, reversed(postings), "term string, doc_id string, f bigint"
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        blocks = collect_sorted(build_posting_blocks(df, block_size=100))
    spans = [range(100), range(100, 200), range(200, 205)]
    assert blocks == [("cold", 0, 1, ["d007"], [1])] + [
        ("hot", block, 205, [f"d{n:03d}" for n in span], list(span))
        for block, span in enumerate(spans)
    ]
