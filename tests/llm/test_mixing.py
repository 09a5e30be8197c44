import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, lit

from termheft.llm.mixing import round_robin_weights, mix_sources, named_weights
from termheft.llm.prefix_scan import with_prefix_sums
from termheft.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_docs_with_source_df(spark, docs):
    return create_literal_df(spark, docs, "doc_id long, text string, source string")


def test_prefix_sums_accumulate_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        sums_df = with_prefix_sums(
            spark.range(500), [desc("id")], {"n": lit(1), "sum": col("id")}
        )
        assert collect_sorted(sums_df) == [
            (i, 499 - i, sum(range(i + 1, 500))) for i in range(500)
        ]


def test_each_source_is_sampled_to_within_one_document_of_capped_target(spark):
    rng = random.Random(0)
    doc_counts = {
        "B": 2,
        "a": 300,
        "b": 40,
        "z": 25,
        "\uffff": 60,
        "\U00010000": 3,
        None: 70,
    }
    docs = [
        (source, "w " * rng.randint(1, 40))
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    docs += [("b", text) for text in EDGE_CASE_TEXTS] + [("blank", None)]
    docs = [(doc_id, text, source) for doc_id, (source, text) in enumerate(docs)]
    docs += [docs[5], docs[5], (None, "no id", "a")]
    with settings(spark, NO_COALESCE_SETTINGS):
        report_df = mix_sources(
            make_docs_with_source_df(spark, docs), round_robin_weights([5, 2, 1])
        ).report()
    reordered_mix = mix_sources(
        make_docs_with_source_df(spark, docs[::-1]).repartition(3),
        round_robin_weights([5, 2, 1]),
    )
    assert collect_sorted(report_df) == collect_sorted(reordered_mix.report())
    assert "Python" not in get_physical_plan(
        report_df
    ) and "Arrow" not in get_physical_plan(report_df)

    sizes = defaultdict(list)
    for _, text, source in docs:
        sizes[source].append(len(brute_force.WORD_PATTERN.findall(text or "")))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    weights = dict(zip([*sorted(set(sizes) - {None}), None], [5, 2, 1] * 3))
    targets = brute_force.compute_mix_targets(totals, weights, sum(totals.values()))
    sampled_words = Counter()
    report_rows = report_df.collect()
    assert len(report_rows) == len(docs)
    for row in report_rows:
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert row.source_size == totals[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert sampled_words["B"] == targets["B"] == 3 * totals["B"]
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(doc_sizes)
        for source, doc_sizes in sizes.items()
    )


def test_sources_are_interleaved_in_proportion_to_weights(spark):
    docs = [(i, "four words each time", "abc"[i % 3]) for i in range(300)]
    df = with_conflicting_columns(
        make_docs_with_source_df(spark, docs), "size", "identity", "serial", "weight"
    )
    mixed_df = mix_sources(df, named_weights({"a": 3, "b": 1}), share=0.8).documents()
    assert mixed_df.dtypes == df.dtypes
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(mixed_df).count("hashpartitioning(") == 2
    sampled_rows = mixed_df.collect()
    assert Counter(row.source for row in sampled_rows) == {"a": 180, "b": 60}
    for start in range(0, 240, 20):
        assert Counter(row.source for row in sampled_rows[start : start + 20]) == {
            "a": 15,
            "b": 5,
        }
    first_epoch = [row.doc_id for row in sampled_rows if row.source == "a"][:100]
    assert sorted(first_epoch) == list(range(0, 300, 3)) != first_epoch


def test_hot_key_is_salted_without_losing_sampled_rows(spark, monkeypatch):
    docs = [(0, "the same row", "a")] * 100 + [
        (i, "another row", "b") for i in range(1, 201)
    ]
    df = make_docs_with_source_df(spark, docs)
    # createDataFrame would use Arrow or an RDD, and this code path must not depend on either.
    monkeypatch.setattr(spark, "createDataFrame", None)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mix = mix_sources(df, round_robin_weights([5, 2]))
        mixed_df = mix.documents()
        assert "key_salt" in get_physical_plan(mixed_df)
        expected_counts_df = (
            mix.report().filter("copies > 0").groupBy("doc_id").sum("copies")
        )
        assert collect_sorted(mixed_df.groupBy("doc_id").count()) == collect_sorted(
            expected_counts_df
        )
    assert mixed_df.dtypes == df.dtypes


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, docs):
    mix = mix_sources(make_docs_with_source_df(spark, docs), round_robin_weights([1]))
    assert mix.documents().isEmpty()
    assert collect_sorted(mix.report(), "target", "taken") == [(0.0, 0)] * len(docs)
