import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from termheft.plans.incremental import IncrementalTermStats, CountStore, WeightStore
from termheft.plans.ledger import N_SHARDS, AggregateTable, VersionedStore, UpsertTable
from termheft.sources.tables import create_literal_df
from tests.brute_force import Corpus
from tests.odd_tables import timestamp_at, generate_documents
from tests.support import assert_tables_equal, documents, collect_sorted

TABLES = {
    "sums": AggregateTable("doc_id string, n bigint", ["doc_id"], {"n": F.sum}),
    "latest": UpsertTable("doc_id string, n bigint", payload="n"),
}


def commit(store, batch_id, *rows):
    df = create_literal_df(store.spark, rows, "doc_id string, n bigint")
    return store.commit(batch_id, lambda: dict.fromkeys(TABLES, df))


def make_changes_df(spark, *changes):
    """Build a changes DataFrame from `(change_id, doc_id, hour, text)`. Null text marks a delete."""
    return create_literal_df(
        spark,
        [
            (change_id, doc_id, timestamp_at(hour), text is None, text)
            for change_id, doc_id, hour, text in changes
        ],
        "change_id bigint, doc_id string, changed_at timestamp, removed boolean, text string",
    )


def compute_expected_weights(lines):
    corpus = Corpus(lines)
    n_docs = len(corpus.counts)
    return [
        (t, corpus.df[t], corpus.mass[t], n_docs, corpus.idf[t]) for t in corpus.terms
    ]


@pytest.mark.parametrize("compact_after", [2, 100])
def test_batches_aggregate_and_upsert_exactly_once(spark, tmp_path, compact_after):
    store = VersionedStore(spark, str(tmp_path), TABLES, compact_after)
    assert collect_sorted(store.read("sums")) == []
    assert commit(store, "first/1: a-b", ("a", 1), ("b", 2), ("c", 3))
    assert commit(store, "second", ("a", 10), ("b", None))
    assert commit(store, "third")
    assert commit(store, "fourth", ("c", None), ("d", 4))
    assert not commit(store, "first/1: a-b", ("a", 1000))
    assert collect_sorted(store.read("sums")) == [
        ("a", 11),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    assert collect_sorted(store.read("latest")) == [("a", 10), ("d", 4)]
    assert not store.superseded()


def test_compaction_rewrites_shards_round_robin(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path), TABLES, compact_after=2)
    commit(store, "load", *((f"d{i}", 1) for i in range(800)))
    for batch in range(N_SHARDS):
        assert not store.superseded()
        commit(
            store,
            f"edit {batch}",
            *((f"d{20 * batch + i}", i or None) for i in range(20)),
        )

    edits = {f"d{i}": i % 20 for i in range(20 * N_SHARDS)}
    doc_ids = sorted(f"d{i}" for i in range(800))
    assert collect_sorted(store.read("sums")) == [
        (d, 1 + edits.get(d, 0)) for d in doc_ids
    ]
    assert collect_sorted(store.read("latest")) == [
        (d, edits.get(d, 1)) for d in doc_ids if edits.get(d, 1)
    ]
    rows_by_version = (
        spark.read.parquet(str(tmp_path / "sums"))
        .filter("version > 0")
        .groupBy("version")
    )
    assert max(collect_sorted(rows_by_version.count(), "count")) < (100,)
    active_files = store.read("sums").inputFiles()
    assert len(store.superseded()) == 2 * len(TABLES)
    assert not any(
        f"{directory}/" in path
        for directory in store.superseded()
        for path in active_files
    )


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_single_document_change_prunes_counts_scan(spark, tmp_path, monkeypatch):
    store = WeightStore(spark, str(tmp_path))
    text_expr = "array_join(sequence(id % 50, id % 50 + 99), ' ') AS text"
    store.load(spark.range(5000).selectExpr("string(id) AS doc_id", text_expr))
    captured_dfs = {}
    original_read = store.ledger.read
    monkeypatch.setattr(
        store.ledger,
        "read",
        lambda name, **kwargs: captured_dfs.setdefault(
            name, original_read(name, **kwargs)
        ),
    )

    store.apply("monday", make_changes_df(spark, (1, "17", 1, "new")))

    assert 100 <= count_scanned_rows(captured_dfs["counts"]) < 500_000 / 10
    assert collect_sorted(store.weights().filter("term in ('17', 'new')"), "df") == [
        (1,),
        (1799,),
    ]


def test_partially_written_batch_is_not_visible(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path), TABLES)
    commit(store, "first", ("a", 1))
    valid_df = spark.range(1).select(lit("a").alias("doc_id"), lit(5).alias("n"))
    failing_df = valid_df.withColumn("n", raise_error("stopped by the test"))
    with pytest.raises(Exception, match="stopped by the test"):
        store.commit("second", lambda: {"sums": valid_df, "latest": failing_df})
    assert collect_sorted(store.read("sums")) == [("a", 1)]
    assert commit(store, "second", ("a", 5))
    assert collect_sorted(store.read("sums")) == [("a", 6)]


def test_incremental_stats_match_full_recompute(spark, tmp_path):
    lines = generate_documents(12)
    stats = IncrementalTermStats(spark, str(tmp_path))
    assert stats.weights().isEmpty()
    assert stats.add_lines("old", documents(spark, *lines[:8]))
    assert stats.add_documents("new", documents(spark, *lines[8:]))
    reopened = IncrementalTermStats(spark, str(tmp_path))
    assert not reopened.add_documents("new", documents(spark, *lines[8:]))
    assert_tables_equal(reopened.weights(), compute_expected_weights(lines))


def test_stale_and_duplicate_changes_are_ignored(spark, tmp_path):
    store = WeightStore(spark, str(tmp_path))
    store.load(
        documents(spark, ("kept", "x y y"), ("edited", "x gone"), ("deleted", "x lost"))
    )
    newer_df = make_changes_df(
        spark, (1, "edited", 9, "z z y"), (2, "deleted", 9, None), (3, "new", 9, "x")
    )
    stale_df = make_changes_df(
        spark, (4, "edited", 1, "stale"), (5, "deleted", 1, "stale")
    )
    assert store.apply("monday", newer_df)
    assert not store.apply("monday", newer_df)
    assert store.apply("tuesday", stale_df.union(newer_df))

    expected_docs = [("kept", "x y y"), ("edited", "z z y"), ("new", "x")]
    assert_tables_equal(
        store.counts(), [row[:3] for row in Corpus(expected_docs).result()]
    )
    assert collect_sorted(store.totals()) == [("edited", 3), ("kept", 3), ("new", 1)]
    assert_tables_equal(store.weights(), compute_expected_weights(expected_docs))


def test_initial_load_after_changes_raises(spark, tmp_path):
    store = CountStore(spark, str(tmp_path))
    store.apply("monday", make_changes_df(spark, (1, "d", 1, "new")))
    with pytest.raises(ValueError, match="before changes"):
        store.load(documents(spark, ("d", "old")))
