"""Test the shuffle volume of jobs when no table is small enough to broadcast."""

import json
import random
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termheft import TermMatrix
from termheft.models import axes, clusters, mixtures, sparse
from termheft.operators import similarity, summaries
from termheft.plans import products
from termheft.streaming import backfill, counts
from tests.brute_force import Corpus
from tests.support import assert_tables_equal, documents, collect_sorted, settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.termheft.blockRows": "8000",
}

# Synthetic corpus: twenty subjects with twenty documents each.
SUBJECTS = {f"d{n:03d}": f"s{n % 20}" for n in range(400)}
LINES = [
    (
        doc_id,
        " ".join(
            f"{subject}w{n}" for n in random.Random(doc_id).choices(range(150), k=250)
        ),
    )
    for doc_id, subject in SUBJECTS.items()
]
N_CELLS = sum(len(set(text.split())) for _, text in LINES)


@pytest.fixture
def matrix(spark):
    return TermMatrix.from_lines(documents(spark, *LINES))


@pytest.fixture
def traffic(spark, tmp_path_factory):
    """Return a context manager that collects I/O metrics from the Spark event log.

    `rows` counts shuffle records written, `listings` counts file-listing events, and `bytes`
    is the total of shuffle, disk spill and output bytes.
    """

    @contextmanager
    def record_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = Counter()
        jvm, context = spark._jvm, spark._jsc.sc()
        log_conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(60_000)
        context.addSparkListener(listener)
        try:
            with settings(spark, NO_BROADCAST_SETTINGS):
                yield metrics
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        with open(log_dir / "events", encoding="utf-8") as events:
            for event in map(json.loads, events):
                task_metrics = event.get("Task Metrics", {})
                shuffle_metrics = task_metrics.get("Shuffle Write Metrics", {})
                metrics["rows"] += shuffle_metrics.get("Shuffle Records Written", 0)
                metrics["bytes"] += shuffle_metrics.get("Shuffle Bytes Written", 0)
                metrics["bytes"] += task_metrics.get("Disk Bytes Spilled", 0)
                metrics["bytes"] += task_metrics.get("Output Metrics", {}).get(
                    "Bytes Written", 0
                )
                description = event.get("Properties", {}).get(
                    "spark.job.description", ""
                )
                metrics["listings"] += description.startswith("Listing leaf files")
        assert metrics["rows"] > 0

    return record_metrics


def test_topic_iterations_do_not_shuffle_matrix(matrix, traffic):
    with traffic() as metrics:
        mixtures_df = mixtures.fit_topics(matrix, n_topics=4, passes=3).mixes
    assert metrics["rows"] < N_CELLS
    assert_tables_equal(
        mixtures_df.groupBy("doc_id").agg(F.sum("share")), [(x, 1.0) for x in SUBJECTS]
    )


def test_topics_are_independent_of_block_partitioning(spark, matrix):
    def fit_topic_shares() -> list[float]:
        mixtures_df = mixtures.fit_topics(
            matrix, n_topics=4, passes=2, block_cells=9000
        ).mixes
        return [share for _, _, share in collect_sorted(mixtures_df)]

    with settings(spark, NO_BROADCAST_SETTINGS):
        no_broadcast_shares = fit_topic_shares()
    assert no_broadcast_shares == pytest.approx(fit_topic_shares(), abs=1e-3)


def test_only_large_matrices_use_single_precision_estimates(spark, matrix):
    with settings(spark, {"spark.termheft.minTaskBytes": "1000"}):
        assert sparse.UnitVectors.of(matrix).entries.precision == "double"
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert sparse.UnitVectors.of(matrix).entries.precision == "float"


def test_neighbor_search_does_not_shuffle_a_row_per_term_match(matrix, traffic):
    with traffic() as metrics:
        neighbors = similarity.nearest_neighbors(matrix).toArrow()
    assert metrics["rows"] < 2 * N_CELLS
    assert_tables_equal(neighbors, Corpus(LINES).neighbors(5))


def test_clustering_iterations_do_not_shuffle_matrix(matrix, traffic):
    with traffic() as metrics:
        members = collect_sorted(clusters.cluster_documents(matrix, k=4).members)
    assert metrics["rows"] < N_CELLS
    vectors = Corpus(LINES).vectors
    centroids = [
        sum(vectors[x] for x, label, _ in members if label == cluster_id)
        for cluster_id in range(4)
    ]
    cosines = [
        vectors[x] @ centroids[n] / (centroids[n] @ centroids[n]) ** 0.5
        for x, n, _ in members
    ]
    assert [row[0] for row in members] == list(SUBJECTS)
    assert [row[2] for row in members] == pytest.approx(cosines, rel=1e-9)


def test_replay_does_not_trigger_file_listing_jobs(spark, traffic, tmp_path):
    files_df = spark.range(120).selectExpr(
        "concat('folder', id % 40, '/', id, '.txt') AS file_path",
        "timestamp_seconds(id) AS modified_at",
        "binary('word') AS file_bytes",
    )
    job = counts.TermCountsJob(spark, str(tmp_path))
    with traffic() as metrics:
        backfill.replay_files(files_df, job, n_batches=2)
    assert metrics["listings"] == 0
    assert_tables_equal(job.result(), [(f"{n}.txt", "word", 1, 1) for n in range(120)])


def test_latent_axis_iterations_do_not_shuffle_cells_or_basis_rows(matrix, traffic):
    with traffic() as metrics:
        model = axes.fit_latent_axes(matrix, n_axes=3)
    assert metrics["rows"] < N_CELLS / 3
    squared_norms_df = model.loadings.groupBy("axis").agg(F.sum(col("loading") ** 2))
    assert_tables_equal(squared_norms_df, [(1, 1.0), (2, 1.0), (3, 1.0)])


def test_summary_selection_does_not_reshuffle_lines(spark, traffic):
    docs_df = documents(spark, *LINES, *[("long", text) for _, text in LINES[:60]])
    with traffic() as metrics:
        summary_lines = summaries.select_summary_lines(docs_df).toArrow()
    assert metrics["rows"] < 2.5 * N_CELLS
    assert len(summary_lines) == len(LINES) + 3
    assert_tables_equal(summary_lines, summaries.select_summary_lines(docs_df))


def test_pair_verification_does_not_shuffle_a_row_per_shared_term(matrix, traffic):
    with traffic() as metrics:
        pairs = similarity.find_similar_pairs(matrix).toArrow()
    assert metrics["rows"] < 2 * N_CELLS
    cosines = Corpus(LINES).cosines().items()
    assert_tables_equal(
        pairs, [(a, b, x) for (a, b), x in cosines if a < b and round(x, 9) >= 0.5]
    )


def test_pair_search_disk_usage_scales_linearly_with_corpus_size(spark, traffic):
    def measure_bytes_written(n_docs: int) -> int:
        # The synthetic vocabulary is small enough that every document has candidates in every block.
        lines = [
            (
                f"d{n:04d}",
                " ".join(f"w{x}" for x in random.Random(n).sample(range(200), 20)),
            )
            for n in range(n_docs)
        ]
        lines += [(f"near-{doc_id}", f"{text} w0") for doc_id, text in lines[::10]]
        matrix = TermMatrix.from_lines(documents(spark, *lines))
        with traffic() as metrics:
            pairs = similarity.find_similar_pairs(matrix).toArrow()
        cosines = Corpus(lines).cosines().items()
        assert_tables_equal(
            pairs, [(a, b, x) for (a, b), x in cosines if a < b and round(x, 9) >= 0.5]
        )
        return metrics["bytes"]

    assert measure_bytes_written(1200) < 4 * measure_bytes_written(300)


def test_pairs_without_exact_duplicates_are_not_shuffled(spark, traffic):
    # Synthetic corpus: 200 mutually similar near-duplicates, plus an unrelated exact-duplicate pair.
    lines = [(f"near{n:03d}", "one two three " * 5 + f"own{n}") for n in range(200)]
    lines += [("twin", LINES[0][1]), *LINES[:200]]
    matrix = TermMatrix.from_lines(documents(spark, *lines))
    with traffic() as metrics:
        pairs = similarity.find_similar_pairs(matrix).toArrow()
    cosines = Corpus(lines).cosines().items()
    assert_tables_equal(
        pairs, [(a, b, x) for (a, b), x in cosines if a < b and round(x, 9) >= 0.5]
    )
    with traffic() as baseline_metrics:
        assert similarity.find_similar_pairs(TermMatrix(matrix.cells), 1.0).count() == 1
    assert metrics["rows"] - baseline_metrics["rows"] < len(pairs) / 10


def test_publish_vectors_computes_weights_once(matrix, traffic, tmp_path):
    with traffic() as metrics:
        vectors_df = products.publish_vectors(matrix, str(tmp_path))
    assert metrics["rows"] < 2 * N_CELLS
    squared_norms_df = vectors_df.groupBy("doc_id").agg(F.sum(col("weight") ** 2))
    assert_tables_equal(squared_norms_df, [(x, 1.0) for x in SUBJECTS])
