import os
from datetime import date
from pathlib import Path

import pytest

from termheft.sources.tables import INPUT_SCHEMAS, create_literal_df
from termheft.streaming import counts, scoring
from tests.odd_tables import timestamp_at
from tests.support import collect_sorted

FIRST_ARRIVAL = ("first", "desk", timestamp_at(1), timestamp_at(2), "cat cat dog emu")
SECOND_ARRIVAL = ("second", "desk", timestamp_at(3), timestamp_at(4), "dog emu emu emu")
LATE_ARRIVAL = ("late", "desk", timestamp_at(1), timestamp_at(99), "cat")


def run_with_restart(job, tmp_path, schema, *batches):
    """Fail the job after its first batch is written but before Spark commits it, then restart."""
    input_dir = tmp_path / "inbox"
    for batch_index, batch in enumerate(batches):
        create_literal_df(job.spark, batch, schema).write.mode("append").parquet(
            str(input_dir)
        )
        stream_df = job.spark.readStream.schema(schema).parquet(str(input_dir))
        if batch_index == 0:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(job, "store", fail_after_store(job.store))
                with pytest.raises(Exception, match="stopped by the test"):
                    job.start(stream_df, availableNow=True).awaitTermination()
        job.start(stream_df, availableNow=True).awaitTermination()
    return job.result()


def fail_after_store(store):
    def store_and_fail(*args):
        store(*args)
        raise RuntimeError("stopped by the test")

    return store_and_fail


@pytest.fixture
def base(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def weights(spark):
    return create_literal_df(
        spark, [("cat", 2.0), ("dog", 4.0)], "term string, idf double"
    )


@pytest.fixture
def deliver(tmp_path):
    """Return a job runner that delivers the first document three times, once in a later batch."""
    batches = [FIRST_ARRIVAL, FIRST_ARRIVAL], [
        SECOND_ARRIVAL,
        FIRST_ARRIVAL,
        LATE_ARRIVAL,
    ]
    return lambda job: run_with_restart(
        job, tmp_path, INPUT_SCHEMAS["arrivals"], *batches
    )


def test_scores_are_appended_exactly_once(spark, base, weights, deliver):
    assert collect_sorted(deliver(scoring.ScoringJob(spark, base, weights))) == [
        ("first", "cat", 1.0),
        ("first", "dog", 1.0),
        ("late", "cat", 2.0),
        ("second", "dog", 1.0),
    ]


def test_alerts_require_all_search_terms(spark, base, weights, deliver):
    searches_df = create_literal_df(
        spark, [(1, "CAT emu"), (2, "the")], INPUT_SCHEMAS["searches"]
    )
    job = scoring.SearchAlertsJob(spark, base, searches_df, weights)
    assert collect_sorted(deliver(job)) == [(1, "first", 1.0)]


def test_unknown_terms_are_counted_exactly_once(spark, base, weights, deliver):
    unknown_terms = (
        deliver(scoring.UnknownTermsJob(spark, base, weights)).toArrow().to_pylist()
    )
    assert unknown_terms == [
        dict(
            term="emu",
            cf=4,
            df=2,
            first_seen=timestamp_at(2),
            last_seen=timestamp_at(4),
        )
    ]


def test_weight_updates_use_final_corpus_size(spark, base, deliver):
    actual = collect_sorted(
        deliver(scoring.WeightUpdateJob(spark, base)), "term", "mass", "n_docs"
    )
    assert actual == [("cat", 1.5, 3), ("dog", 0.5, 3), ("emu", 1.0, 3)]


def test_daily_rankings_exclude_late_documents(spark, base, deliver):
    day = date(2025, 3, 1)
    actual = collect_sorted(deliver(counts.DailyTopTermsJob(spark, base, top_n=2)))
    assert actual == [(day, 1, "emu", 4, 2), (day, 2, "cat", 2, 1)]


def test_late_documents_are_written_to_side_output(spark, base, deliver):
    assert collect_sorted(
        deliver(counts.LateDocumentsJob(spark, base)), "doc_id", "text"
    ) == [("late", "cat")]


def test_unranked_term_can_enter_top_n_in_later_batch(spark, tmp_path, base):
    batches = [("d", "x x x y y z"), ("idle", "w")], [("d", "z z"), ("d", "z")]
    job = counts.TopTermsJob(spark, base, top_n=2)
    actual = collect_sorted(
        run_with_restart(job, tmp_path, "doc_id string, text string", *batches)
    )
    assert actual == [("d", 1, "z", 4), ("d", 2, "x", 3), ("idle", 1, "w", 1)]


def test_out_of_order_cdc_events_do_not_revert_updates_or_deletes(
    spark, tmp_path, base
):
    def make_change(change_id, doc_id, hour, text):
        return (
            change_id,
            doc_id,
            timestamp_at(hour),
            timestamp_at(change_id),
            text is None,
            text,
        )

    batches = (
        [
            make_change(1, "edited", 9, "new"),
            make_change(2, "deleted", 9, None),
            make_change(3, "gone", 1, "x"),
        ],
        [
            make_change(4, "edited", 1, "old"),
            make_change(5, "deleted", 1, "old"),
            make_change(6, "gone", 2, None),
        ],
    )
    job = counts.CdcTopTermsJob(spark, base)
    actual = collect_sorted(
        run_with_restart(job, tmp_path, INPUT_SCHEMAS["doc_changes"], *batches)
    )
    assert actual == [("edited", 1, "new", 1, 1)]
