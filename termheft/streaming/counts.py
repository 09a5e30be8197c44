"""Streaming jobs that maintain term counts and top-term rankings."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit, unix_micros

from termheft.functions.scalars import MICROS_PER_DAY, utc_day
from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.changes import (
    get_latest_changes,
    filter_newer_changes,
    count_upserted_documents,
)
from termheft.operators.counting import count_lines, count_whole_documents
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import most_frequent_terms, top_k
from termheft.plans.incremental import REVISIONS_TABLE
from termheft.plans.ledger import (
    AggregateTable,
    VersionedStore,
    UpsertTable,
    with_tombstones,
)
from termheft.sources.relations import DEFAULT_TOP_N
from termheft.sources.scratch import materialize
from termheft.streaming.runner import AppendJob, StreamJob, deduplicate_documents

LIVE_COUNT_TABLES = {
    "counts": AggregateTable(
        "doc_id string, term string, f bigint", ["doc_id", "term"], {"f": F.sum}
    ),
    "totals": AggregateTable(
        "doc_id string, total bigint", ["doc_id"], {"total": F.sum}
    ),
}
DOCUMENT_RANKINGS_TABLE = UpsertTable(
    "doc_id string, rank int, term string, f bigint", payload="rank"
)
DAILY_RANKINGS_TABLE = UpsertTable(
    "day date, rank int, term string, cf bigint, df bigint", payload="rank", key="day"
)


class TermCountsJob(StreamJob):
    """Accumulates counts and totals from streamed `(doc_id, text)` lines, e.g. a file source."""

    @cached_property
    def ledger(self) -> VersionedStore:
        return VersionedStore(self.spark, self.base, LIVE_COUNT_TABLES)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("doc_id", "text")

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        def build_updates() -> dict[str, DataFrame]:
            matrix = TermMatrix(count_lines(batch_df, self.tokenizer))
            return {"counts": matrix.cells, "totals": matrix.totals}

        self.ledger.commit(batch_id, build_updates)

    def result(self) -> DataFrame:
        snapshot = self.ledger.snapshot()
        return lookup_join(snapshot["counts"], snapshot["totals"], ["doc_id"])


class _IncrementalTopKJob(StreamJob):
    """Ranks terms by monotonically increasing counts held in Spark's state store.

    A term whose count is unchanged cannot overtake another, so a group's new top k is computed from
    its previous top k and the terms updated in this batch. Its other terms are never read.
    """

    output_mode = "update"
    table: UpsertTable
    measure: str

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        top_n: int,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    ):
        super().__init__(spark, base_path, tokenizer)
        self.top_n = top_n
        self.ledger = VersionedStore(spark, base_path, {"rankings": self.table})

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.ledger.commit(batch_id, lambda: {"rankings": self._new_rankings(batch_df)})

    def result(self) -> DataFrame:
        return self.ledger.read("rankings")

    def _new_rankings(self, updates_df: DataFrame) -> DataFrame:
        group_key = self.table.key
        order_by = [desc(self.measure), "term"]
        batch_top_df = top_k(updates_df, self.top_n, [group_key], order_by)
        stored_df = self.ledger.read("rankings", around=updates_df)
        previous_top_df = stored_df.join(
            updates_df.select(group_key).distinct(), group_key, "left_semi"
        )
        max_counts = [
            F.max(name).alias(name)
            for name in updates_df.columns
            if name not in (group_key, "term")
        ]
        candidates_df = (
            batch_top_df.unionByName(previous_top_df)
            .groupBy(group_key, "term")
            .agg(*max_counts)
        )
        return top_k(candidates_df, self.top_n, [group_key], order_by)


class TopTermsJob(_IncrementalTopKJob):
    """Maintains each document's most frequent terms from a stream of `(doc_id, text)` lines."""

    table = DOCUMENT_RANKINGS_TABLE
    measure = "f"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        terms_df = self.tokenizer.explode(stream_df.select("doc_id", "text"))
        return terms_df.groupBy("doc_id", "term").agg(count("*").alias("f"))


def is_on_time() -> Column:
    """Check whether a document has an event time (`written_at`) and arrived within a day of it.

    Lateness is evaluated per row. With a watermark, a single producer whose clock runs ahead would
    cause every other producer's documents to be treated as late.
    """
    delay_micros = unix_micros("arrived_at") - unix_micros("written_at")
    return coalesce(delay_micros <= MICROS_PER_DAY, lit(False))


class DailyTopTermsJob(_IncrementalTopKJob):
    """Maintains the most frequent terms per UTC day of `written_at`, over on-time documents."""

    table = DAILY_RANKINGS_TABLE
    measure = "cf"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = stream_df.filter(is_on_time()).withColumn(
            "day", utc_day("written_at")
        )
        counts_df = count_whole_documents(
            deduplicate_documents(on_time_df, "day", "text"), self.tokenizer
        )
        return counts_df.groupBy("day", "term").agg(
            F.sum("f").alias("cf"), count("*").alias("df")
        )


class LateDocumentsJob(AppendJob):
    """Stores the late and undated documents that `DailyTopTermsJob` excludes."""

    schema = "doc_id string, written_at timestamp, arrived_at timestamp, text string"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_documents(
            stream_df.filter(~is_on_time()), "written_at", "arrived_at", "text"
        )


class CdcTopTermsJob(StreamJob):
    """Maintains each document's most frequent terms from out-of-order CDC upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        top_n: int = DEFAULT_TOP_N,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    ):
        super().__init__(spark, base_path, tokenizer)
        self.top_n = top_n
        self.ledger = VersionedStore(
            spark,
            base_path,
            {"rankings": DOCUMENT_RANKINGS_TABLE, "revisions": REVISIONS_TABLE},
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("change_id", "doc_id", "changed_at", "removed", "text")

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        def build_updates() -> dict[str, DataFrame]:
            revisions_df = self.ledger.read("revisions", around=batch_df)
            changes_df = materialize(
                filter_newer_changes(get_latest_changes(batch_df), revisions_df),
                "changes",
            )
            rankings_df = most_frequent_terms(
                count_upserted_documents(changes_df, self.tokenizer), self.top_n
            )
            rankings_df = with_tombstones(rankings_df, changes_df.select("doc_id"))
            return {"rankings": rankings_df, "revisions": changes_df}

        self.ledger.commit(batch_id, build_updates)

    def result(self) -> DataFrame:
        snapshot = self.ledger.snapshot()
        return snapshot["rankings"].join(
            snapshot["revisions"].drop("changed_at"), "doc_id"
        )
