"""Jobs that consume an at-least-once stream of whole `(doc_id, arrived_at, text)` documents."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators import search
from termheft.operators.counting import count_whole_documents
from termheft.operators.joins import lookup_join
from termheft.operators.weighting import apply_weights, with_tf
from termheft.plans.incremental import IncrementalTermStats
from termheft.plans.ledger import AggregateTable, VersionedStore
from termheft.sources.scratch import materialize, materialize_if_needed
from termheft.streaming.runner import AppendJob, StreamJob, deduplicate_documents

UNKNOWN_TERMS_TABLE = AggregateTable(
    "term string, cf bigint, df bigint, first_seen timestamp, last_seen timestamp",
    keys=["term"],
    folds={"cf": F.sum, "df": F.sum, "first_seen": F.min, "last_seen": F.max},
)


class ScoringJob(AppendJob):
    """Scores each incoming document against static `(term, idf)` weights."""

    schema = "doc_id string, term string, tfidf double"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        weights: DataFrame,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    ):
        super().__init__(spark, base_path, tokenizer)
        self.weights = materialize_if_needed(weights, "weights")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_documents(stream_df, "text")

    def appended(self, batch_df: DataFrame) -> DataFrame:
        tf_df = with_tf(count_whole_documents(batch_df, self.tokenizer))
        return apply_weights(tf_df, self.weights).select("doc_id", "term", "tfidf")


class SearchAlertsJob(AppendJob):
    """Emits a scored alert when a document contains every term of a saved search."""

    schema = "search_id bigint, doc_id string, score double"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        searches: DataFrame,
        weights: DataFrame,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    ):
        super().__init__(spark, base_path, tokenizer)
        search_terms_df = search.weighted_search_terms(searches, weights, tokenizer)
        self.wanted = materialize(search_terms_df, "search-terms")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_documents(stream_df, "text")

    def appended(self, batch_df: DataFrame) -> DataFrame:
        return search.match_all_terms(
            count_whole_documents(batch_df, self.tokenizer), self.wanted
        )


class UnknownTermsJob(StreamJob):
    """Tracks out-of-vocabulary terms for the static weights, as candidates for the next fit."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        weights: DataFrame,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    ):
        super().__init__(spark, base_path, tokenizer)
        self.known = materialize_if_needed(weights.select("term"), "known-terms")
        self.ledger = VersionedStore(
            spark, base_path, {"register": UNKNOWN_TERMS_TABLE}
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_whole_documents(
            deduplicate_documents(stream_df, "arrived_at", "text"), self.tokenizer
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.ledger.commit(batch_id, lambda: {"register": self._sightings(batch_df)})

    def result(self) -> DataFrame:
        return self.ledger.read("register")

    def _sightings(self, counts_df: DataFrame) -> DataFrame:
        unknown_terms_df = lookup_join(counts_df, self.known, ["term"], "left_anti")
        return unknown_terms_df.groupBy("term").agg(
            F.sum("f").alias("cf"),
            count("*").alias("df"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )


class WeightUpdateJob(StreamJob):
    """Maintains IDF weights. Each batch commits its TF sums and document count atomically."""

    @cached_property
    def statistics(self) -> IncrementalTermStats:
        return IncrementalTermStats(self.spark, self.base)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_whole_documents(
            deduplicate_documents(stream_df, "text"), self.tokenizer
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.statistics.add_cells(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.statistics.weights().drop("df")
