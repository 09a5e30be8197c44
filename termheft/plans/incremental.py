"""Persisted corpus state that applies inserts, updates and deletes without rereading old text.

Every update has a batch ID. Updates are idempotent and atomic: replaying a batch is a no-op, and a
failed update leaves the previous state intact.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.changes import (
    get_latest_changes,
    filter_newer_changes,
    count_upserted_documents,
)
from termheft.operators.counting import count_lines, count_whole_documents
from termheft.operators.joins import lookup_join
from termheft.operators.weighting import with_idf, with_tf
from termheft.plans.ledger import (
    AggregateTable,
    VersionedStore,
    UpsertTable,
    with_tombstones,
)
from termheft.sources.scratch import materialize, scratch_block

# `mass` is stored as a multiple of MASS_STEP, which doubles add and subtract exactly, plus a small
# remainder in `mass_rest`. Subtracting a large contribution therefore cannot round away a small one.
MASS_STEP = 2.0**-20

STATISTICS_TABLES = {
    "terms": AggregateTable(
        "term string, df bigint, mass double, mass_rest double",
        keys=["term"],
        folds={"df": F.sum, "mass": F.sum, "mass_rest": F.sum},
    ),
    "size": AggregateTable("n_docs bigint", keys=[], folds={"n_docs": F.sum}),
}
REVISIONS_TABLE = UpsertTable(
    "doc_id string, changed_at timestamp, change_id bigint", payload="change_id"
)
COUNT_TABLES = {
    "counts": UpsertTable(
        "doc_id string, term string, f bigint, total bigint", payload="term"
    ),
    "totals": UpsertTable("doc_id string, total bigint", payload="total"),
    "revisions": REVISIONS_TABLE,
}


class IncrementalTermStats:
    """Per-term mass (sum of tf) and document count N for an append-only corpus."""

    def __init__(
        self, spark: SparkSession, root: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
    ):
        self.ledger = VersionedStore(spark, root, STATISTICS_TABLES)
        self.tokenizer = tokenizer

    def add_lines(self, batch_id: str, docs: DataFrame) -> bool:
        """Add documents that span multiple `(doc_id, text)` rows.

        Return False if the batch was already committed.
        """
        return self._add(
            batch_id, lambda: count_lines(docs.select("doc_id", "text"), self.tokenizer)
        )

    def add_documents(self, batch_id: str, docs: DataFrame) -> bool:
        """Add documents with one `(doc_id, text)` row each."""
        term_counts = count_whole_documents(
            docs.select("doc_id", "text"), self.tokenizer
        )
        return self._add(batch_id, lambda: materialize(term_counts, "cells"))

    def add_cells(self, batch_id: str, term_counts: DataFrame) -> bool:
        """Add documents from precomputed term counts."""
        return self._add(batch_id, lambda: term_counts)

    def weights(self) -> DataFrame:
        """Return `(term, df, mass, n_docs, idf)` as of the last committed batch."""
        return _read_weights(self.ledger)

    def _add(self, batch_id: str, count_terms: Callable[[], DataFrame]) -> bool:
        with scratch_block(self.ledger.spark):
            return self.ledger.commit(
                batch_id, lambda: _compute_stats_delta(count_terms(), 1)
            )


class CountStore:
    """Term counts and document totals for a corpus that receives inserts, updates and deletes.

    Changes are `(change_id, doc_id, changed_at, removed, text)` rows. The latest change to each
    document is tracked, including deletes, so late-arriving older changes are ignored.
    """

    tables: Mapping[str, AggregateTable | UpsertTable] = COUNT_TABLES

    def __init__(
        self, spark: SparkSession, root: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
    ):
        self.ledger = VersionedStore(spark, root, self.tables)
        self.tokenizer = tokenizer

    def load(self, docs: DataFrame) -> bool:
        """Load the initial corpus from `(doc_id, text)` lines, before any changes are applied."""

        def build_batch() -> dict[str, DataFrame]:
            revisions = self.ledger.read("revisions")
            if not revisions.isEmpty():
                raise ValueError("the corpus must be loaded before changes are applied")
            term_counts = count_lines(docs.select("doc_id", "text"), self.tokenizer)
            return {**self._loaded(term_counts), "revisions": revisions}

        with scratch_block(self.ledger.spark):
            return self.ledger.commit("corpus", build_batch)

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Merge a batch of changes. Only the changed documents are counted and written."""

        def build_batch() -> dict[str, DataFrame]:
            revisions = self.ledger.read("revisions", around=changes)
            new_changes = materialize(
                filter_newer_changes(get_latest_changes(changes), revisions), "changes"
            )
            term_counts = materialize(
                count_upserted_documents(new_changes, self.tokenizer), "cells"
            )
            return {
                **self._changed(new_changes.select("doc_id"), term_counts),
                "revisions": new_changes,
            }

        with scratch_block(self.ledger.spark):
            return self.ledger.commit(f"changes {batch_id}", build_batch)

    def counts(self) -> DataFrame:
        return self.ledger.read("counts").select("doc_id", "term", "f")

    def totals(self) -> DataFrame:
        return self.ledger.read("totals")

    def _loaded(self, term_counts: DataFrame) -> dict[str, DataFrame]:
        return {"counts": term_counts, "totals": _get_doc_totals(term_counts)}

    def _changed(
        self, doc_ids: DataFrame, term_counts: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            "counts": with_tombstones(term_counts, doc_ids),
            "totals": with_tombstones(_get_doc_totals(term_counts), doc_ids),
        }


class WeightStore(CountStore):
    """A `CountStore` that also maintains weights by subtracting old versions' contributions."""

    tables = {**COUNT_TABLES, **STATISTICS_TABLES}

    def weights(self) -> DataFrame:
        """Return `(term, df, mass, n_docs, idf)` as of the last committed batch."""
        return _read_weights(self.ledger)

    def _loaded(self, term_counts: DataFrame) -> dict[str, DataFrame]:
        return {**super()._loaded(term_counts), **_compute_stats_delta(term_counts, 1)}

    def _changed(
        self, doc_ids: DataFrame, term_counts: DataFrame
    ) -> dict[str, DataFrame]:
        old_counts = lookup_join(
            self.ledger.read("counts", around=doc_ids), doc_ids, ["doc_id"], "left_semi"
        )
        added = _compute_stats_delta(term_counts, 1)
        retracted = _compute_stats_delta(materialize(old_counts, "old-cells"), -1)
        stats_delta = {
            name: added[name].unionByName(retracted[name]) for name in STATISTICS_TABLES
        }
        return {**super()._changed(doc_ids, term_counts), **stats_delta}


def _get_doc_totals(term_counts: DataFrame) -> DataFrame:
    return term_counts.select("doc_id", "total").distinct()


def _compute_stats_delta(term_counts: DataFrame, sign: int) -> dict[str, DataFrame]:
    """Compute the statistics delta for adding (`sign=1`) or removing (`sign=-1`) documents."""
    quantized_tf = floor(col("tf") / MASS_STEP) * MASS_STEP
    term_stats = (
        with_tf(term_counts)
        .groupBy("term")
        .agg(
            (sign * count("*")).alias("df"),
            (sign * F.sum(quantized_tf)).alias("mass"),
            (sign * F.sum(col("tf") - quantized_tf)).alias("mass_rest"),
        )
    )
    return {
        "terms": term_stats,
        "size": _get_doc_totals(term_counts).agg((sign * count("*")).alias("n_docs")),
    }


def _read_weights(store: VersionedStore) -> DataFrame:
    snapshot = store.snapshot(*STATISTICS_TABLES)
    mass = (col("mass") + col("mass_rest")).alias("mass")
    term_stats = snapshot["terms"].filter(col("df") > 0).select("term", "df", mass)
    size_row = snapshot["size"].first()
    return with_idf(term_stats, size_row.n_docs if size_row else 0)
