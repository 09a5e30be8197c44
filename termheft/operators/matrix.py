"""The term-document matrix of a corpus, from which all weights and reports derive."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators import ranking
from termheft.operators.blocks import (
    BlockedTables,
    choose_block_count,
    pack,
    index_in,
    replicate_to_blocks,
    with_block,
)
from termheft.operators.counting import count_lines, count_whole_documents
from termheft.operators.joins import lookup_join
from termheft.operators.weighting import (
    apply_weights,
    aggregate_term_stats,
    with_idf,
    with_tf,
)
from termheft.session import run_concurrently
from termheft.sizing import fits_broadcast
from termheft.sources.relations import DEFAULT_TOP_N
from termheft.sources.scratch import materialize


class TermMatrix:
    """Materialized matrix cells `(doc_id, term, f, total, tf)` and their derived statistics.

    The text is tokenized once, when the matrix is built. Everything else is computed lazily from
    the cells. `per` names non-null grouping columns that split the documents into independently
    weighted corpora.
    """

    def __init__(self, cells: DataFrame, per: Sequence[str] = ()):
        self.spark = cells.sparkSession
        self.cells = with_tf(cells)
        self.per = list(per)

    @classmethod
    def from_lines(
        cls,
        docs: DataFrame,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
        per: Sequence[str] = (),
        read_once: bool = False,
    ) -> "TermMatrix":
        """Build a matrix from `(doc_id, text)` rows, where a document may span multiple rows.

        Set `read_once` to skip materializing the cells when they will only be scanned once.
        """
        lines = docs.select(*per, "doc_id", "text")
        return cls(count_lines(lines, tokenizer, read_once=read_once), per)

    @classmethod
    def from_documents(
        cls,
        docs: DataFrame,
        tokenizer: Tokenizer = DEFAULT_TOKENIZER,
        per: Sequence[str] = (),
    ) -> "TermMatrix":
        """Build a matrix from one row per document, preserving extra columns on the cells."""
        return cls(materialize(count_whole_documents(docs, tokenizer), "cells"), per)

    @cached_property
    def totals(self) -> DataFrame:
        """Token counts `(doc_id, total)` for every document with at least one term."""
        return self.cells.groupBy(*self.per, "doc_id").agg(F.sum("f").alias("total"))

    @property
    def sizes(self) -> DataFrame:
        """The document count `n_docs` of each corpus."""
        return self.totals.groupBy(*self.per).agg(count("*").alias("n_docs"))

    @cached_property
    def n_docs(self) -> int:
        """N, the number of documents with at least one term, across all corpora."""
        return self.totals.count()

    @property
    def masses(self) -> DataFrame:
        """Per-term statistics `(term, df, mass, cf)`."""
        return aggregate_term_stats(self.cells, self.per)

    @cached_property
    def weights(self) -> DataFrame:
        """Term weights `(term, df, mass, cf, n_docs, idf)`, backed by a materialized table."""
        if self.per:
            stats_with_sizes = lookup_join(
                self.masses, materialize(self.sizes, "sizes"), self.per, uses="n_docs"
            )
            return with_idf(materialize(stats_with_sizes, "terms"), col("n_docs"))
        term_stats, n_docs = run_concurrently(
            self.spark, lambda: materialize(self.masses, "terms"), lambda: self.n_docs
        )
        return with_idf(term_stats, n_docs)

    @cached_property
    def scores(self) -> DataFrame:
        """The cells with `df`, `idf` and `tfidf` columns added."""
        weights = self.weights.select(*self.per, "term", "df", "idf")
        return apply_weights(self.cells, weights, self.per, uses="df")

    def tfidf_by_document(self) -> DataFrame:
        """Return `(doc_id, term, tfidf)` as in `scores`, with rows clustered by document.

        Weights too large to broadcast are replicated to the document blocks, because a join would
        repartition the cells by term. This shuffles fewer bytes, and the result compresses better.
        """
        weights = self.weights.select("term", "idf")
        if self.per or fits_broadcast(self.weights.select("term", "df", "idf")):
            return self.scores.select(*self.per, "doc_id", "term", "tfidf")

        def compute_tfidf(block: int, cells: pa.Table, weights: pa.Table) -> list:
            idf = weights["idf"].take(index_in(cells["term"], weights["term"]))
            return [cells["doc_id"], cells["term"], pc.multiply(cells["tf"], idf)]

        n_blocks = choose_block_count(self.cells)
        cells = self.cells.select("doc_id", "term", "tf")
        blocked = with_block(cells, n_blocks)
        blocks = BlockedTables(
            pack(cells=blocked, weights=replicate_to_blocks(weights, blocked, "term")),
            n_blocks,
        )
        return blocks.apply(
            compute_tfidf, cells.withColumnRenamed("tf", "tfidf").schema
        )

    def top_terms(self, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return `(doc_id, rank, term, f)` for each document's most frequent terms."""
        return ranking.most_frequent_terms(self.cells, top_n)

    def keywords(self, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return `(doc_id, rank, term, tfidf)` for each document's highest-scoring terms."""
        return ranking.keywords(self.scores, top_n)

    def without(self, terms: DataFrame) -> "TermMatrix":
        """Return a new matrix that excludes `terms`, as if the tokenizer had dropped them."""
        doc_keys = [*self.per, "doc_id"]
        filtered_cells = lookup_join(
            self.cells.drop("total", "tf"), terms.select("term"), ["term"], "left_anti"
        )
        totals = filtered_cells.groupBy(*doc_keys).agg(
            F.sum("f").alias("total"), count("*").alias("n")
        )
        cells = lookup_join(
            filtered_cells, materialize(totals, "totals"), doc_keys, uses="n"
        ).drop("n")
        return TermMatrix(materialize(cells, "cells"), self.per)
