"""Stopword lists loaded from a table or derived from the corpus."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termheft.functions.scalars import round_for_ranking
from termheft.functions.text import UNFILTERED_TOKENIZER, Tokenizer
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.weighting import aggregate_term_stats, with_idf, with_tf
from termheft.sources.scratch import materialize
from termheft.sources.tables import create_literal_df

MAX_INLINE_STOPWORDS = 2000


def count_with_stop_list(
    docs: DataFrame, stop_list: DataFrame, max_inline_words: int = MAX_INLINE_STOPWORDS
) -> TermMatrix:
    """Count terms in `(doc_id, text)` lines, replacing the built-in stop list with a `word` table.

    Entries are tokenized like the text, so case and padding do not matter and one entry may hold
    several words. A short list becomes a filter in the tokenizer, and a long one an anti-join.
    """
    words = UNFILTERED_TOKENIZER.explode(
        stop_list.select(col("word").alias("text"))
    ).distinct()
    collected_words = [row.term for row in words.take(max_inline_words + 1)]
    if len(collected_words) <= max_inline_words:
        return TermMatrix.from_lines(docs, Tokenizer(stopwords=collected_words))
    return TermMatrix.from_lines(docs, UNFILTERED_TOKENIZER).without(
        materialize(words, "stop-list")
    )


def discover_stopwords(
    matrix: TermMatrix, idf_threshold: float = 5.0, max_passes: int = 10
) -> DataFrame:
    """Derive a stop list by iteratively removing low-IDF terms and recomputing IDF for the rest.

    Returns `(term, round, idf)`: the 1-based pass that removed a term, and its IDF in that pass.
    The values exp(-idf) sum to 1, so a pass collects fewer than exp(idf_threshold) terms.
    """
    stopwords: list[tuple[str, int, float]] = []
    weights = matrix.weights
    for pass_number in range(1, max_passes + 1):
        if stopwords:
            weights = _recompute_idf_without_terms(
                matrix, [term for term, _, _ in stopwords], idf_threshold
            )
        low_idf_rows = (
            weights.filter(round_for_ranking("idf") < idf_threshold)
            .select("term", "idf")
            .collect()
        )
        if not low_idf_rows:
            break
        stopwords += [(row.term, pass_number, row.idf) for row in low_idf_rows]
    return create_literal_df(
        matrix.spark, stopwords, "term string, round int, idf double"
    )


def _recompute_idf_without_terms(
    matrix: TermMatrix, removed_terms: list[str], idf_threshold: float
) -> DataFrame:
    """Recompute IDF for the remaining terms whose `df` is high enough for an IDF below threshold."""
    cells = matrix.cells.select("doc_id", "term", "f").filter(
        ~col("term").isin(removed_terms)
    )
    totals = cells.groupBy("doc_id").agg(
        F.sum("f").alias("total"), count("*").alias("n_terms")
    )
    totals = materialize(totals, "totals")
    n_docs = totals.count()
    common_terms = matrix.weights.filter(
        col("df") >= n_docs * math.exp(-idf_threshold)
    ).select("term")
    candidates = lookup_join(
        cells, materialize(common_terms, "terms"), ["term"], "left_semi"
    )
    frequencies = with_tf(lookup_join(candidates, totals, ["doc_id"], uses="n_terms"))
    return with_idf(aggregate_term_stats(frequencies), n_docs)
