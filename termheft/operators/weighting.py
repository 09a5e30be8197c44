"""TF-IDF weighting formulas.

    tf(t, d)    = f(t, d) / total(d)
    mass(t)     = sum of tf(t, d) over all documents
    idf(t)      = ln(N / mass(t)), where N is the number of documents with at least one term
    tfidf(t, d) = tf(t, d) * idf(t)

The classical ln(N / df) is an option. It is not the default, because it gives zero weight to any
term found in every document, whether it occurs once in each or makes up all of their text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, try_divide

from termheft.operators.blocks import (
    BlockedTables,
    choose_block_count,
    factorize,
    pack,
    with_block,
)
from termheft.operators.joins import lookup_join
from termheft.sources.scratch import materialize, materialize_if_needed

IDF_DENOMINATORS = {"mass": "mass", "classical": "df"}


def exact_sum(col_name: str) -> Column:
    """Sum an integer column as a decimal, so that stored 18-digit values cannot overflow."""
    return F.sum(col(col_name).cast("decimal(28, 0)"))


def with_tf(cells: DataFrame) -> DataFrame:
    """Add `tf`, each count divided by its document's total."""
    return cells.withColumn("tf", col("f") / col("total"))


def join_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add `tf` to counts using separately stored totals, which are not validated against them.

    Multiple totals for a document are summed. A document whose sum is missing or zero is dropped.
    """
    summed = totals.groupBy("doc_id").agg(
        exact_sum("total").cast("double").alias("total")
    )
    nonzero_totals = materialize(summed.filter(col("total") != 0), "totals")
    return with_tf(lookup_join(counts, nonzero_totals, ["doc_id"])).drop("total")


def aggregate_term_stats(frequencies: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate each term's row count `df`, summed tf `mass`, and `cf` if counts are available."""
    aggregations = [count("*").alias("df"), F.sum("tf").alias("mass")]
    if "f" in frequencies.columns:
        aggregations.append(F.sum("f").alias("cf"))
    return frequencies.groupBy(*per, "term").agg(*aggregations)


def with_idf(
    terms: DataFrame, n_docs: int | Column, variant: str = "mass"
) -> DataFrame:
    """Add `n_docs` and `idf`. Terms for which the logarithm is undefined are dropped."""
    if variant not in IDF_DENOMINATORS:
        raise ValueError(
            f"variant must be one of {sorted(IDF_DENOMINATORS)}, not {variant!r}"
        )
    corpus_size = col("n_docs")
    denominator = col(IDF_DENOMINATORS[variant])
    return (
        terms.withColumn("n_docs", lit(n_docs).cast("long"))
        .filter((corpus_size > 0) & (denominator > 0))
        .withColumn("idf", log(try_divide(corpus_size, denominator)))
    )


def apply_weights(
    frequencies: DataFrame,
    weights: DataFrame,
    per: Sequence[str] = (),
    uses: str | None = None,
) -> DataFrame:
    """Join the columns of `weights` and add `tfidf`. Terms without a weight are dropped."""
    weighted = lookup_join(frequencies, weights, [*per, "term"], uses=uses)
    return weighted.withColumn("tfidf", col("tf") * col("idf"))


def normalize_vectors(scores: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Add `weight`, the tfidf L2-normalized per document. Zero vectors stay zero.

    The scores are computed and shuffled once. Pass `n_blocks`, the `choose_block_count` of the
    underlying cells, to avoid materializing the scores just to count them.
    """
    if n_blocks is None:
        scores = materialize_if_needed(scores, "scores")
        n_blocks = choose_block_count(scores)
    scores = scores.drop("weight").filter(col("doc_id").isNotNull())

    def normalize_block(block: int, rows: pa.Table) -> list:
        doc_codes, _ = factorize(rows["doc_id"])
        tfidf = rows["tfidf"].fill_null(0).to_numpy()
        norms = np.sqrt(np.bincount(doc_codes, tfidf * tfidf))[doc_codes]
        weight = np.divide(tfidf, norms, out=np.zeros(len(doc_codes)), where=norms != 0)
        order = np.argsort(doc_codes, kind="stable")
        return [*rows.take(order).columns, weight[order]]

    blocks = BlockedTables(pack(rows=with_block(scores, n_blocks)), n_blocks)
    return blocks.apply(normalize_block, scores.withColumn("weight", lit(0.0)).schema)
