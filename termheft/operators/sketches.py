"""Bounded-size sketches that approximate vocabulary-sized or matrix-sized results."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.profiling import ALL_CORPORA_LABEL
from termheft.operators.weighting import with_idf
from termheft.session import run_concurrently
from termheft.sources.tables import create_literal_df, publish_table

DEFAULT_PERCENTILES = (1, 25, 50, 75, 90, 99)
MERGE_GROUPS = 256


def build_vocabulary_sketches(
    docs: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, precision: int = 15
) -> DataFrame:
    """Return `n_tokens` and a HyperLogLog `sketch` of terms per `corpus` (0.6% typical error)."""
    terms = tokenizer.explode(docs.select("corpus", "text"))
    return terms.groupBy("corpus").agg(
        count("*").alias("n_tokens"), hll_sketch_agg("term", precision).alias("sketch")
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Merge any number of sketches into `(corpus, n_tokens, n_terms)`, per corpus and overall."""
    corpus_labels = explode(array("corpus", lit(ALL_CORPORA_LABEL)))
    n_terms = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("corpus", corpus_labels)
        .groupBy("corpus")
        .agg(F.sum("n_tokens").alias("n_tokens"), n_terms.alias("n_terms"))
    )


def frequent_terms(
    docs: DataFrame, share: float = 0.001, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `(term, cf, n_tokens)` for the heavy hitters.

    Every term that makes up at least `share` of the tokens is included, and none with half that
    or less. A Misra-Gries summary that tracks m terms overestimates by less than 3.5 / m of the
    tokens, which is capped at a quarter of `share`. Per-task summaries are merged in two levels.
    """
    max_tracked = math.ceil(3.5 * 4 / share)
    partial_agg = call_function(
        "approx_top_k_accumulate", col("term"), lit(max_tracked)
    )
    merge_agg = call_function("approx_top_k_combine", col("summary"), lit(max_tracked))
    top_terms = call_function(
        "approx_top_k_estimate", "summary", lit(math.ceil(2 / share))
    )
    return (
        tokenizer.explode(docs.select("text"))
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(partial_agg.alias("summary"), count("*").alias("n_tokens"))
        .groupBy(lit(ALL_CORPORA_LABEL))
        .agg(merge_agg.alias("summary"), F.sum("n_tokens").alias("n_tokens"))
        .select(inline(top_terms).alias("term", "cf"), "n_tokens")
        .filter(col("cf") >= 0.75 * share * col("n_tokens"))
    )


def build_document_sketches(
    docs: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, precision: int = 11
) -> DataFrame:
    """Return a HyperLogLog `sketch` of documents per `corpus` and `term` (2.3% typical error)."""
    hashed = docs.select("corpus", xxhash64("doc_id").alias("document"), "text")
    sketch = hll_sketch_agg("document", precision).alias("sketch")
    return tokenizer.explode(hashed).groupBy("corpus", "term").agg(sketch)


def estimate_document_frequencies(sketches: DataFrame, n_docs: int) -> DataFrame:
    """Estimate `(term, n_docs, df, idf)` with classical IDF, counting each document once.

    A document that appears in several corpora is deduplicated when the sketches are merged.
    """
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    terms = sketches.groupBy("term").agg(least(estimate, lit(n_docs)).alias("df"))
    return with_idf(terms, n_docs, "classical").select("term", "n_docs", "df", "idf")


def score_quantiles(
    matrix: TermMatrix,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate percentiles of `total`, `idf` and `tfidf`, with rank error at most 1/accuracy."""

    def select_measure(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            lit(name).alias("measure"), col(name).cast("double").alias("value")
        )

    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        select_measure(matrix.totals, "total")
        .union(select_measure(matrix.weights, "idf"))
        .union(select_measure(matrix.scores, "tfidf"))
        .groupBy("measure")
        .agg(map_from_arrays(lit(list(percentiles)), quantiles).alias("values"))
        .select("measure", explode("values").alias("percent", "value"))
    )


@dataclass(frozen=True)
class MassSummary:
    """A bounded-size weight table in which every mass is accurate to within `error * n_docs`.

    Masses sum to N, so there are at most 1/error heavy hitters, stored exactly in `heavy`. Other
    terms are hashed into a count-min style `grid` of `depth` rows and `width` columns. Each bucket
    keeps the maximum mass hashed to it, and a term's estimate is the minimum over its buckets. The
    error bound is deterministic, not probabilistic, because no bucket holds a mass above it.
    """

    heavy: DataFrame
    grid: DataFrame
    n_docs: int
    depth: int
    width: int

    @classmethod
    def fit(
        cls,
        matrix: TermMatrix,
        error: float = 1e-4,
        depth: int = 2,
        width: int = 1 << 14,
    ) -> "MassSummary":
        terms = matrix.weights.select("term", "mass")
        is_heavy_hitter = col("mass") >= error * matrix.n_docs
        bucket = explode(
            array(*[_count_min_bucket(row, width) for row in range(depth)])
        )
        tail_terms = terms.filter(~is_heavy_hitter).withColumn("slot", bucket)
        grid = tail_terms.groupBy("slot").agg(F.max("mass").alias("ceiling"))
        return cls(terms.filter(is_heavy_hitter), grid, matrix.n_docs, depth, width)

    def save(self, base_path: str) -> None:
        spark = self.heavy.sparkSession
        shape = create_literal_df(
            spark,
            [(self.n_docs, self.depth, self.width)],
            "n_docs bigint, depth int, width int",
        )
        run_concurrently(
            spark,
            lambda: publish_table(self.heavy, base_path, "heavy"),
            lambda: publish_table(self.grid, base_path, "grid"),
            lambda: publish_table(shape, base_path, "shape"),
        )

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> "MassSummary":
        heavy, grid, shape = (
            spark.read.parquet(f"{base_path}/{name}")
            for name in ("heavy", "grid", "shape")
        )
        return cls(heavy, grid, *shape.first())

    def weigh(self, terms: DataFrame) -> DataFrame:
        """Estimate `(term, n_docs, mass, idf)` for distinct terms, dropping provably unseen ones."""
        joined = lookup_join(terms.select("term"), self.heavy, ["term"], "left")
        for row in range(self.depth):
            upper_bounds = self.grid.withColumnRenamed("ceiling", f"ceiling_{row}")
            bucketed = joined.withColumn("slot", _count_min_bucket(row, self.width))
            joined = lookup_join(bucketed, upper_bounds, ["slot"], "left")
        upper_bounds = [
            coalesce(f"ceiling_{row}", lit(0.0)) for row in range(self.depth)
        ]
        masses = joined.withColumn(
            "mass", coalesce("mass", array_min(array(*upper_bounds)))
        )
        return with_idf(masses, self.n_docs).select("term", "n_docs", "mass", "idf")


def _count_min_bucket(row: int, width: int) -> Column:
    return row * width + pmod(xxhash64(lit(row), "term"), lit(width))
