"""Estimates from summaries of bounded size, for planning a run or slimming a model."""

from pyspark.sql import DataFrame, SparkSession

from termheft.operators import sketches
from termheft.operators.counting import count_totals
from termheft.queries.inputs import corpus_lines, build_corpus_matrix, output_base
from termheft.session import run_concurrently
from termheft.sizing import repartition_small_input
from termheft.sources.tables import publish_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of each corpus and of the whole, from saved sketches that can be merged."""
    lines = repartition_small_input(corpus_lines(spark, data_dir, "corpus"))
    saved = publish_table(
        sketches.build_vocabulary_sketches(lines), output_base(spark), "sketches"
    )
    return sketches.estimate_vocabulary_sizes(saved)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms with a thousandth of all occurrences: sources of skew and stopword candidates."""
    return sketches.frequent_terms(
        repartition_small_input(corpus_lines(spark, data_dir))
    )


def approx_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights that a saved summary of bounded size gives the terms of the corpus."""
    matrix = build_corpus_matrix(spark, data_dir)
    base = output_base(spark)
    sketches.MassSummary.fit(matrix).save(base)
    return sketches.MassSummary.load(spark, base).weigh(matrix.weights)


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequencies and classical weights, from saved sketches per corpus and term."""
    lines = repartition_small_input(corpus_lines(spark, data_dir, "corpus"))
    saved, n_docs = run_concurrently(
        spark,
        lambda: publish_table(
            sketches.build_document_sketches(lines), output_base(spark), "sketches"
        ),
        count_totals(lines).count,
    )
    return sketches.estimate_document_frequencies(saved, n_docs)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distributions of document length, weight and score, to choose cut-offs."""
    return sketches.score_quantiles(build_corpus_matrix(spark, data_dir))
