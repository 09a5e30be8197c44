"""Helpers that load the input tables with the schemas the operators expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from termheft.functions.scalars import utc_day
from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.matrix import TermMatrix
from termheft.sources import tsv
from termheft.sources.relations import IDF, Relation
from termheft.sources.scratch import materialize, new_scratch_path
from termheft.sources.tables import read_input
from termheft.sources.text_files import unpack_files


def corpus_lines(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the main corpus as one `(doc_id, text)` row per line."""
    lines = read_input(spark, data_dir, "corpus_lines")
    return lines.select(*extra_cols, "doc_id", col("line").alias("text"))


def build_corpus_matrix(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    read_once: bool = False,
) -> TermMatrix:
    """Build the document-term matrix of the main corpus."""
    return TermMatrix.from_lines(
        corpus_lines(spark, data_dir), tokenizer, read_once=read_once
    )


def unpack_corpus_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack `corpus_files` to a scratch directory and return a glob for its top-level folders."""
    return unpack_files(
        read_input(spark, data_dir, "corpus_files"), new_scratch_path(spark, "files")
    )


def read_deduplicated_arrivals(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    """Read deduplicated arrivals as `(doc_id, day, text)`, where `day` is the UTC arrival date."""
    arrivals = read_input(spark, data_dir, "arrivals")
    return arrivals.select(
        "doc_id", utc_day("arrived_at").alias("day"), *extra_cols, "text"
    ).distinct()


def build_daily_matrix(spark: SparkSession, data_dir: str) -> TermMatrix:
    """Build the document-term matrix of the arrivals, treating each day as a separate corpus."""
    return TermMatrix.from_documents(
        read_deduplicated_arrivals(spark, data_dir), per=["day"]
    )


def read_archived_relation(
    spark: SparkSession, data_dir: str, table_name: str, relation: Relation
) -> DataFrame:
    """Parse a relation from a table of archived TSV lines, skipping malformed rows."""
    return tsv.read_relation(
        spark, read_input(spark, data_dir, table_name), relation, lenient=True
    )


def read_archived_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived `(term, idf)` weights, materialized so they are parsed only once."""
    lines = tsv.read_lines(spark, read_input(spark, data_dir, "idf_lines"), IDF)
    return materialize(tsv.parse_weights(lines, lenient=True), "weights")


def output_base(spark: SparkSession) -> str:
    """Return a new scratch path for a query's output."""
    return new_scratch_path(spark, "output")
