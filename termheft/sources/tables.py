"""Parquet readers and writers for query inputs and published job results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_STORED_LINES_SCHEMA = "file_name string, byte_offset bigint, line string"

INPUT_SCHEMAS = {
    "corpus_lines": "doc_id string, corpus string, folder string, byte_offset bigint, line string",
    "corpus_files": "file_path string, modified_at timestamp, file_bytes binary",
    "arrivals": (
        "doc_id string, feed string, written_at timestamp, arrived_at timestamp, text string"
    ),
    "doc_changes": (
        "change_id bigint, doc_id string, changed_at timestamp, arrived_at timestamp, "
        "removed boolean, text string"
    ),
    "doc_topics": "doc_id string, topic string",
    "count_lines": _STORED_LINES_SCHEMA,
    "tf_lines": _STORED_LINES_SCHEMA,
    "score_lines": _STORED_LINES_SCHEMA,
    "idf_lines": _STORED_LINES_SCHEMA,
    "searches": "search_id bigint, text string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
    "conversations": "conv_id bigint, text string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for `term`.

    The column's high cardinality quickly overflows the dictionary, so building one wastes time.
    """
    return rows.write.option("parquet.enable.dictionary#term", "false")


def publish_table(rows: DataFrame, base: str, name: str) -> DataFrame:
    """Overwrite the table `name` under `base` with `rows` and read it back."""
    path = f"{base}/{name}"
    create_table_writer(rows).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_partitions(
    rows: DataFrame, base: str, name: str, empty_partitions_df: DataFrame
) -> DataFrame:
    """Overwrite the partitions present in `rows`, keep the others, and read the table back.

    `empty_partitions_df` has only the partition column and lists partitions that are now empty.
    Dynamic overwrite replaces only the partitions it writes to, so each of these gets a placeholder
    row of nulls, which is filtered out on read. The partition column is never null, so a null read
    back is restored to the empty string, which Spark stores in the same default partition.
    """
    path, (partition_col,) = f"{base}/{name}", empty_partitions_df.columns
    writer = create_table_writer(
        rows.unionByName(empty_partitions_df, allowMissingColumns=True)
    ).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)
    table_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    populated_df = table_df.dropna(how="all", subset=rows.drop(partition_col).columns)
    return populated_df.fillna("", subset=partition_col).select(*rows.columns)
