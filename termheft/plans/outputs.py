"""Output paths, readers, writers and staleness tracking for the relations of a TF-IDF run."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema

from termheft.operators.blocks import (
    BlockedTables,
    choose_block_count,
    pack,
    replicate_to_blocks,
    with_block,
)
from termheft.session import run_concurrently
from termheft.sources import tsv
from termheft.sources.filesystem import SharedPath
from termheft.sources.relations import (
    COUNTING_FOLDER,
    COUNTS,
    DEFAULT_TOP_N,
    RUN_RELATIONS,
    TOTALS,
    Relation,
)
from termheft.sources.tables import create_table_writer

FORMATS = ("tsv", "parquet")


class StageFailed(RuntimeError):
    """Raised when a run fails in `stage`. The original error is chained as the cause."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a `StageFailed` for the named stage."""
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error


@dataclass(frozen=True)
class Outputs:
    """The relations under one base directory, stored as TSV or as typed Parquet tables.

    Each stage has a subdirectory with a fixed name. Writing a stage's result overwrites that
    subdirectory and leaves the rest of the base directory untouched.
    """

    spark: SparkSession
    base: str
    top_n: int = DEFAULT_TOP_N
    format: str = "tsv"

    def __post_init__(self) -> None:
        if not self.base:
            raise ValueError("no output base is given")
        if self.format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {self.format!r}")

    def path(self, relation: Relation) -> str:
        return f"{self.base}/{relation.folder.format(top_n=self.top_n)}"

    def withdraw(self, *relations: Relation) -> None:
        """Mark any existing output of these relations as stale, so that readers reject it.

        The marker is removed when the relation is rewritten, so a partially failed run never
        exposes new counts alongside old weights.
        """
        for path in map(self.path, relations):
            has_flat_files = SharedPath(self.spark, f"{path}-*").has_matches()
            for folder in (
                (path, path.rpartition("/")[0]) if has_flat_files else (path,)
            ):
                if folder != self.base and SharedPath(self.spark, folder).exists():
                    SharedPath(self.spark, f"{folder}/{tsv.STALE_MARKER}").make_marker()

    def write(self, relation: Relation, df: DataFrame) -> None:
        path = self.path(relation)
        try:
            if self.format == "parquet":
                writer = create_table_writer(df.select(*relation.columns))
                writer.parquet(path, mode="overwrite", compression="zstd")
            else:
                tsv.format_lines(df, relation).write.mode("overwrite").text(path)
        except Exception:
            # A failed write leaves an empty directory, which must not be read as an empty result.
            self.withdraw(relation)
            raise

    def write_counts(self, counts: DataFrame, totals: DataFrame) -> None:
        """Write the two named outputs of the counting stage.

        For TSV, both are produced by a single write. The part files are then renamed to `tfraw-*`
        and `doctotal-*` in their shared directory.
        """
        if self.format == "parquet":
            run_concurrently(
                self.spark,
                lambda: self.write(COUNTS, counts),
                lambda: self.write(TOTALS, totals),
            )
            return
        folder = f"{self.base}/{COUNTING_FOLDER}"
        count_lines = tsv.format_lines(counts, COUNTS).withColumn(
            "name", lit(COUNTS.name)
        )
        total_lines = tsv.format_lines(totals, TOTALS).withColumn(
            "name", lit(TOTALS.name)
        )
        count_lines.union(total_lines).write.mode("overwrite").partitionBy("name").text(
            folder
        )
        for relation in (COUNTS, TOTALS):
            partition_dir = f"{folder}/name={relation.name}"
            for index, part_file in enumerate(
                SharedPath(self.spark, f"{partition_dir}/part-*").matches()
            ):
                target_path = SharedPath(
                    self.spark, f"{self.path(relation)}-r-{index:05d}"
                )
                SharedPath(self.spark, f"{partition_dir}/{part_file}").move_to(
                    target_path
                )
            SharedPath(self.spark, partition_dir).remove_if_empty()
            # Ensure that an output with no rows still exists, as a single empty file.
            SharedPath(self.spark, f"{self.path(relation)}-r-00000").make_marker()

    def read(self, relation: Relation) -> DataFrame:
        """Read a relation exactly as it was written."""
        path = self.path(relation)
        tsv.raise_if_stale(self.spark, path)
        if self.format == "parquet":
            return self.spark.read.parquet(path)
        return tsv.split_lines(self.lines(relation), relation)

    def pattern(self, relation: Relation) -> str:
        """Return the glob, relative to the base, that other tools use to find the text files."""
        folder = relation.folder.format(top_n=self.top_n)
        return (
            f"{folder}-*"
            if relation in (COUNTS, TOTALS)
            else f"{folder}/{relation.prefix}*"
        )

    def lines(self, relation: Relation) -> DataFrame:
        """Read a relation's text files into a `line` column, from its own or a shared directory."""
        location = self.path(relation)
        if not SharedPath(self.spark, location).exists():
            location = f"{self.base}/{self.pattern(relation)}"
            tsv.raise_if_stale(self.spark, location.rpartition("/")[0])
        return self.spark.read.text(location, lineSep="\n").toDF("line")

    def read_combined(self) -> DataFrame:
        """Join all six relations into one row per document and term."""
        readers = [partial(self.read, relation) for relation in RUN_RELATIONS]
        counts, totals, tf, idf, tfidf, top_terms = run_concurrently(
            self.spark, *readers
        )
        key_cols = ["doc_id", "term"]
        value_cols = ["f", "total", "tf", "idf", "tfidf", "rank"]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        schema = (
            reduce(union_by_name, [counts, totals, tf, idf, tfidf, top_terms])
            .select(key_cols + value_cols)
            .schema
        )
        arrow_schema = to_arrow_schema(schema.toNullable())

        def combine_block(block: int, **tables: pa.Table) -> list:
            parts = [
                arrow_schema.empty_table(),
                *(tables[name] for name in ("tfidf", "top") if name in tables),
            ]
            for left, right, join_key in (
                ("counts", "totals", "doc_id"),
                ("tf", "idf", "term"),
            ):
                if left in tables and right in tables:
                    join = partial(
                        tables[left].join, join_type="inner", use_threads=False
                    )
                    parts.append(join(tables[right], join_key))
            unioned = pa.concat_tables(parts, promote_options="permissive")
            grouped = unioned.group_by(key_cols, use_threads=False)
            combined = grouped.aggregate([(name, "max") for name in value_cols])
            return combined.select(
                key_cols + [f"{name}_max" for name in value_cols]
            ).columns

        # Each block holds three relations that are each as large as the term matrix.
        n_blocks = choose_block_count(counts, 1 / 3)
        doc_tables = {
            "counts": counts,
            "totals": totals,
            "tf": tf,
            "tfidf": tfidf,
            "top": top_terms,
        }
        blocked = {name: with_block(df, n_blocks) for name, df in doc_tables.items()}
        packed = pack(**blocked, idf=replicate_to_blocks(idf, blocked["tf"], "term"))
        return BlockedTables(packed, n_blocks).apply(combine_block, schema)

    def row_counts(self, *relations: Relation) -> DataFrame:
        """Return `(output, n_rows)` for each relation, where `output` is its directory name."""
        count_dfs = [
            self.read(relation).select(
                lit(self.path(relation).rpartition("/")[2]).alias("output"),
                count("*").alias("n_rows"),
            )
            for relation in relations
        ]
        return reduce(DataFrame.union, count_dfs)
