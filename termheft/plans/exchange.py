"""Import and export jobs that convert corpora and results between text files and typed tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termheft.plans.outputs import Outputs, stage
from termheft.plans.stages import QUARANTINE, quarantine_unreadable
from termheft.plans.weigh import UNREAD_FILES, list_set_aside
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
from termheft.sources.tables import publish_table
from termheft.sources.text_files import read_corpus, unread_files


def import_corpus(spark: SparkSession, input_path: str, output_base: str) -> DataFrame:
    """Load a directory of text files, or a glob of directories, into the table `lines`.

    Skipped files are listed in the table `unread_files`.
    """
    lines = read_corpus(spark, input_path).withColumnRenamed("text", "line")
    publish_table(unread_files(spark, input_path), output_base, UNREAD_FILES)
    return publish_table(lines, output_base, "lines")


def import_relation(
    spark: SparkSession,
    location: tsv.Location,
    relation: Relation,
    output_base: str,
    lenient: bool = False,
    prefix: str | None = None,
) -> DataFrame:
    """Load a stored relation into a typed table of the same name.

    `prefix` overrides the default file name prefix used to select files from a directory or table.
    """
    lines = tsv.read_lines(
        spark, location, replace(relation, prefix=prefix or relation.prefix)
    )
    parsed_df = tsv.parse_lines(lines, relation, lenient)
    writes = [partial(publish_table, parsed_df, output_base, relation.name)]
    if lenient:
        writes.append(
            partial(quarantine_unreadable, lines, relation, output_base, "import")
        )
    return run_concurrently(spark, *writes)[0]


def export_relation(
    df: DataFrame, relation: Relation, output_base: str, top_n: int = DEFAULT_TOP_N
) -> Outputs:
    """Write typed rows as TSV. Ids that cannot be stored as TSV are listed in `set_aside`."""
    outputs = Outputs(df.sparkSession, output_base, top_n)
    if "doc_id" not in relation.fields:
        outputs.write(relation, df)
        return outputs
    run_concurrently(
        outputs.spark,
        lambda: outputs.write(relation, _filter_storable_rows(df)),
        lambda: list_set_aside(df, output_base),
    )
    return outputs


def export_run(
    spark: SparkSession, run: str, output_base: str, top_n: int = DEFAULT_TOP_N
) -> Outputs:
    """Export the six typed tables under `run` as TSV to another path, without recomputing weights.

    Ids that cannot be stored as TSV are excluded and listed in `step1/set_aside`. The weights still
    reflect the whole corpus.
    """
    outputs = Outputs(spark, output_base, top_n)
    with stage("input"):
        if (
            SharedPath(spark, run).qualified()
            == SharedPath(spark, output_base).qualified()
        ):
            raise ValueError("an export cannot take the place of the run that it reads")
        parquet_outputs = Outputs(spark, run, top_n, "parquet")
        tables = {
            relation: parquet_outputs.read(relation) for relation in RUN_RELATIONS
        }
    counts = tables.pop(COUNTS)
    totals = tables.pop(TOTALS)
    with stage("export"):
        outputs.withdraw(*RUN_RELATIONS)
        run_concurrently(
            spark,
            partial(
                outputs.write_counts,
                _filter_storable_rows(counts),
                _filter_storable_rows(totals),
            ),
            *(
                partial(outputs.write, relation, _filter_storable_rows(df))
                for relation, df in tables.items()
            ),
        )
        list_set_aside(totals, f"{output_base}/{COUNTING_FOLDER}")
    return outputs


def validate_archives(
    spark: SparkSession,
    archives: Mapping[str, tuple[DataFrame, Sequence[Relation]]],
    output_base: str,
) -> DataFrame:
    """Route every archived line to a typed table or to quarantine, and return the quarantine table.

    `archives` maps a source's name to its table of stored lines and its expected relations.
    Valid lines go to `<source>/<relation>`. Invalid lines keep their source location and get a
    `reason`: `stray_file`, `blank`, `field_count` or `number`.
    """
    invalid_dfs, writes = [], []
    for source, (lines, relations) in archives.items():
        quarantine_cols = [lit(source).alias("source"), *lines.columns, "reason"]
        unmatched_df = lines.filter(~tsv.is_relation_file(*relations))
        invalid_dfs.append(
            unmatched_df.withColumn("reason", lit("stray_file")).select(
                *quarantine_cols
            )
        )
        for relation in relations:
            validated_df = tsv.validate_lines(
                lines.filter(tsv.is_relation_file(relation)), relation
            )
            invalid_dfs.append(
                validated_df.filter(col("reason").isNotNull()).select(*quarantine_cols)
            )
            valid_df = validated_df.filter(col("reason").isNull()).select(
                *relation.columns
            )
            writes.append(
                partial(
                    publish_table, valid_df, f"{output_base}/{source}", relation.name
                )
            )
    write_quarantine = partial(
        publish_table,
        reduce(DataFrame.unionByName, invalid_dfs),
        f"{output_base}/{QUARANTINE}",
        "lines",
    )
    return run_concurrently(spark, write_quarantine, *writes)[0]


def _filter_storable_rows(df: DataFrame) -> DataFrame:
    return df.filter(tsv.is_storable(col("doc_id"))) if "doc_id" in df.columns else df
