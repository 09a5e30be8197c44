"""Headerless, unquoted TSV, the interchange format for all stored relations.

Raw lines are represented as a DataFrame with a `line` column. Its other columns identify each
line's source and define the line order. Lines are read from files or from an archive table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    size,
    split,
    struct,
    translate,
    when,
)

from termheft.functions.scalars import prevent_inlining
from termheft.sources.filesystem import SharedPath
from termheft.sources.relations import IDF, Relation

Location = str | DataFrame

STALE_MARKER = "_STALE"
PARSE_ERRORS = {
    "number": "unreadable number",
    "line_break": "line break within a field",
}

_PADDING_CHARS = "".join(map(chr, range(0x21)))
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


class StaleOutputError(RuntimeError):
    """Raised when an output is partially written or an unfinished run was about to replace it."""


def is_storable(doc_id: Column) -> Column:
    """Check whether a document ID round-trips through TSV unchanged."""
    return ~doc_id.cast("string").rlike(r"\A\z|[\t\r\n]|\A[\x00-\x20]|[\x00-\x20]\z")


def is_relation_file(*relations: Relation) -> Column:
    """Check whether `file_name` starts with the file prefix of any of the relations."""
    condition = lit(False)
    for relation in relations:
        condition |= col("file_name").startswith(relation.prefix)
    return condition


def format_lines(df: DataFrame, relation: Relation) -> DataFrame:
    """Serialize the relation's fields into a tab-separated `line`, without quoting or trimming."""
    fields = [col(name).cast("string") for name in relation.columns]
    return df.select(concat_ws("\t", *fields).alias("line"))


def split_lines(lines_df: DataFrame, relation: Relation) -> DataFrame:
    """Split lines known to be valid into typed columns. The exact inverse of `format_lines`."""
    fields = split("line", "\t")
    dtypes = relation.fields.items()
    return lines_df.select(
        *[fields[i].cast(dtype).alias(name) for i, (name, dtype) in enumerate(dtypes)]
    )


def read_lines(
    spark: SparkSession, location: Location, *relations: Relation
) -> DataFrame:
    """Read the raw lines of the given relations into a single DataFrame.

    `location` is a DataFrame with `file_name` and `line` columns, a directory, a file or a glob.
    For a DataFrame or a directory, files are selected by the relations' file name prefixes.
    """
    if isinstance(location, DataFrame):
        return location.filter(is_relation_file(*relations))
    if not location:
        names = " and ".join(relation.name for relation in relations)
        raise ValueError(f"no location is given for the stored {names}")
    pattern = location.rstrip("/")
    prefixes = [relation.prefix for relation in relations]
    if (
        SharedPath(spark, pattern).is_folder()
        and pattern.rpartition("/")[2] not in prefixes
    ):
        pattern += "/{" + ",".join(prefixes) + "}*"
    raise_if_stale(spark, pattern)
    raise_if_stale(spark, pattern.rpartition("/")[0] or ".")
    return spark.read.text(pattern).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_offset"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )


def restore_lines(lines_df: DataFrame, relation: Relation, output_dir: str) -> str:
    """Write a relation's archived lines to part files in a new `output_dir`, preserving order.

    Embedded line breaks would split a record in two, so they are replaced with spaces.
    """
    sorted_df = lines_df.filter(is_relation_file(relation)).orderBy(
        "file_name", "byte_offset"
    )
    sorted_df.select(translate(coalesce("line", lit("")), "\r\n", "  ")).write.text(
        output_dir
    )
    return output_dir


def raise_if_stale(spark: SparkSession, folder: str) -> None:
    """Raise `StaleOutputError` if `folder` has a stale marker or an uncommitted write.

    Spark and Hadoop stage writes in `_temporary` until they are committed.
    """
    if SharedPath(spark, f"{folder}/{{{STALE_MARKER},_temporary}}").matches():
        raise StaleOutputError(
            f"{folder} is stale or half-written; finish the run that writes it"
        )


def validate_lines(
    lines_df: DataFrame, relation: Relation, target: Relation | None = None
) -> DataFrame:
    """Add the relation's typed columns and a rejection `reason`, which is null for valid lines.

    Leading and trailing control characters and spaces are trimmed. The reason is `blank`,
    `field_count` or `number`. A line from a table can contain a line feed; if it is in a field
    that will be written to the `target` relation's TSV output, the reason is `line_break`.
    """
    fields = col("fields")
    split_expr = split(btrim(coalesce("line", lit("")), lit(_PADDING_CHARS)), "\t")
    parsed_cols = {
        name: _parse_field(get(fields, position), dtype)
        for position, (name, dtype) in enumerate(relation.fields.items())
    }
    reason = when(fields[0] == "", "blank").when(
        size(fields) != len(parsed_cols), "field_count"
    )
    for name, dtype in relation.fields.items():
        if dtype != "string":
            reason = reason.when(parsed_cols[name].isNull(), "number")
        elif target and name in target.fields:
            reason = reason.when(parsed_cols[name].contains("\n"), "line_break")
    return (
        lines_df.withColumn("fields", prevent_inlining(split_expr))
        .withColumns({**parsed_cols, "reason": reason})
        .drop("fields")
    )


def parse_lines(
    lines_df: DataFrame,
    relation: Relation,
    lenient: bool = False,
    target: Relation | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse raw lines into typed rows, skipping blank lines and those with the wrong field count.

    Any error in `PARSE_ERRORS` fails the job unless `lenient` is set, which skips the line instead.
    """
    reason = col("reason")
    is_valid = reason.isNull()
    if not lenient:
        error_label = create_map(
            *(lit(x) for entry in PARSE_ERRORS.items() for x in entry)
        )[reason]
        error_message = concat(error_label, lit(" in "), "file_name", lit(": "), "line")
        is_valid = when(
            reason.isin(*PARSE_ERRORS), raise_error(error_message)
        ).otherwise(is_valid)
    return (
        validate_lines(lines_df, relation, target)
        .filter(is_valid)
        .select(*relation.columns, *keep)
    )


def read_relation(
    spark: SparkSession, location: Location, relation: Relation, lenient: bool = False
) -> DataFrame:
    """Read any stored relation as typed rows."""
    return parse_lines(read_lines(spark, location, relation), relation, lenient)


def parse_weights(lines_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse `(term, idf)` rows and deduplicate by `term`, keeping the last line for each."""
    order_cols = [name for name in lines_df.columns if name != "line"]
    weights_df = parse_lines(lines_df, IDF, lenient, keep=order_cols)
    return weights_df.groupBy("term").agg(
        max_by("idf", struct(*order_cols)).alias("idf")
    )


def _parse_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    value = text.try_cast(dtype)
    if dtype == "double":
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return when(text.rlike(_INTEGER_PATTERN), value)
