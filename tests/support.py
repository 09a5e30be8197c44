"""Shared test helpers."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import log
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termheft.sources.tables import INPUT_SCHEMAS, create_literal_df

# A corpus small enough to score by hand. Two of its five documents have no terms, so N is 3.
GOLDEN_LINES = [
    ("one.txt", "The cat sat on the mat."),
    ("one.txt", "CAT!"),
    ("two.txt", "A dog and a cat"),
    ("three.txt", "dog-dog, dog; 42"),
    ("stop.txt", "the and of it"),
    ("empty.txt", ""),
]
GOLDEN_IDF = {
    "cat": log(3),
    "dog": log(2.4),
    "mat": log(12),
    "sat": log(12),
    "42": log(12),
}
GOLDEN_RESULT = [
    (
        doc_id,
        term,
        f,
        total,
        f / total,
        GOLDEN_IDF[term],
        f / total * GOLDEN_IDF[term],
        rank,
    )
    for doc_id, term, f, total, rank in [
        ("one.txt", "cat", 2, 4, 1),
        ("one.txt", "mat", 1, 4, 2),
        ("one.txt", "sat", 1, 4, 3),
        ("two.txt", "cat", 1, 2, 1),
        ("two.txt", "dog", 1, 2, 2),
        ("three.txt", "dog", 3, 4, 1),
        ("three.txt", "42", 1, 4, 2),
    ]
]


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def documents(spark: SparkSession, *lines: tuple[str, str | None]) -> DataFrame:
    return create_literal_df(spark, lines, "doc_id string, text string")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to nine digits."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if isinstance(expected, list):
        records = [
            dict(zip(actual_table.column_names, row, strict=True)) for row in expected
        ]
        expected = pa.Table.from_pylist(records, actual_table.schema)
    elif isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    actual_table, expected = _sort_table(actual_table), _sort_table(expected)
    for name in actual_table.column_names:
        left, right = actual_table[name], expected[name]
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        elif not left.equals(right):
            mismatches = [
                (a, b) for a, b in zip(left.to_pylist(), right.to_pylist()) if a != b
            ]
            assert not mismatches, f"{name}: {mismatches[:5]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-nested columns, floats last, so rounding cannot reorder otherwise distinct rows."""
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
