"""Apply vectorized Python functions to a column in size-limited slices to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termheft.llm.arrays import lengths_to_offsets
from termheft.llm.cluster import ship_library
from termheft.llm.columns import quoted

SLICE_SIZE = 1 << 18
MIN_ROW_SIZE = 128


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of at most `max_size` bytes or list elements. A larger row gets its own slice.

    Slices are also capped at about `max_size / MIN_ROW_SIZE` rows, however short the rows are.
    """
    offsets = lengths_to_offsets(_row_sizes(values))
    start = 0
    while start < len(values):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + max_size // MIN_ROW_SIZE + 1)
        yield values.slice(start, end - start)
        start = end


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `target_bytes` bytes in `column`, preserving order."""
    pending, n_bytes = [], 0
    for batch in batches:
        start = 0
        for chunk in iter_slices(batch[column], target_bytes // 8):
            pending.append(batch.slice(start, len(chunk)))
            start = start + len(chunk)
            n_bytes = n_bytes + chunk.nbytes
            if n_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `input_col`.

    Existing columns with the same names are replaced. Only `input_col` is serialized to Python,
    and only once, regardless of how the new columns are filtered or used downstream.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_size):
                columns = [
                    pa.array(x, field.type) for x, field in zip(compute(chunk), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    other_cols = [quoted(name) for name in df.drop(*output_schema.names).columns]
    return df.select(*other_cols, inline(array(compute_udf(input_col))))


def _row_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.byte_width)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
