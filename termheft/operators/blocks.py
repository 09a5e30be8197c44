"""Co-partition related rows of several tables into blocks for vectorized processing.

Joining a matrix to a term table shuffles each document across the cluster, and a per-document
aggregation then needs a second shuffle. Here documents stay in their blocks, and each block
receives each of its terms once. Rows are shuffled as *payloads*: compressed Arrow batches in a
binary column, which are much smaller than the equivalent rows and leave Spark very little to sort.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termheft.sizing import get_core_count, estimate_task_count

BLOCK_ROWS_CONF = "spark.termheft.blockRows"
DEFAULT_BLOCK_ROWS = 1 << 21
BATCH_BYTES = 1 << 26
PAYLOAD_BYTES = 1 << 22
PAYLOAD_SCHEMA = "block int, name string, data binary"
PACKED_BLOCK_SCHEMA = "block int, name array<string>, data array<binary>"

# A document key holds the block id in its high bits and the index within the block in these low bits.
SLOT_BITS = 32

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BlockedTables:
    """Serialized tables, repartitioned into one partition per block."""

    def __init__(self, payloads: DataFrame, n_blocks: int):
        self.parcels = payloads.repartitionById(n_blocks, "block").sortWithinPartitions(
            "block"
        )
        self.count = n_blocks

    def apply(
        self,
        func: Callable,
        schema: StructType | str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Run `func(block, **tables)` on each block and return the results as a DataFrame.

        `func` receives the tables that have rows in the block, from this instance and from the
        `side_input` payloads. It returns columns in schema order, or None for no rows.
        """
        schema, arrow_schema = _resolve_schemas(schema)

        def process_block(payloads: pa.Table) -> pa.Table:
            columns = func(
                payloads["block"][0].as_py(), **_deserialize_tables(payloads)
            )
            return pa.Table.from_batches(
                [] if columns is None else _to_typed_batches(columns, arrow_schema),
                arrow_schema,
            )

        return self._grouped(process_block, schema, side_input)

    @contextmanager
    def resident(self) -> Iterator[None]:
        """Persist the blocks for the duration of the context, so only side inputs are shuffled."""
        self.parcels.persist(StorageLevel.DISK_ONLY)
        try:
            self.parcels.count()
            yield
        finally:
            self.parcels.unpersist()

    def _grouped(
        self, func: Callable, schema: StructType | str, side_input: DataFrame | None
    ):
        grouped = self.parcels.groupBy("block")
        if side_input is None:
            return grouped.applyInArrow(func, schema)
        cogrouped = grouped.cogroup(
            BlockedTables(side_input, self.count).parcels.groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(pa.concat_tables([left, right.cast(left.schema)])),
            schema,
        )


def get_block_rows(spark: SparkSession) -> int:
    """Return the target number of rows per block."""
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


def choose_block_count(df: DataFrame, scale: float = 1) -> int:
    """Choose enough blocks to use the cores and cap each at about `scale` times the target rows."""
    spark = df.sparkSession
    min_blocks = int(df.count() / (scale * get_block_rows(spark))) + 1
    return max(min_blocks, min(estimate_task_count(df), get_core_count(spark)))


def with_block(df: DataFrame, n_blocks: int, key: Column | str = "doc_id") -> DataFrame:
    """Add a `block` column by hash partitioning on `key`."""
    return df.withColumn("block", pmod(xxhash64(key), lit(n_blocks)).cast("int"))


def replicate_to_blocks(
    table: DataFrame, blocked_df: DataFrame, *keys: str
) -> DataFrame:
    """Replicate each row of `table` to every `block` in which `blocked_df` has its join keys."""
    # One bitmask covers up to 64 blocks per key, so the routing table is barely larger than `table`.
    bit = expr("shiftleft(1L, block % 64)")
    routes = blocked_df.groupBy(
        *keys, (col("block") - col("block") % 64).alias("first_block")
    )
    joined = routes.agg(bit_or(bit).alias("block_bits")).join(
        table.hint("merge"), list(keys)
    )
    offsets = sequence(lit(0), length(F.bin("block_bits")) - 1)
    return (
        joined.withColumn("block_offset", explode(offsets))
        .where(bit_get("block_bits", "block_offset") == 1)
        .select(
            (col("first_block") + col("block_offset")).alias("block"), *table.columns
        )
    )


def pack(**tables: DataFrame) -> DataFrame:
    """Serialize named DataFrames into payloads. Each must have a `block` column."""

    def serialize_partition(
        name: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def serialize_buffer(
            buffered_batches: list[pa.RecordBatch],
        ) -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(buffered_batches)
            columns = serialize_tables(
                {name: (table["block"].to_numpy(), table.drop_columns("block"))}
            )
            return _split_into_batches(pa.table(columns, ["block", "name", "data"]))

        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= BATCH_BYTES:
                yield from serialize_buffer(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield from serialize_buffer(buffer)

    payloads = [
        df.mapInArrow(partial(serialize_partition, name), PAYLOAD_SCHEMA)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, payloads)


def serialize_tables(
    tables: Mapping[str, tuple[np.ndarray | int, pa.Table]],
) -> list[pa.Array]:
    """Serialize named Arrow tables into payload columns, split by target block. Runs on executors."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    block_ids, names, payloads = [], [], []
    for name, (blocks, table) in tables.items():
        blocks = np.broadcast_to(blocks, len(table))
        # Sort equal document ids together so that they compress well.
        sort_keys = (
            [factorize(table["doc_id"])[0]] if "doc_id" in table.column_names else []
        )
        table = table.take(np.lexsort([*sort_keys, blocks]))
        target_blocks, sizes = np.unique(blocks, return_counts=True)
        for block, end, size in zip(target_blocks.tolist(), np.cumsum(sizes), sizes):
            for batch in _split_into_batches(table.slice(end - size, size)):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                block_ids.append(block)
                names.append(name)
                payloads.append(sink.getvalue().to_pybytes())
    return list(
        map(
            pa.array,
            (block_ids, names, payloads),
            (pa.int32(), pa.string(), pa.binary()),
        )
    )


def pack_block(block: int, **tables: pa.Table) -> list[pa.Array]:
    """Serialize a block's tables into the columns of one packed-block row. Runs on executors."""
    _, *payload_cols = serialize_tables(
        {name: (block, table) for name, table in tables.items()}
    )
    return [
        pa.array([block]),
        *(pa.ListArray.from_arrays([0, len(x)], x) for x in payload_cols),
    ]


def map_block_pairs(
    packed_blocks: DataFrame, load: Callable, func: Callable, schema: StructType | str
) -> DataFrame:
    """Return the rows `func(left, right)` yields for each unordered block pair, including self-pairs.

    `func` receives the results of `load(block, **tables)`, with two blocks loaded at a time. The
    stored blocks are re-read where needed, since a shuffle would write a copy to disk for each pair.
    """
    schema, arrow_schema = _resolve_schemas(schema)

    def process_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = {}
        for pair in (pair for batch in batches for pair in zip(*batch.columns)):
            blocks = [row["block"].as_py() for row in pair]
            cache = {block: cache[block] for block in blocks if block in cache}
            for block, row in zip(blocks, pair):
                if block not in cache:
                    payloads = pa.table({x: row[x].values for x in ("name", "data")})
                    cache[block] = load(block, **_deserialize_tables(payloads))
            for columns in func(*map(cache.get, blocks)):
                yield from _to_typed_batches(columns, arrow_schema)

    left, right = (
        packed_blocks.select(struct("*").alias(side)) for side in ("one", "other")
    )
    left_block = col("one.block")
    right_block = col("other.block")
    # Alternate which block of a pair is on the left, to balance the pairs across tasks.
    is_canonical_pair = (left_block <= right_block) == (
        (left_block + right_block) % 2 == 0
    )
    pairs = left.crossJoin(right.hint("shuffle_replicate_nl")).where(is_canonical_pair)
    return pairs.mapInArrow(process_pairs, schema)


def factorize(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the integer codes and the distinct values."""
    if pa.types.is_nested(values.type):
        codes, _ = factorize(
            pa.chunked_array([map(repr, values.to_pylist())], pa.string())
        )
        return (
            codes,
            values.take(np.unique(codes, return_index=True)[1]).combine_chunks(),
        )
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def index_in(
    values: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each value's index in `value_set`, an array of distinct values, or -1 if absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and sizes."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _deserialize_tables(payloads: pa.Table) -> dict[str, pa.Table]:
    chunks: dict[str, list[pa.Table]] = {}
    for name, data in zip(payloads["name"].to_pylist(), payloads["data"]):
        chunks.setdefault(name, []).append(pa.ipc.open_stream(data.as_py()).read_all())
    return {name: pa.concat_tables(tables) for name, tables in chunks.items()}


def _resolve_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return schema, to_arrow_schema(schema)


def _to_typed_batches(
    columns: Iterable, arrow_schema: pa.Schema
) -> list[pa.RecordBatch]:
    return _split_into_batches(
        pa.table(list(columns), arrow_schema.names).cast(arrow_schema)
    )


def _split_into_batches(table: pa.Table) -> list[pa.RecordBatch]:
    return table.to_batches(len(table) * PAYLOAD_BYTES // (table.nbytes + 1) + 1)
