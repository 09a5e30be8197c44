"""A block-partitioned sparse matrix that stays cached on the executors during model fitting.

The matrix is shuffled once into blocks of documents. Terms are partitioned into the same number of
*shards*. Each pass shuffles only the term *factors* (short numeric arrays), one for each block that
contains the term.
"""

import sys
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termheft.operators.blocks import (
    PAYLOAD_SCHEMA,
    BlockedTables,
    get_block_rows,
    factorize,
    pack,
    index_in,
    replicate_to_blocks,
    serialize_tables,
)
from termheft.sources.scratch import materialize

# Index-encoded cells are compact, and larger blocks have fewer distinct terms per cell.
BLOCK_SCALE = 4

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BlockMatrix:
    """A matrix stored in `blocks`, with `routes` mapping each shard's terms to the blocks using them.

    Each block has `docs`, `terms` sorted by `term_key`, and `cells`, whose `doc` and `term` columns
    index into those two tables. `precision` is the type to use when shuffling estimates: `double`,
    or `float` if the matrix is large enough for shuffle size to matter.
    """

    blocks: BlockedTables
    routes: BlockedTables
    precision: str

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        terms: DataFrame,
        n_blocks: int,
        transform: Callable | None = None,
    ) -> "BlockMatrix":
        """Build from cells with a `block` column; `transform` may modify each block's three tables."""

        def encode_block(
            block: int, cells: pa.Table, terms: pa.Table
        ) -> list[pa.Array]:
            terms = terms.sort_by("term_key")
            doc_idx, doc_ids = factorize(cells["doc_id"])
            term_idx = index_in(cells["term"], terms["term"])
            values = {
                x: cells[x] for x in cells.column_names if x not in ("doc_id", "term")
            }
            cells = pa.table({"doc": doc_idx, "term": term_idx, **values}).take(
                np.lexsort([term_idx, doc_idx])
            )
            tables = cells, pa.table({"doc_id": doc_ids}), terms.drop_columns("term")
            tables = transform(*tables) if transform else tables
            return serialize_tables(
                {
                    x: (block, rows)
                    for x, rows in zip(("cells", "docs", "terms"), tables)
                }
            )

        def build_routes(block: int, terms: pa.Table) -> list[pa.Array]:
            keys = terms["term_key"].to_numpy()
            block_routes = pa.table(
                {"term_key": keys, "home": np.full(len(keys), block)}
            )
            return serialize_tables({"routes": (keys % n_blocks, block_routes)})

        raw_blocks = BlockedTables(
            pack(cells=cells, terms=replicate_to_blocks(terms, cells, "term")), n_blocks
        )
        payloads = materialize(raw_blocks.apply(encode_block, PAYLOAD_SCHEMA), "blocks")
        routes = BlockedTables(payloads.filter(col("name") == "terms"), n_blocks).apply(
            build_routes, PAYLOAD_SCHEMA
        )
        precision = (
            "float" if cells.count() > get_block_rows(cells.sparkSession) else "double"
        )
        return cls(
            BlockedTables(payloads, n_blocks),
            BlockedTables(materialize(routes, "routes"), n_blocks),
            precision,
        )

    @contextmanager
    def resident(self) -> Iterator[None]:
        """Keep the matrix cached on the executors for the duration of a fit."""
        with self.blocks.resident(), self.routes.resident():
            yield

    def sharded(self, term_factors: DataFrame, precision: str = "double") -> DataFrame:
        """Pack a table of term factors into payloads keyed by shard."""
        shard = (col("term_key") % self.routes.count).cast("int").alias("block")
        factor = col("factor").cast(f"array<{precision}>")
        return pack(factors=term_factors.select(shard, "term_key", factor))

    def distribute(self, sharded: DataFrame) -> DataFrame:
        """Sum the factors per term, then send each block its `factors` and the `totals`."""
        n_blocks = self.blocks.count

        def route_factors(
            shard: int, routes: pa.Table | None = None, **factor_tables: pa.Table
        ):
            if not factor_tables or routes is None:
                return None
            keys, sums, dtype = _sum_factors_by_key(factor_tables.values())
            indices = index_in(routes["term_key"], pa.array(keys))
            target_blocks = routes["home"].to_numpy()[indices >= 0]
            indices = indices[indices >= 0]
            factors = pa.table(
                {
                    "term_key": keys[indices],
                    "factor": matrix_to_factors(sums.astype(dtype)[:, indices]),
                }
            )
            totals = pa.table(
                {
                    "factor": matrix_to_factors(
                        np.tile(sums.sum(axis=1)[:, None], n_blocks)
                    )
                }
            )
            return serialize_tables(
                {
                    "factors": (target_blocks, factors),
                    "totals": (np.arange(n_blocks), totals),
                }
            )

        return self.routes.apply(route_factors, PAYLOAD_SCHEMA, sharded)

    def add_up(self, sharded: DataFrame) -> DataFrame:
        """Sum the factors per term and return them as a factor table."""

        def sum_shard(shard: int, **factor_tables: pa.Table) -> list:
            keys, sums, _ = _sum_factors_by_key(factor_tables.values())
            return [keys, matrix_to_factors(sums)]

        return BlockedTables(sharded, self.routes.count).apply(
            sum_shard, "term_key long, factor array<double>"
        )


def factors_to_matrix(factors: pa.Table, width: int) -> np.ndarray:
    """Convert a factor table to a matrix of shape `(width, len(factors))`. Runs on executors."""
    return (
        factors["factor"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(factors), width)
        .T
    )


def matrix_to_factors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array with one factor per column; the inverse of `factors_to_matrix`."""
    offsets = np.arange(matrix.shape[1] + 1) * len(matrix)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.T.ravel())


def pack_for_shards(
    keys: np.ndarray, matrix: np.ndarray, n_shards: int
) -> list[pa.Array]:
    """Serialize a block's partial term factors into payloads keyed by shard. Runs on executors."""
    partial_factors = pa.table({"term_key": keys, "factor": matrix_to_factors(matrix)})
    return serialize_tables({"shares": (keys % n_shards, partial_factors)})


def _sum_factors_by_key(
    tables: Collection[pa.Table],
) -> tuple[np.ndarray, np.ndarray, np.dtype]:
    """Return the distinct keys, their summed factors, and the dtype of the input factors."""
    keys = np.concatenate([x["term_key"].to_numpy() for x in tables])
    matrix = np.hstack([factors_to_matrix(x, len(x["factor"][0])) for x in tables])
    keys, group_ids = np.unique(keys, return_inverse=True)
    return keys, np.stack([np.bincount(group_ids, row) for row in matrix]), matrix.dtype
