"""Exact top-k maximum inner product search using columnar branch and bound.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is
cogrouped into one tile, so nothing is broadcast and neither side has to fit in memory. A tile
stores its vectors by dimension and accumulates inner products one block of dimensions at a time.
The contribution of the remaining dimensions is bounded by the product of the two residual norms.
Pairs whose upper bound cannot beat a query's k-th best score are pruned (de Vries et al., 2002).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from termheft.llm.cluster import ship_library
from termheft.operators.ranking import top_k
from termheft.sizing import get_core_count

TILE_CELLS = 1 << 21
TASKS_PER_CORE = 64
DIMENSION_BLOCKS = 8
QUERY_GROUP_SIZE = 128
FIRST_STRIPE, WIDEST_STRIPE = 64, 2048
COMPACTION_THRESHOLD = 0.05
INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(scale * value))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the top `k` candidates of each query.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Candidates with
    the same id as the query are excluded, and ties are broken by the smaller id. Each block holds
    about `tile_cells` components, which affects only partitioning, not the results.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clipped to the int64 range. Identical queries are deduplicated, queries with the same
    id share one ranking, and a duplicate candidate can occupy several ranks. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)
    queries = _drop_incomplete_vectors(queries).distinct()
    candidates = _drop_incomplete_vectors(candidates)
    n_query_blocks = _block_count(queries, tile_cells)
    n_candidate_blocks = max(
        _block_count(candidates, tile_cells), get_core_count(spark) // n_query_blocks
    )

    def group_by_tile(
        rows: DataFrame,
        n_blocks: int,
        n_other_blocks: int,
        stride: int,
        other_stride: int,
    ):
        block_id = pmod(
            xxhash64("vec_id", "vector", spark_partition_id()), lit(n_blocks)
        )
        replicated = rows.withColumn("own", block_id).withColumn(
            "other", explode(sequence(lit(0), lit(n_other_blocks - 1).cast("long")))
        )
        tile = (
            (col("own") * stride + col("other") * other_stride)
            .cast("int")
            .alias("tile")
        )
        n_tasks = min(
            n_query_blocks * n_candidate_blocks, TASKS_PER_CORE * get_core_count(spark)
        )
        partitioned = replicated.select(tile, "vec_id", "vector").repartitionById(
            n_tasks, "tile"
        )
        return partitioned.groupBy("tile")

    query_tiles = group_by_tile(
        queries, n_query_blocks, n_candidate_blocks, n_candidate_blocks, 1
    )
    candidate_tiles = group_by_tile(
        candidates, n_candidate_blocks, n_query_blocks, 1, n_candidate_blocks
    )
    tile_results = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    ranked = top_k(tile_results, k, ["query_id"], [desc("score"), "vec_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def _drop_incomplete_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _block_count(rows: DataFrame, tile_cells: int) -> int:
    n_rows, width = rows.agg(count("*"), F.max(size("vector"))).first()
    return n_rows * max(width or 0, 1) // tile_cells + 1


class _BlockedVectors:
    """Vectors sorted by id and split by dimension into `blocks` of shape (dimensions, vectors).

    `remaining[b]` is each vector's L2 norm over the dimensions after block `b`, rounded up.
    """

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        vectors = rows["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        columns = np.zeros((width, len(lengths)), np.int64)
        columns.T[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.blocks = np.array_split(columns, min(DIMENSION_BLOCKS, width))
        squared_norms = np.array(
            [np.square(block, dtype=float).sum(axis=0) for block in self.blocks]
        )
        suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * (
            1 + 1e-9
        )
        self.longest = suffix_norms[0].max()
        self.remaining = suffix_norms[1:]

    def compute_in(self, dtype: type) -> None:
        self.blocks = [block.astype(dtype) for block in self.blocks]
        if dtype is object:
            self.remaining = np.frompyfunc(int, 1, 1)(np.ceil(self.remaining))


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_rows.num_rows and candidate_rows.num_rows:
        sides = query_rows, candidate_rows
        width = max(
            x["vector"].combine_chunks().value_lengths().to_numpy().max() for x in sides
        )
        queries, candidates = map(partial(_BlockedVectors, width=max(width, 1)), sides)
        # Doubles represent integers exactly only up to 2**53; use Python integers for larger scores.
        for side in (queries, candidates):
            side.compute_in(
                float if queries.longest * candidates.longest < 2**52 else object
            )
        for start in range(0, len(queries.ids), QUERY_GROUP_SIZE):
            results.append(
                _search_group(
                    queries, slice(start, start + QUERY_GROUP_SIZE), candidates, k
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _search_group(
    queries: _BlockedVectors, group: slice, candidates: _BlockedVectors, k: int
) -> np.ndarray:
    """Scan the candidates in stripes of growing size, raising the pruning thresholds after each.

    Later candidates have larger ids and lose ties, so they must strictly exceed the threshold.
    """
    query_ids = queries.ids[group]
    thresholds = np.full(len(query_ids), -np.inf, queries.blocks[0].dtype)
    best = [np.empty(0, np.int64)] * 3
    start, stripe_size = 0, FIRST_STRIPE
    while start < len(candidates.ids):
        stripe = slice(start, start + stripe_size)
        query_idx, candidate_idx, scores = _prune_candidates(
            queries, group, candidates, stripe, thresholds
        )
        if scores.dtype == object:
            scores = np.clip(scores, INT64_INFO.min, INT64_INFO.max)
        new_hits = np.stack(
            [query_idx, candidates.ids[start + candidate_idx], scores.astype(np.int64)]
        )
        merged = np.concatenate(
            [best, new_hits[:, query_ids[query_idx] != new_hits[1]]], axis=1
        )
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        rank = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        best = merged[:, rank < k]
        kth_best = merged[:, rank == k - 1]
        thresholds[kth_best[0]] = kth_best[2]
        start = start + stripe_size
        stripe_size = min(2 * stripe_size, WIDEST_STRIPE)
    return np.stack([query_ids[best[0]], best[1], best[2]])


def _prune_candidates(
    queries: _BlockedVectors,
    group: slice,
    candidates: _BlockedVectors,
    stripe: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(query index, candidate index, score)` for the pairs above their query's threshold.

    Indices are relative to `group` and `stripe`. Each dimension block is one dense matrix product
    until most pairs have been pruned. The remaining pairs are then compacted into index arrays, and
    only their components are read.
    """
    left = [block[:, group] for block in queries.blocks]
    right = [block[:, stripe] for block in candidates.blocks]
    left_norms = queries.remaining[:, group]
    right_norms = candidates.remaining[:, stripe]
    scores, last_block = 0, len(left) - 1
    for block in range(len(left)):
        scores = scores + left[block].T @ right[block]
        max_gain = (
            np.outer(left_norms[block], right_norms[block]) if block < last_block else 0
        )
        is_active = scores + max_gain > thresholds[:, None]
        if np.count_nonzero(is_active) < COMPACTION_THRESHOLD * is_active.size:
            break
    query_idx, candidate_idx = np.nonzero(is_active)
    scores = scores[query_idx, candidate_idx]
    for block in range(block + 1, len(left)):
        scores = scores + (
            left[block][:, query_idx] * right[block][:, candidate_idx]
        ).sum(axis=0)
        max_gain = (
            left_norms[block][query_idx] * right_norms[block][candidate_idx]
            if block < last_block
            else 0
        )
        is_active = scores + max_gain > thresholds[query_idx]
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores
