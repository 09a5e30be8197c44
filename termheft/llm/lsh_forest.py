"""Candidate pairs of similar sets from an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree a set is labelled by a sequence of MinHash values. Sorting the labels flattens the
tree, so that sets with the longest common prefixes are adjacent. A *region* is an LSH bucket: the
sets that share a prefix of the minimum search depth. In a small region every pair is a candidate.
In a larger one the search descends until at most `leaf_size` sets share a prefix.

Descending can separate similar sets, so members of oversized regions are also flagged as *overflow*
for an exact method to check. Any two sets that share a region are thus paired or both flagged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from termheft.llm.arrays import mix64
from termheft.llm.batches import rebatch_by_size

PATH_DEPTH = 4
MAX_REGION_DEPTH = 12
SHINGLES_PER_CHUNK = 512
ENTRIES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LshForest:
    """An LSH forest with a false negative rate of `miss_rate` at Jaccard similarity `percent`."""

    percent: int
    n_trees: int = 32
    leaf_size: int = 4
    miss_rate: float = 4e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.region_depth < 1:
            raise ValueError(
                f"{self.n_trees} trees cannot find a similarity of {self.percent}%"
            )

    @property
    def region_depth(self) -> int:
        min_collision_prob = 1 - self.miss_rate ** (1 / self.n_trees)
        return min(
            int(log(min_collision_prob) / log(min(self.percent, 99) / 100)),
            MAX_REGION_DEPTH,
        )

    def labels(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return, per set and tree, the region prefix hash and one path byte per deeper MinHash."""
        signatures = np.full(
            (len(shingle_sets), len(self._multipliers)), 0xFFFFFFFF, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_CHUNK):
                chunk = shingles[start : start + SHINGLES_PER_CHUNK, None].astype(
                    np.uint32
                )
                np.minimum(
                    signature, (chunk * self._multipliers).min(axis=0), out=signature
                )
        signatures = signatures.reshape(len(shingle_sets), self.n_trees, -1)
        regions = mix64(np.arange(self.n_trees, dtype=np.uint64))
        for depth in range(self.region_depth):
            regions = mix64(regions + signatures[:, :, depth])
        paths = signatures[:, :, self.region_depth :].astype(np.uint8).view(">i4")
        return regions.view(np.int64), paths.astype(np.int32)

    def neighbors(self, labelled: DataFrame) -> DataFrame:
        """Find `(doc_id, other, strength)` candidates in `(doc_id, n_shingles, regions, paths)` rows.

        `other` is a smaller id, or null to flag the document as overflow. `strength` is the sum of
        the pair's common prefix depths. Range partitioning spreads a skewed region over many tasks.
        """
        per_tree = inline(arrays_zip("regions", "paths"))
        entries = labelled.select(per_tree, "doc_id", "n_shingles")
        sort_keys = ["regions", "paths", "doc_id"]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "regions", 8 * ENTRIES_PER_BATCH):
                yield from self._search(
                    *(column.to_numpy() for column in batch.columns)
                )

        sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        candidates = sorted_entries.mapInArrow(
            search_partition, "doc_id long, other long, depth byte"
        )
        return candidates.groupBy("doc_id", "other").agg(
            F.sum("depth").alias("strength")
        )

    def _search(
        self, regions: np.ndarray, paths: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs and overflow ids from a sorted batch.

        Sharing a region counts as depth 1, and each leading path byte in common adds 1.
        """
        diff_bits = (paths[1:] ^ paths[:-1]).view(np.uint32)
        n_common_bytes = sum(
            diff_bits >> 8 * n_low_bytes == 0 for n_low_bytes in range(PATH_DEPTH)
        )
        adjacent_depth = ((regions[1:] == regions[:-1]) * (1 + n_common_bytes)).astype(
            np.int8
        )
        depth_by_distance = {1: adjacent_depth}
        for distance in range(2, self.leaf_size + 1):
            depth_by_distance[distance] = np.minimum(
                depth_by_distance[distance - 1][:-1], adjacent_depth[distance - 1 :]
            )

        # For each entry, the greatest depth at which more than `leaf_size` entries share its prefix.
        overflow_depth = np.zeros(len(ids), np.int8)
        window_depth = depth_by_distance.pop(self.leaf_size)
        for shift in range(self.leaf_size + 1):
            shifted_view = overflow_depth[shift : shift + len(window_depth)]
            np.maximum(shifted_view, window_depth, out=shifted_view)

        for distance, depth in depth_by_distance.items():
            is_candidate = depth > overflow_depth[: len(depth)]
            if distance == 1:
                is_candidate |= depth == 1 + PATH_DEPTH
            pairs = np.flatnonzero(is_candidate) + np.array([[0], [distance]])
            passes_size_filter = 100 * sizes[pairs].min(axis=0) >= self.percent * sizes[
                pairs
            ].max(axis=0)
            pairs = pairs[:, passes_size_filter & (ids[pairs[0]] != ids[pairs[1]])]
            yield _to_candidate_batch(
                ids[pairs].max(axis=0), ids[pairs].min(axis=0), depth[pairs[0]]
            )

        # The first and last regions may continue in another batch, so flag them as overflow too.
        is_boundary = (regions == regions[0]) | (regions == regions[-1])
        overflow_ids = np.unique(ids[(overflow_depth > 0) | is_boundary])
        yield _to_candidate_batch(
            overflow_ids,
            pa.nulls(len(overflow_ids), pa.int64()),
            np.zeros(len(overflow_ids), np.int8),
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """MinHash multipliers. Shingles are already hashed, so an odd factor suffices to permute them."""
        seeds = np.arange(
            1, self.n_trees * (self.region_depth + PATH_DEPTH) + 1, dtype=np.uint64
        )
        return mix64(seeds).astype(np.uint32) | 1


def _to_candidate_batch(
    ids: np.ndarray, other_ids: np.ndarray | pa.Array, depths: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": ids, "other": other_ids, "depth": depths})
