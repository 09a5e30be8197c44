"""Hashed character and word n-gram features for a batch of texts, as a sparse matrix."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from termheft.llm.arrays import lengths_to_offsets, offsets_to_row_ids

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
WINDOW = 1 << 19

# The odd multipliers of the MurmurHash3 finaliser.
_MIX_FIRST = np.uint32(0x85EBCA6B)
_MIX_SECOND = np.uint32(0xC2B2AE35)


class SparseRows(NamedTuple):
    """A CSR matrix with one row per text, holding distinct `features` and their `values`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.features[span], self.values[span]

    def at_unit_length(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same features and the given values, L2-normalized per row."""
        row_ids = offsets_to_row_ids(self.offsets)
        norms = np.sqrt(np.bincount(row_ids, values * values, self.n_rows)).astype(
            np.float32
        )
        return self._replace(values=values / norms[row_ids])


def iter_ngram_keys(
    symbols: np.ndarray, offsets: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield a packed (row, feature) key per n-gram of 32-bit symbols, one chunk at a time."""
    for start in range(0, len(symbols), WINDOW):
        chunk = symbols[start : start + WINDOW + max(sizes) - 1]
        row_bits = (
            offsets_to_row_ids(np.clip(offsets - start, 0, len(chunk)), np.uint32)
            << FEATURE_BITS
        )
        hashes = np.ones(min(len(chunk), WINDOW), np.uint32)
        keys = []
        for size in range(1, max(sizes) + 1):
            last_symbols = chunk[size - 1 : size - 1 + WINDOW]
            hashes = (hashes[: len(last_symbols)] + last_symbols) * _MIX_FIRST
            hashes ^= hashes >> 15
            if size in sizes:
                start_row = row_bits[: len(last_symbols)]
                end_row = row_bits[size - 1 : size - 1 + WINDOW]
                features = (hashes * _MIX_SECOND) >> (32 - FEATURE_BITS)
                keys.append((start_row | features)[start_row == end_row])
        yield np.concatenate(keys)


def count_ngrams(key_chunks: Iterable[np.ndarray], n_rows: int) -> SparseRows:
    """Count feature occurrences per row. A row has at most `N_FEATURES` entries, however long."""
    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for chunk in key_chunks:
        chunk_keys, chunk_counts = np.unique(chunk, return_counts=True)
        if not len(keys):
            keys, counts = chunk_keys, chunk_counts
            continue
        positions = np.searchsorted(keys, chunk_keys)
        is_seen = keys.take(positions, mode="clip") == chunk_keys
        counts[positions[is_seen]] += chunk_counts[is_seen]
        keys = np.insert(keys, positions[~is_seen], chunk_keys[~is_seen])
        counts = np.insert(counts, positions[~is_seen], chunk_counts[~is_seen])
    offsets = lengths_to_offsets(np.bincount(keys >> FEATURE_BITS, minlength=n_rows))
    return SparseRows(keys & (N_FEATURES - 1), counts.astype(np.float32), offsets)
