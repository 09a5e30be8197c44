"""External-memory Burrows-Wheeler transform (BWT), LCP and suffix arrays of a string collection.

The arrays are built column by column (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
construction for next-generation sequencing datasets", 2012). Pass j inserts every string's suffix
of length j. It reads the previous pass's files sequentially and writes new ones a block at a time,
so only a few values per string are held in memory, never the full arrays.

Symbols range from 1 to 255. Each string ends in a unique sentinel, stored as 0, which sorts before
all symbols and after the sentinels of earlier strings.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np

from termheft.llm.arrays import lengths_to_offsets
from termheft.llm.cluster import resolve_filesystem

BLOCK_ROWS = 1 << 16
MAX_STRING_LENGTH = 255
NO_SUFFIX = -1

_SYMBOL_SHIFT = 24
_ROW_MASK = (1 << _SYMBOL_SHIFT) - 1
_SYMBOL_KEYS = np.arange(256, dtype=np.uint32) << _SYMBOL_SHIFT


class SuffixBlock(NamedTuple):
    """A block of consecutive rows in sorted suffix order.

    `bwt` is the symbol preceding a suffix, and `lcp` the length of its longest common prefix with
    the previous row. `suffix` is its id, assigned by string and then by start position, or
    `NO_SUFFIX` if it is below the minimum length.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


def iter_sorted_suffixes(
    strings: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
    folder: str,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[SuffixBlock]:
    """Yield all suffixes of a matrix of strings as blocks, in sorted order.

    Suffixes of at least `min_length` get ids. Spill files are written to `folder` and cleaned up.
    """
    suffix_offsets = lengths_to_offsets(np.maximum(lengths - min_length + 1, 0))
    string_ids = np.arange(len(lengths))
    zeros = np.zeros(len(lengths), np.uint8)
    inserts = _Insertions(string_ids, string_ids, zeros, zeros)
    files = _ColumnFiles(folder)
    try:
        for length in range(int(lengths.max(initial=-1)) + 1):
            start = lengths[inserts.string] - length
            values = {
                "bwt": strings[inserts.string, start - 1] * (start > 0),
                "lcp": inserts.lcp_above,
            }
            if length >= min_length:
                values["suffix"] = (suffix_offsets[inserts.string] + start).astype(
                    np.int32
                )
            tracker = _RankTracker(len(start))
            with closing(files) as prev_files:
                files = _ColumnFiles(folder)
                for block, rows, insert_ids in _merge_insertions(
                    prev_files, inserts, values, block_rows
                ):
                    files.append(block)
                    can_extend = start[insert_ids] > 0
                    tracker.scan(
                        block["bwt"],
                        block["lcp"],
                        rows[can_extend],
                        insert_ids[can_extend],
                    )
            inserts = tracker.extend(inserts.string, values["bwt"], len(lengths))
        for offset in range(0, files.n_rows, block_rows):
            n_rows = min(block_rows, files.n_rows - offset)
            yield SuffixBlock(
                *(files.read(name, n_rows) for name in SuffixBlock._fields)
            )
    finally:
        files.close()


def compute_window_ids(
    strings: np.ndarray, lengths: np.ndarray, width: int, folder: str
) -> np.ndarray:
    """Return an id per window of `width` symbols, by string and position. Equal windows share ids."""
    window_ids = np.empty(np.maximum(lengths - width + 1, 0).sum(), np.int64)
    last_id = -1
    for _, lcp, suffix in iter_sorted_suffixes(strings, lengths, width, folder):
        has_window = suffix != NO_SUFFIX
        is_new = lcp[has_window] < width
        window_ids[suffix[has_window]] = last_id + np.cumsum(is_new)
        last_id += np.count_nonzero(is_new)
    return window_ids


class _Insertions(NamedTuple):
    """The suffixes inserted in one pass, sorted by `row`, and their LCPs with adjacent rows."""

    row: np.ndarray
    string: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


class _ColumnFiles:
    """One spill file per column, written sequentially, read once, and deleted on close."""

    dtypes = {"bwt": np.uint8, "lcp": np.uint8, "suffix": np.int32}

    def __init__(self, folder: str):
        self.system, self.prefix = resolve_filesystem(f"{folder}/{uuid.uuid4().hex}.")
        self.streams: dict = {}
        self.n_rows = 0

    def append(self, block: dict[str, np.ndarray]) -> None:
        self.n_rows += len(block["bwt"])
        for name, values in block.items():
            if name not in self.streams:
                self.streams[name] = self.system.open_output_stream(self.prefix + name)
            self.streams[name].write(values)

    def read(self, name: str, n_rows: int) -> np.ndarray:
        """Read the next `n_rows` of a column. `suffix` has no file until a suffix gets an id."""
        dtype = np.dtype(self.dtypes[name])
        if name not in self.streams:
            return np.full(n_rows, NO_SUFFIX).astype(dtype)
        if self.streams[name].writable():
            self.streams[name].close()
            self.streams[name] = self.system.open_input_stream(self.prefix + name)
        return np.frombuffer(self.streams[name].read(n_rows * dtype.itemsize), dtype)

    def close(self) -> None:
        while self.streams:
            name, stream = self.streams.popitem()
            stream.close()
            self.system.delete_file(self.prefix + name)


def _merge_insertions(
    prev_files: _ColumnFiles,
    inserts: _Insertions,
    values: dict[str, np.ndarray],
    block_rows: int,
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Merge `inserts` into the previous rows, yielding (block, inserted positions, insert indices)."""
    total_rows = prev_files.n_rows + len(inserts.row)
    for start in range(0, total_rows, block_rows):
        end = min(start + block_rows, total_rows)
        lo, hi = np.searchsorted(inserts.row, [start, end])
        rows = inserts.row[lo:hi] - start
        is_existing = np.ones(end - start, bool)
        is_existing[rows] = False
        block = {
            name: np.empty(end - start, column.dtype) for name, column in values.items()
        }
        for name, column in block.items():
            column[is_existing] = prev_files.read(name, end - start - len(rows))
            column[rows] = values[name][lo:hi]
        predecessors = slice(*np.searchsorted(inserts.row, [start - 1, end - 1]))
        block["lcp"][inserts.row[predecessors] + 1 - start] = inserts.lcp_below[
            predecessors
        ]
        yield block, rows, np.arange(lo, hi)


class _RankTracker:
    """Computes the next pass's row for each inserted suffix (LF mapping) while streaming blocks.

    Suffixes extended by the same symbol keep their relative order, so the new row follows from that
    symbol's rank in the BWT, and the new neighbors are its previous and next occurrences. Only the
    last occurrence of each symbol needs to be carried over from earlier blocks.
    """

    def __init__(self, n_suffixes: int):
        self.rank = np.zeros(n_suffixes, np.int64)
        self.lcp_above, self.lcp_below = np.zeros((2, n_suffixes), np.uint8)
        self.n_passed = np.zeros(256, np.int64)
        self.carried_bwt = self.carried_lcp = np.empty(0, np.uint8)
        self.carried_rows = self.carried_which = np.empty(0, np.int64)

    def scan(
        self, bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, insert_ids: np.ndarray
    ) -> None:
        rows = np.concatenate([self.carried_rows, rows + len(self.carried_bwt)])
        insert_ids = np.concatenate([self.carried_which, insert_ids])
        bwt = np.concatenate([self.carried_bwt, bwt])
        lcp = np.concatenate([self.carried_lcp, lcp, lcp[:1]])

        keys = bwt.astype(np.uint32) << _SYMBOL_SHIFT | np.arange(
            len(bwt), dtype=np.uint32
        )
        insert_keys, symbols = keys[rows], bwt[rows]
        keys.sort()
        pos = np.searchsorted(keys, insert_keys)
        bucket_starts = np.searchsorted(keys, _SYMBOL_KEYS)
        bucket_ends = np.append(bucket_starts[1:], len(keys))
        self.rank[insert_ids] = self.n_passed[symbols] + pos - bucket_starts[symbols]

        mask = pos > bucket_starts[symbols]
        self.lcp_above[insert_ids[mask]] = 1 + _range_min_lcp(
            lcp, keys[pos[mask] - 1] & _ROW_MASK, rows[mask]
        )
        mask = pos + 1 < bucket_ends[symbols]
        self.lcp_below[insert_ids[mask]] = 1 + _range_min_lcp(
            lcp, rows[mask], keys[pos[mask] + 1] & _ROW_MASK
        )

        last_rows = np.sort(
            keys[bucket_ends[bucket_ends > bucket_starts] - 1] & _ROW_MASK
        ).astype(np.int64)
        self.n_passed += np.maximum(bucket_ends - bucket_starts - 1, 0)
        self.carried_bwt = bwt[last_rows]
        self.carried_lcp = _range_min_lcp(lcp, np.append(-1, last_rows[:-1]), last_rows)
        self.carried_rows, self.carried_which = (
            np.searchsorted(last_rows, rows[~mask]),
            insert_ids[~mask],
        )

    def extend(
        self, string_ids: np.ndarray, symbols: np.ndarray, n_sentinels: int
    ) -> _Insertions:
        symbol_counts = self.n_passed + np.bincount(self.carried_bwt, minlength=256)
        symbol_counts[0] = n_sentinels
        rows = lengths_to_offsets(symbol_counts)[symbols] + self.rank
        extendable = np.flatnonzero(symbols)
        order = extendable[np.argsort(rows[extendable])]
        return _Insertions(
            *(x[order] for x in (rows, string_ids, self.lcp_above, self.lcp_below))
        )


def _range_min_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each (start, end) row pair: the minimum of `lcp` over `(start, end]`."""
    bounds = np.empty(2 * len(start_rows), np.int64)
    bounds[0::2], bounds[1::2] = start_rows, end_rows
    return np.minimum.reduceat(lcp, bounds + 1)[0::2]
