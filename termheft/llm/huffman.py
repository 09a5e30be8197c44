"""Canonical, length-limited Huffman codes for token ids.

An encoded stream is a sequence of 32-bit words, packed most significant bit first. The bit offset
of every block of ids is recorded as a checkpoint, so blocks can be decoded independently.
"""

from functools import cached_property

import numpy as np

from termheft.llm.arrays import lengths_to_offsets, run_start_mask

MAX_SUPPORTED_CODE_LENGTH = 24
IDS_PER_CHUNK = 1 << 14


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_length` by package-merge. Unused ids get 0.

    See Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes", 1990.
    """
    used_ids = np.flatnonzero(counts)
    if (
        not 1 <= max_length <= MAX_SUPPORTED_CODE_LENGTH
        or len(used_ids) > 1 << max_length
    ):
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded under a limit of {max_length} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_length):
        items = np.concatenate([counts[used_ids], packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used_ids))
        packages = items[order[:-1:2]] + items[order[1::2]]
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code defined by `lengths`. Codewords are assigned by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.longest = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        self._spans = 1 << (self.longest - lengths[self._ids].astype(np.int64))

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode `ids` and return the 32-bit words and the starting bit offset of each block."""
        words = np.zeros(len(ids) * self.longest // 32 + 2, "<u4")
        checkpoints = np.empty(-(-len(ids) // block_size), "<u8")
        step = block_size * max(IDS_PER_CHUNK // block_size, 1)
        n_bits = 0
        for start in range(0, len(ids), step):
            chunk = np.asarray(ids[start : start + step], np.int64)
            lengths = self.lengths.take(chunk)
            if not lengths.all():
                raise ValueError("an id has no code")
            offsets = lengths_to_offsets(lengths) + n_bits
            bit_offsets = offsets[:-1].view(np.uint64)
            n_bits = offsets[-1]
            # A code spans at most two adjacent words, and at least one code starts in every word.
            shifted = self._top_aligned.take(chunk) >> (bit_offsets & 31)
            word_pairs = np.bitwise_or.reduceat(
                shifted, np.flatnonzero(run_start_mask(bit_offsets >> 5))
            )
            chunk_words = words[offsets[0] >> 5 :][: len(word_pairs) + 1]
            chunk_words[:-1] |= (word_pairs >> 32).astype("<u4")
            chunk_words[1:] |= word_pairs.astype("<u4")
            checkpoints[start // block_size : (start + step) // block_size] = (
                bit_offsets[::block_size]
            )
        return words[: n_bits // 32 + 1], checkpoints

    def decode(
        self, words: np.ndarray, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ids per checkpoint. A stream's last block is padded with arbitrary ids.

        Decoding is vectorized across blocks, with one table lookup per block and step.
        """
        word_pairs = words.astype(np.uint64) << 32
        word_pairs[:-1] |= words[1:]
        id_table, length_table = self._tables
        bit_offsets = checkpoints.astype(np.uint64)
        ids = np.empty((block_size, len(bit_offsets)), np.uint32)
        for step in range(block_size):
            word_pair = word_pairs.take((bit_offsets >> 5).view(np.int64), mode="clip")
            lookahead = (word_pair << (bit_offsets & 31) >> (64 - self.longest)).view(
                np.int64
            )
            id_table.take(lookahead, mode="clip", out=ids[step])
            bit_offsets += length_table.take(lookahead, mode="clip")
        return ids.T

    @cached_property
    def _top_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._spans)[:-1].view(np.uint64) << (
            64 - self.longest
        )
        return codes

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from the next `longest` bits to the first encoded id and its code length."""
        ids = np.repeat(self._ids.astype(np.uint32), self._spans)
        return ids, self.lengths[ids]
