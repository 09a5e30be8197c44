"""Split text into overlapping fragments so that equal windows fall in fragments with equal keys.

A window's minimizer, or *anchor*, is the smallest hash among its fixed-length substrings, and a
fragment is a run of consecutive windows with the same anchor (Roberts et al., 2004). Every window
belongs to exactly one fragment.
"""

from dataclasses import dataclass

import numpy as np

from termheft.llm.arrays import HASH_MULTIPLIERS, concat_ranges, run_start_mask, mix64
from termheft.llm.collection_bwt import MAX_STRING_LENGTH

CHUNK_BYTES = 1 << 15
FRAGMENT_DTYPE = np.dtype([("anchor", "<u8"), ("start", "<u4"), ("n_windows", "u1")])


@dataclass(frozen=True)
class MinimizerSplitter:
    """Splits text into fragments by the minimizers of its `width`-byte sliding windows."""

    width: int

    def __post_init__(self) -> None:
        if not 8 <= self.width <= MAX_STRING_LENGTH:
            raise ValueError(f"a window must have 8 to {MAX_STRING_LENGTH} bytes")

    @property
    def anchor_bytes(self) -> int:
        return 8 * max(self.width // 16, 1)

    @property
    def most_windows(self) -> int:
        return min(self.width - self.anchor_bytes, MAX_STRING_LENGTH - self.width) + 1

    @property
    def longest(self) -> int:
        return self.width + self.most_windows - 1

    def fragments(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the fragments of a ragged array of texts. No fragment crosses a text boundary."""
        starts = range(0, len(content) - self.width + 1, CHUNK_BYTES)
        chunk_fragments = [self._step(content, offsets, start) for start in starts]
        return np.concatenate([np.empty(0, FRAGMENT_DTYPE), *chunk_fragments])

    def _step(self, content: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
        anchors = self._anchors(content[start : start + CHUNK_BYTES + self.width - 1])
        first, last = np.searchsorted(offsets, [start, start + len(anchors)])
        bounds = offsets[first : last + 1] - start
        is_run_start = run_start_mask(anchors)
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        text_ends = bounds[np.searchsorted(bounds, run_starts, "right")]
        run_ends = np.minimum(
            np.append(run_starts[1:], len(anchors)), text_ends - self.width + 1
        )

        # Periodic text produces long runs of one anchor, which are split into several fragments.
        n_fragments = np.maximum(-((run_starts - run_ends) // self.most_windows), 0)
        run_ids = np.repeat(np.arange(len(run_starts)), n_fragments)
        fragment_starts = (
            run_starts[run_ids]
            + concat_ranges(0 * run_starts, n_fragments) * self.most_windows
        )
        fragments = np.empty(len(run_ids), FRAGMENT_DTYPE)
        fragments["anchor"] = mix64(anchors[fragment_starts])
        fragments["start"] = start + fragment_starts
        fragments["n_windows"] = np.minimum(
            run_ends[run_ids] - fragment_starts, self.most_windows
        )
        return fragments

    def _anchors(self, content: np.ndarray) -> np.ndarray:
        words = (
            np.ndarray(len(content) - 7, "<u8", content, strides=1)
            * HASH_MULTIPLIERS[0]
        )
        words ^= words >> 32
        hashes = np.zeros(len(content) - self.anchor_bytes + 1, np.uint64)
        for shift in range(0, self.anchor_bytes, 8):
            hashes += words[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIERS[1]
        span = 1
        hashes_per_window = self.width - self.anchor_bytes + 1
        while span < hashes_per_window:
            shift = min(span, hashes_per_window - span)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            span = span + shift
        return hashes
