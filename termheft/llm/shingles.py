"""Represent documents as sets of word shingles, each identified by a 64-bit hash."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termheft.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    positions = concat_ranges(words.offsets[:-1], n_shingles)
    doc_ends = np.repeat(words.offsets[1:], n_shingles)
    shingles = np.zeros(len(positions), np.uint64)
    for _ in range(width):
        shingles = mix64(
            shingles + hashes.take(positions, mode="clip") * (positions < doc_ends)
        )
        positions += 1
    for start, end in pairwise(lengths_to_offsets(n_shingles)):
        doc_shingles = np.sort(shingles[start:end])
        yield doc_shingles[run_start_mask(doc_shingles)]
