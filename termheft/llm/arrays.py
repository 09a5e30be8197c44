"""NumPy views of Arrow columns and vectorized operations on ragged arrays.

A ragged array is a flat array with `offsets`: row `i` runs from `offsets[i]` to `offsets[i + 1]`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit constants from the SplitMix64 generator.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: a ragged array of indices into `vocabulary`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array that has no nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buf, data_buf = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buf, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row offsets of a string array that has no nulls."""
    utf32 = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    offsets_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buf = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(parts: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the consecutive `parts` that make up each row."""
    return to_list_array(
        parts.flatten(), lengths_to_offsets(parts.value_lengths().to_numpy())[offsets]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer or boolean array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of elements that are equal in all `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)
