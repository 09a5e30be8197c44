r"""Vectorized pre-tokenization: split texts into the words that byte-level BPE encodes separately.

The splits match those of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed for a whole slice at once from each byte's character class. Regex engines differ
in Unicode version, so character classes are derived by probing the tokenizers library itself.
"""

import re
import sys
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from termheft.llm.arrays import to_binary_array, flatten_bytes, run_start_mask

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
UNKNOWN, LETTER, NUMBER, OTHER, WHITE = range(5)

_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


def pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat binary array of words, and return it with each text's offsets.

    Each special token becomes a single word, and the text on either side is split independently.
    """
    data, offsets = flatten_bytes(texts)
    classes = _classify_bytes(data)
    special_spans = list(_find_special_tokens(data, offsets, special_tokens))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True
    is_split = is_boundary | np.append(run_start_mask(classes), True)

    # The last whitespace character before a word is split off, or prefixes the word if it is a space.
    is_whitespace = classes == WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_split[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_split[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in CONTRACTIONS:
        pos = apostrophes + 1
        for letter in suffix:
            pos = pos[~is_boundary[pos] & (data.take(pos, mode="clip") == letter)] + 1
        is_split[pos - len(suffix)], is_split[pos] = False, True

    for start, end in special_spans:
        is_split[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    if special_tokens and pattern.search(data):
        for start, end in pairwise(offsets):
            yield from (match.span() for match in pattern.finditer(data, start, end))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    classes = _classify_characters(np.arange(256)).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = _classify_characters(code_points)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point by the probe it forms one word with, defaulting to whitespace."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.unique(code_points[_char_class_cache[code_points] == UNKNOWN]):
        _char_class_cache[code_point] = WHITE
        for probe, char_class in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
            if len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1:
                _char_class_cache[code_point] = char_class
    return _char_class_cache[code_points]
