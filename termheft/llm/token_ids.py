"""Encode text with the `tokenizers` library and pack the ids into one binary value per document."""

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from termheft.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_words,
)
from termheft.llm.batches import iter_slices, with_computed_columns
from termheft.llm.cluster import ship_library
from termheft.llm.columns import sanitize_text
from termheft.llm.merges import byte_alphabet

# Pre-tokenizer pattern of the lowercasing tokenizers that support word-by-word encoding.
WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END_OF_WORD_SUFFIX = "</w>"
SEPARATOR = "\x01"
WORDS_PER_CALL = 128
SLICE_BYTES = 1 << 24

# Latin, Greek and Cyrillic characters that are unchanged by NFC normalisation and lowercasing.
_NORMALIZED_CHARS = [
    x for x in map(chr, range(0x530)) if unicodedata.normalize("NFC", x).lower() == x
]
_PLAIN_WORD_PATTERN = f"^[{''.join(filter(str.isalpha, _NORMALIZED_CHARS))}]+$"
_BYTE_TO_CODE_POINT = np.array(
    [ord(" " if x == "Ġ" else x) for x in byte_alphabet()], "<u2"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the little-endian unsigned integer dtype used to pack a vocabulary's ids."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


class TokenIdPacker:
    """Encodes documents using a tokenizer JSON file and appends `end_id` to each.

    If `plain_specials` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_path: str, end_id: int, plain_specials: bool = False):
        self.config = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.plain_specials = plain_specials
        ids = Tokenizer.from_str(self.config).get_vocab().values()
        self.vocabulary_size = max(*ids, end_id) + 1
        self.id_type = id_type(self.vocabulary_size)

    def pack(self, docs: DataFrame) -> DataFrame:
        """Add a `packed_ids` column encoding the untruncated `text`. Null text yields only the end id."""
        encode = self.encoder(docs.sparkSession)
        schema = "packed_ids binary"
        return with_computed_columns(
            docs, sanitize_text(), schema, lambda texts: [encode(texts)], SLICE_BYTES
        )

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Return the executor-side function behind `pack`, for up to about `SLICE_BYTES` of text."""
        ship_library(spark)
        config = spark.sparkContext.broadcast(self.config)
        return _TaskEncoder(config, self.id_type, self.end_id, self.plain_specials)


class _TaskEncoder:
    """Executor-side encoder. If no token spans whitespace, encodes each distinct word once per slice."""

    def __init__(
        self, config: Broadcast, dtype: np.dtype, end_id: int, plain_specials: bool
    ):
        self.config, self.dtype = config, dtype
        self.end_id = end_id
        self.plain_specials = plain_specials

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.is_wordwise:
            chunks = self._encode_wordwise(texts)
        else:
            chunks = (
                self._encode(chunk.to_pylist(), self.tokenizer)
                for chunk in iter_slices(texts)
            )
        terminated = [
            to_binary_array(
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )
            for ids, offsets in chunks
        ]
        return pa.concat_arrays(terminated)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.config.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer

    @cached_property
    def is_wordwise(self) -> bool:
        config = json.loads(self.config.value)
        normalizers = (config["normalizer"] or {}).get("normalizers", [])
        first_step, *other_steps = (config["pre_tokenizer"] or {}).get(
            "pretokenizers", [{}]
        )
        whitespace_normalizer = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        split_options = {
            "pattern": {"Regex": WORDWISE_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        special_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            normalizers
            == [{"type": "NFC"}, whitespace_normalizer, {"type": "Lowercase"}]
            and first_step == {"type": "Split", **split_options}
            and [
                (x["type"], x.get("add_prefix_space"), x.get("use_regex"))
                for x in other_steps
            ]
            == [("ByteLevel", False, False)]
            and config["model"].get("end_of_word_suffix") == END_OF_WORD_SUFFIX
            and all(
                x.startswith("<|") and x.strip("<|>").isalpha() for x in special_tokens
            )
        )

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Pre-normalise ASCII text to reduce the number of distinct words.

        Lowercases ASCII letters unless they could combine with the next character, and inserts a
        space between an ASCII letter and following ASCII punctuation. Either step could create or
        break a special token, so both are skipped if any text contains `<|`.
        """
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            return texts.cast(pa.string())
        content, offsets = flatten_bytes(texts)
        content = content.copy()
        current, following = content[:-1], content[1:]
        is_letter = (content | 0x20) - ord("a") < 26
        current |= (is_letter[:-1] & (following < 0x80)).view(np.uint8) * np.uint8(0x20)
        insert_at = (
            np.flatnonzero(
                is_letter[:-1] & ~is_letter[1:] & (following - ord("!") < 94)
            )
            + 1
        )
        spaced = np.insert(content, insert_at, ord(" "))
        return to_binary_array(
            spaced, offsets + np.searchsorted(insert_at, offsets)
        ).view(pa.string())

    def _encode_wordwise(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunks = [split_words(self._simplified(chunk)) for chunk in iter_slices(texts)]
        distinct = pa.concat_arrays(
            [chunk.vocabulary for chunk in chunks]
        ).dictionary_encode()
        is_plain = pc.match_substring_regex(distinct.dictionary, _PLAIN_WORD_PATTERN)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_ids = self._encode_plain(distinct.dictionary.filter(is_plain))
        other_ids = self._encode_other(
            distinct.dictionary.filter(~is_plain).to_pylist()
        )
        encoded = pa.concat_arrays([plain_ids, other_ids])
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        for chunk, start in zip(
            chunks, lengths_to_offsets([len(chunk.vocabulary) for chunk in chunks])
        ):
            encoded_vocab = encoded.take(
                positions[distinct.indices.slice(start, len(chunk.vocabulary))]
            )
            content, byte_offsets = flatten_bytes(encoded_vocab.take(chunk.codes))
            yield content.view(self.dtype), byte_offsets[
                chunk.offsets
            ] // self.dtype.itemsize

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode words that need no normalisation or splitting directly with the tokenizer's model."""
        tokenizer, is_word_end = self._bare_model
        batches = to_list_array(
            words, np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        )
        content, offsets = flatten_bytes(pc.binary_join(batches, " "))
        byte_level_text = (
            _BYTE_TO_CODE_POINT.take(content).tobytes().decode("utf-16-le")
        )
        ids, _ = self._encode(
            (byte_level_text[start:end] for start, end in pairwise(offsets)), tokenizer
        )
        return to_binary_array(ids, np.append(0, np.flatnonzero(is_word_end[ids]) + 1))

    def _encode_other(self, words: list[str]) -> pa.Array:
        """Encode words in separator-delimited batches, or one by one if the separator is ambiguous."""
        delimiter = f" {SEPARATOR} "
        batches = (
            words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)
        )
        ids, _ = self._encode(
            (delimiter.join(batch) + delimiter for batch in batches), self.tokenizer
        )
        separator_ids, _ = self._encode([SEPARATOR], self.tokenizer)
        word_ends = (
            np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        )
        if len(word_ends) != len(words):
            return to_binary_array(*self._encode(words, self.tokenizer))
        return to_binary_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode(
        self, texts: Iterable[str], tokenizer: Tokenizer
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array(self.dtype.char), [0]
        for text in texts:
            ids.fromlist(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )
            offsets.append(len(ids))
        return np.array(ids, self.dtype), np.array(offsets)

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, np.ndarray]:
        """A tokenizer for words already in the byte-level alphabet, and a mask of end-of-word ids."""
        tokenizer = Tokenizer(self.tokenizer.model)
        vocab = self.tokenizer.get_vocab()
        tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        is_word_end[
            [id_ for token, id_ in vocab.items() if token.endswith(END_OF_WORD_SUFFIX)]
        ] = True
        return tokenizer, is_word_end
