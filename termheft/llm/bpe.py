"""Byte-level BPE encoding and decoding, with a transducer lexicon of the corpus's frequent words.

Words are counted over the whole corpus, and the most frequent ones are compiled with their token
ids into a lexicon that every executor memory-maps. Other words fall back to BPE merges, so the ids
match those of the tokenizers library regardless of the lexicon's contents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from termheft.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_lists,
    lengths_to_offsets,
)
from termheft.llm.batches import iter_slices, with_computed_columns
from termheft.llm.byte_pieces import pretokenize
from termheft.llm.cluster import ship_file, ship_library
from termheft.llm.columns import sanitize_text
from termheft.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from termheft.llm.merges import ByteBpe
from termheft.llm.narrow_tables import materialize_narrow
from termheft.sources.scratch import scratch_block

MAX_LEXICON_WORDS = 1 << 16
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Codec:
    """BPE codec backed by a broadcast vocabulary and a lexicon file distributed to executors."""

    vocabulary: Broadcast
    lexicon_file: str

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add the token `ids` of each `text`, untruncated. Special tokens map to their own ids.

        Null or empty text produces no ids. Rows are encoded independently, so duplicates are
        preserved. An existing `ids` column is replaced; all other columns are kept.
        """
        return with_computed_columns(
            docs, sanitize_text(), "ids array<int>", self._encode, SLICE_BYTES
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's `ids` into a `decoded` text column, including special tokens.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return with_computed_columns(
            encoded_df, col("ids"), "decoded string", self._decode
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run `encode` and then `decode` in one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> list:
            (ids,) = self._encode(texts)
            return [ids, *self._decode(ids)]

        schema = "ids array<int>, decoded string"
        return with_computed_columns(
            docs, sanitize_text(), schema, encode_and_decode, SLICE_BYTES
        )

    def _encode(self, texts: pa.Array) -> list[pa.Array]:
        vocabulary = self.vocabulary.value
        words, offsets = pretokenize(texts, vocabulary.specials)
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = _load_lexicon(self.lexicon_file).look_up(
            words.dictionary
        )
        fallback_ids = vocabulary.merge(words.dictionary.filter(~in_lexicon))
        indices = np.where(
            in_lexicon,
            np.arange(len(lexicon_ids)),
            len(lexicon_ids) + np.cumsum(~in_lexicon) - 1,
        )
        ids = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
            indices[words.indices.to_numpy()]
        )
        return [concat_lists(ids, offsets)]

    def _decode(self, id_lists: pa.ListArray) -> list[list[str]]:
        tokens = self.vocabulary.value.tokens
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(tokens) - 1
        token_bytes = tokens.take(
            np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
        )
        data, offsets = flatten_bytes(token_bytes)
        n_ids = id_lists.value_lengths().fill_null(0).to_numpy()
        row_bytes = to_binary_array(data, offsets[lengths_to_offsets(n_ids)])
        return [[text.decode(errors="replace") for text in row_bytes.to_pylist()]]


def build_codec(
    docs: DataFrame, tokenizer_path: str, lexicon_words: int = MAX_LEXICON_WORDS
) -> Codec:
    """Build a codec whose lexicon holds the `lexicon_words` most frequent words in `docs`.

    The codec can encode any text; the limit only bounds what is collected and shipped. Ties are
    broken by ascending word, and empty input yields a lexicon of only the special tokens.
    """
    spark = docs.sparkSession
    ship_library(spark)
    vocabulary = ByteBpe(tokenizer_path)
    vocab_broadcast = spark.sparkContext.broadcast(vocabulary)
    special_tokens = vocabulary.specials

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                pretokenize(texts, special_tokens)[0]
                for texts in iter_slices(batch["text"])
            ]
            batch_counts = pa.chunked_array(words, pa.binary()).value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["word", "n"])

    counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word binary, n long"
    )
    words = _most_frequent_words(
        counts_df.filter(length("word") <= MAX_WORD_BYTES), lexicon_words
    )
    entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    entries.update({token: [id_] for token, id_ in special_tokens.items()})
    return Codec(vocab_broadcast, ship_file(spark, compile_lexicon(entries), "lexicon"))


def _most_frequent_words(counts_df: DataFrame, n_words: int) -> pa.Array:
    """Return the top `n_words` words, prefiltered by a histogram cutoff to limit task output."""
    with scratch_block(counts_df.sparkSession):
        totals_df = materialize_narrow(
            counts_df.groupBy("word").agg(F.sum("n").alias("n")), "words"
        )
        histogram = totals_df.groupBy("n").count().orderBy(desc("n")).take(n_words)
        running_totals = accumulate(row["count"] for row in histogram)
        min_count = next(
            (
                row.n
                for row, total in zip(histogram, running_totals)
                if total >= n_words
            ),
            0,
        )
        top_words_df = (
            totals_df.filter(col("n") >= min_count)
            .orderBy(desc("n"), "word")
            .limit(n_words)
        )
        return top_words_df.toArrow()["word"].combine_chunks()


@lru_cache(maxsize=2)
def _load_lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))
