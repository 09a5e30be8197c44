"""Text normalization and tokenizers."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collate,
    crc32,
    flatten,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    transform,
    zip_with,
)

# Default English stopwords, and the token regex applied to lowercased text.
STOPWORDS = tuple(
    "a an the and or but if then else when of on in to from by for with "
    "is are was were be been being it its".split()
)
TOKEN_PATTERN = "[a-z0-9]+"


def fold_case(text: Column | str) -> Column:
    """Lowercase with locale-independent Unicode rules; plain `lower` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def extract_tokens(text: Column | str) -> Column:
    """Return all matches of `[a-z0-9]+` in the lowercased text, in order."""
    return regexp_extract_all(fold_case(text), lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class Tokenizer:
    """Word tokenizer that drops `stopwords` (given in lowercase) and tokens below `min_length`."""

    stopwords: Collection[str] = STOPWORDS
    min_length: int = 1

    def tokens(self, text: Column | str) -> Column:
        """Return the array of candidate tokens, before filtering."""
        return extract_tokens(text)

    def keeps(self, token: Column) -> Column:
        """Return whether a token passes the stopword and length filters."""
        is_valid = (
            ~token.isin(sorted(self.stopwords)) if self.stopwords else token.isNotNull()
        )
        return (
            is_valid & (octet_length(token) >= self.min_length)
            if self.min_length > 1
            else is_valid
        )

    def term(self, token: Column) -> Column:
        """Map a token that passed the filters to the term it is counted under."""
        return token

    def terms(self, text: Column | str) -> Column:
        """Return the array of terms in a text, including duplicates."""
        return transform(F.filter(self.tokens(text), self.keeps), self.term)

    def explode(self, docs: DataFrame) -> DataFrame:
        """Explode the `text` column into a `term` column with one row per occurrence."""
        other_cols = [name for name in docs.columns if name != "text"]
        return (
            docs.select(*other_cols, F.explode(self.tokens("text")).alias("token"))
            .filter(self.keeps(col("token")))
            .select(*other_cols, self.term(col("token")).alias("term"))
        )


@dataclass(frozen=True)
class PhraseTokenizer(Tokenizer):
    """Tokenizer that emits word bigrams. A bigram never spans a filtered-out word."""

    def tokens(self, text: Column | str) -> Column:
        def to_bigrams(words: Column) -> Column:
            return zip_with(
                words, F.slice(words, 2, size(words)), lambda a, b: array(a, b)
            )

        return flatten(transform(array(extract_tokens(text)), to_bigrams))

    def keeps(self, token: Column) -> Column:
        return super().keeps(token[0]) & super().keeps(token[1])

    def term(self, token: Column) -> Column:
        return array_join(token, " ")


@dataclass(frozen=True)
class HashingTokenizer(Tokenizer):
    """Tokenizer that hashes words into CRC-32 buckets, bounding the size of the weight table."""

    buckets: int = 262144

    def term(self, token: Column) -> Column:
        return pmod(crc32(token.cast("binary")), lit(self.buckets)).cast("int")


DEFAULT_TOKENIZER = Tokenizer()
UNFILTERED_TOKENIZER = Tokenizer(stopwords=())
