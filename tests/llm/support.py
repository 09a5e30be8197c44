"""Shared test corpora and helpers for the training-data operators. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from termheft.sources.tables import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ku ko mi mo na nu ra ro sa shi ta to ya yo".split(),
    "bb": "ber sch ung ein lich keit pf tz ach ü ö ver ge st".split(),
    "cc": "ла ни ко ст ов ен про ть ый ая ск до".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "1234 ... !!",
    "It's  they'll 'd we've I'M x''s\n\n  done. \n",
    "a\u00a0b\u2003c\u0085d\x1ce\u3000 f\u2028",
    "Ünïcödé 漢字 🙂🙂 e\u0301 J\u030c İstanbul ΟΔΟΣ \u212a",
    "before<|endoftext|> after <|startoftext|><|ENDOFTEXT|> <|endoftext|>",
    "nul\x00byte \x01 sep\x01 \ufffd",
    "x" * 5000,
    "tick tock " * 400,
]


def words(seed: int, n_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    return " ".join(words(seed, n_words, lang))


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's columns, plus a dotted name and a map column."""
    extra_columns = {name: lit("extra") for name in (*names, "row", "dotted.name")}
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def none_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]
