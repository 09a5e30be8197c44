import zlib

import pytest
from pyspark.sql.functions import lit

from termheft import HashingTokenizer, PhraseTokenizer, Tokenizer
from tests.support import documents, collect_sorted


def extract_terms(spark, text, tokenizer=Tokenizer()):
    docs_df = documents(spark, ("d", text))
    terms = docs_df.select(tokenizer.terms("text")).first()[0] or []
    assert collect_sorted(tokenizer.explode(docs_df), "term") == sorted(
        (term,) for term in terms
    )
    return terms


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("I’d", ["i", "d"]),
        ("it's", ["s"]),
        ("3.14 a_b", ["3", "14", "b"]),
        ("café Straße", ["caf", "stra", "e"]),
        ("İstanbul", ["i", "stanbul"]),
        ("\N{KELVIN SIGN}elvin", ["kelvin"]),
        ("this that not at as", ["this", "that", "not", "at", "as"]),
        ("  THE\tEnd\r\n", ["end"]),
        ("日本語", []),
        ("", []),
        (None, []),
    ],
)
def test_default_tokenization(spark, text, expected):
    assert extract_terms(spark, text) == expected


@pytest.mark.parametrize(
    ("tokenizer", "expected"),
    [
        (Tokenizer(stopwords=()), ["the", "x", "7", "files"]),
        (Tokenizer(stopwords={"files"}), ["the", "x", "7"]),
        (Tokenizer(min_length=2), ["files"]),
        (HashingTokenizer(min_length=2, buckets=100), [zlib.crc32(b"files") % 100]),
    ],
)
def test_tokenizer_options(spark, tokenizer, expected):
    assert extract_terms(spark, "The X-7 files", tokenizer) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("New York, new city", ["new york", "york new", "new city"]),
        ("king of spain", []),
        ("ha ha ha", ["ha ha", "ha ha"]),
        ("alone", []),
        (None, []),
    ],
)
def test_phrases_overlap_but_do_not_span_stopwords(spark, text, expected):
    assert extract_terms(spark, text, PhraseTokenizer()) == expected


def test_phrases_with_empty_stopword_list(spark):
    assert extract_terms(spark, "king of spain", PhraseTokenizer(())) == [
        "king of",
        "of spain",
    ]


def test_invalid_utf8_bytes_act_as_delimiters(spark):
    text = lit(b"AB\xffcd").cast("string")
    assert spark.range(1).select(Tokenizer().terms(text)).first()[0] == ["ab", "cd"]


def test_case_folding_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        assert extract_terms(spark, "TITLE é") == ["title"]
    finally:
        locale.setDefault(original_locale)
