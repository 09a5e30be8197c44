import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termheft.llm.bpe import build_codec
from termheft.llm.byte_pieces import pretokenize
from termheft.llm.lexicon import Lexicon, compile_lexicon
from termheft.llm.merges import ByteBpe
from termheft.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from termheft.llm.token_ids import resolve_tokenizer_path
from termheft.sources.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    none_last,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted

WORDS = st.text("abé", max_size=6).map(str.encode)
EDGE_CASE_CHARS = st.sampled_from("'''sstrevmld   \n\t\u00a0\u3000é1².")
EDGE_CASE_TEXT = st.text(EDGE_CASE_CHARS | st.characters(codec="utf-8"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe(resolve_tokenizer_path(BYTE_TOKENIZER))


def make_mmap_lexicon(directory, entries) -> Lexicon:
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


@settings(max_examples=300, deadline=None)
@given(batch=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_pretokenize_matches_reference_tokenizer(library, batch):
    words, offsets = pretokenize(pa.array(batch), [])
    for text, start, end in zip(batch, offsets, offsets[1:]):
        splits = library.pre_tokenizer.pre_tokenize_str(text)
        assert words[start:end].to_pylist() == [
            text[a:b].encode() for _, (a, b) in splits
        ]


@settings(deadline=None)
@given(
    words=st.lists(
        st.text("aeinst=-", min_size=1) | st.text("ae=", min_size=45), max_size=8
    )
)
def test_merge_matches_reference_tokenizer_for_short_and_long_words(
    library, vocabulary, words
):
    expected = [[token.id for token in library.model.tokenize(word)] for word in words]
    assert vocabulary.merge(pa.array(words, pa.string())).to_pylist() == expected


@settings(deadline=None)
@given(
    entries=st.dictionaries(WORDS, st.lists(st.integers(0, 3))),
    extra_words=st.lists(WORDS),
)
def test_lexicon_lookup_finds_exactly_the_compiled_entries(
    tmp_path_factory, entries, extra_words
):
    lookup_words = [*extra_words, *entries]
    lexicon = make_mmap_lexicon(tmp_path_factory.mktemp("lexicon"), entries)
    is_known, ids = lexicon.look_up(pa.array(lookup_words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in lookup_words]
    assert ids.to_pylist() == [entries.get(word, []) for word in lookup_words]


def test_lexicon_shares_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"talk": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = {a + b: [i, j] for a, i in stems.items() for b, j in suffixes.items()}
    # Expected arcs: w, t and j; "alk" and "ump"; "ing" and "ed"; one shared end-of-word arc.
    assert len(make_mmap_lexicon(tmp_path, entries).keys) == 3 + 6 + 5 + 1


@pytest.mark.parametrize("lexicon_words", [0, 50, 10_000])
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, library, lexicon_words
):
    long_text = generate_text(1, 160_000)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, generate_text(2, 300, "cc")]),
        (3, "one"),
        (None, "no id"),
    ]
    df = with_conflicting_columns(
        make_texts_df(spark, docs), "ids", "decoded", "word", "n"
    )
    codec = build_codec(df, resolve_tokenizer_path(BYTE_TOKENIZER), lexicon_words)
    actual = collect_sorted(
        codec.decode(codec.encode(df)), "doc_id", "ids", "decoded", "word"
    )
    expected = [
        (
            doc_id,
            library.encode(text or "", add_special_tokens=False).ids,
            text or "",
            "extra",
        )
        for doc_id, text in docs
    ]
    assert actual == sorted(expected, key=none_last)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(0, limit, 30).tolist() for limit in (256, 300, 50_257, 70_000)
    ]
    codec = build_codec(
        make_texts_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    df = create_literal_df(
        spark, enumerate([*sequences, None, [None, -1]]), "n int, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_sorted(codec.decode(df), "n", "decoded") == list(
        enumerate([*expected, "", ""])
    )
    assert codec.encode(make_texts_df(spark, [])).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path(WORD_TOKENIZER))
