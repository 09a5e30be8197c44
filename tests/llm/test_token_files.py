from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termheft.llm.huffman import CanonicalCode, compute_code_lengths
from termheft.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from termheft.llm.token_files import (
    CODEBOOK,
    Shard,
    read_token_files,
    write_token_files,
)
from termheft.llm.token_ids import TokenIdPacker, resolve_tokenizer_path
from termheft.sources.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    none_last,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tests.support import settings as spark_settings


def make_packed_df(spark, docs, dtype="<u2"):
    packed_rows = [
        (id_, None if ids is None else np.array(ids, dtype).tobytes())
        for id_, ids in docs
    ]
    return create_literal_df(spark, packed_rows, "doc_id long, packed_ids binary")


@settings(deadline=None)
@given(
    counts=st.lists(st.integers(1, 1000), min_size=2, max_size=6),
    max_length=st.integers(3, 4),
)
def test_code_lengths_are_optimal_under_length_limit(counts, max_length):
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    min_cost = min(
        np.dot(x, counts) for x in candidates if sum(2.0**-length for length in x) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_length).astype(int)
    assert lengths.max() <= max_length and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min_cost


def test_canonical_codes_are_ordered_by_length_then_id():
    words, checkpoints = CanonicalCode(np.array([2, 3, 0, 1, 3], np.uint8)).encode(
        [3, 0, 1, 4], 2
    )
    assert f"{words[0]:032b}".startswith("0" + "10" + "110" + "111")
    assert checkpoints.tolist() == [0, 3]


@settings(deadline=None)
@given(
    ids=st.lists(st.integers(0, 3) | st.integers(0, 255)), block_size=st.integers(1, 9)
)
def test_blocks_decode_independently(ids, block_size):
    ids = np.array(ids, np.uint16)
    code = CanonicalCode(compute_code_lengths(np.bincount(ids, minlength=256) ** 4, 8))
    words, checkpoints = code.encode(ids, block_size)
    for block_index in range(len(checkpoints)):
        expected = ids[block_index * block_size :][:block_size]
        decoded = code.decode(
            words, checkpoints[block_index : block_index + 1], block_size
        )[0]
        assert decoded[: len(expected)].tolist() == expected.tolist()


def test_rejects_vocabulary_too_large_for_length_limit():
    with pytest.raises(ValueError, match="cannot be coded"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_packed_ids_match_reference_tokenizer(spark, name):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice(list("aJS'ts.,, \n\u030c\u00a0É9<|>"), 60))
        for _ in range(300)
    ]
    plain_texts = [text.replace("<|", "") for text in random_texts]
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *plain_texts,
                generate_text(1, 3000, "bb").title(),
                "END",
                ".x",
            ]
        )
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    packed_df = TokenIdPacker(resolve_tokenizer_path(name), 1).pack(
        with_conflicting_columns(make_texts_df(spark, docs), "packed_ids")
    )
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for _, ids in collect_sorted(packed_df, "doc_id", "packed_ids")
    ]
    assert actual == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in docs
    ]


@pytest.mark.parametrize("size, dtype", [(500, "<u2"), (100_000, "<u4")])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, size, dtype):
    rng = np.random.default_rng(0)
    docs = [
        (int(id_), rng.integers(0, size, id_ % 40).tolist())
        for id_ in rng.permutation(200)
    ]
    docs += [(-5, [size - 1] * 9000), (7, [0]), (7, [0]), (None, [2, 3]), (300, None)]
    output_dir = tmp_path / "with space"
    df = with_conflicting_columns(make_packed_df(spark, docs, dtype), "start", "shard")
    write_token_files(df, str(output_dir), size, block_ids=16, shard_ids=500)

    docs = sorted(((id_, ids or []) for id_, ids in docs), key=none_last)
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [(id_, start, len(ids), ids) for (id_, ids), start in zip(docs, starts)]
    assert collect_sorted(read_token_files(spark, str(output_dir))) == expected

    shards = [
        Shard.from_bytes(path.read_bytes())
        for path in sorted(output_dir.glob("*.huff"))
    ]
    code = CanonicalCode(np.frombuffer((output_dir / CODEBOOK).read_bytes(), np.uint8))
    assert len(shards) > 5
    assert (
        shards[1].ids(code, 37, 90).tolist()
        == [token_id for _, ids in docs[1:] for token_id in ids][37:90]
    )


def test_heavily_duplicated_row_is_spread_across_shards(spark, tmp_path):
    docs = [(1, [4]), *[(2, [5, 6])] * 2000, (3, [7])]
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_token_files(make_packed_df(spark, docs), str(tmp_path / "ids"), 10)
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [(id_, start, len(ids), ids) for (id_, ids), start in zip(docs, starts)]
    assert collect_sorted(read_token_files(spark, str(tmp_path / "ids"))) == expected
    shards = [
        Shard.from_bytes(path.read_bytes())
        for path in (tmp_path / "ids").glob("*.huff")
    ]
    assert max(len(shard.doc_ids) for shard in shards) < len(docs) / 3


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_packed_df(spark, []), str(tmp_path / "ids"), 10)
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_packed_df(spark, []), str(tmp_path / "ids"), 10)


def test_detects_corrupt_shard(spark, tmp_path):
    write_token_files(
        make_packed_df(spark, [(1, [1, 2, 3])]), str(tmp_path / "ids"), 10
    )
    (shard_path,) = (tmp_path / "ids").glob("*.huff")
    # Simulate corruption by overwriting the last byte.
    shard_path.write_bytes(shard_path.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path / "ids")).collect()
