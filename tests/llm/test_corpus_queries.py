"""Check the built-in queries against plain Python references on the full sample tables."""

import zlib
from hashlib import sha256
from itertools import accumulate
from math import floor
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from termheft.llm import queries
from termheft.llm.token_ids import resolve_tokenizer_path
from tests.brute_force import read_table
from tests.llm import brute_force
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(folder) -> list[tuple]:
    return read(folder, "documents", "doc_id", "text")


def read(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(read_table(Path(folder), table_name, *columns))


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def encode(tokenizer_name: str, docs: list[tuple]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in docs
    ]


def test_bpe_round_trip(spark, folder, docs):
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for (doc_id, text), ids in zip(docs, encode(queries.BYTE_TOKENIZER, docs))
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, folder)) == expected


def test_source_mix(spark, folder, docs):
    mix = queries.source_mix(spark, folder).toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [
        len(brute_force.WORD_PATTERN.findall(text or "")) for _, text in docs
    ]
    aggregations = {"taken": "sum", "target": "max", "size": "max"}
    source_stats = mix.groupby("source", dropna=False).agg(aggregations)
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()


def test_nearest_embeddings(spark, folder):
    embeddings = read(folder, "embeddings", "vec_id", "embedding")
    vectors = [
        (id_, [floor(256 * x) for x in vector]) for id_, vector in embeddings if vector
    ]
    expected = brute_force.top_k_dot_products(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert collect_sorted(queries.nearest_embeddings(spark, folder)) == expected


def test_coded_token_files(spark, folder, docs):
    terminated_ids = [
        np.array([*ids, 1], "<u4") for ids in encode(queries.WORD_TOKENIZER, docs)
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, start in zip(
            docs, terminated_ids, accumulate(map(len, terminated_ids), initial=0)
        )
    ]
    assert collect_sorted(queries.coded_token_files(spark, folder)) == expected


def test_document_languages(spark, folder):
    labels = dict(read(folder, "documents", "doc_id", "lang"))
    actual = collect_sorted(queries.document_languages(spark, folder))
    assert [row[:2] for row in actual] == [
        (id_, zlib.crc32(b"%d" % id_) % 4 == 2) for id_ in labels
    ]
    assert (
        np.mean(
            [
                lang == labels[id_]
                for id_, is_holdout, lang, _ in actual
                if is_holdout and labels[id_]
            ]
        )
        > 0.97
    )


def test_near_duplicates(spark, folder, docs):
    assert collect_sorted(
        queries.near_duplicates(spark, folder)
    ) == brute_force.find_duplicate_groups(docs, 85)


def test_document_quality(spark, folder, docs):
    actual = collect_sorted(queries.document_quality(spark, folder))
    assert [row[:7] for row in actual] == [
        (id_, *brute_force.compute_quality_metrics(text)) for id_, text in docs
    ]
    predictions = {row[0]: row[7] for row in actual if not row[6]}
    labels = read(folder, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[id_] == label
                for id_, label in labels
                if id_ in predictions and label is not None
            ]
        )
        > 0.98
    )


def test_repeated_passages(spark, folder, docs):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in brute_force.without_repeats(docs)
    ]
    assert collect_sorted(queries.repeated_passages(spark, folder)) == expected
