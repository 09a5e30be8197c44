"""Validate every query against its reference SQL, a brute-force implementation or error bounds."""

import inspect
import math
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pytest

from termheft.operators.counting import LARGE_DOCUMENT_CONF
from termheft.queries import (
    audits,
    estimates,
    retrieval,
    runs,
    streams,
    updates,
    weights,
)
from termheft.queries.sql import SAVED_WEIGHTS
from termheft.sizing import MIN_TASK_SETTING
from tests.brute_force import Corpus, extract_file_lines, read_table, words
from tests.odd_tables import UNIFORM_TABLES, EDGE_CASE_TABLES, write_tables
from tests.support import assert_tables_equal, run_sql

QUERIES = {
    name: query
    for module in (
        weights,
        runs,
        audits,
        updates,
        retrieval,
        streams,
        estimates,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
VECTOR_QUERIES = {
    "doc_vectors",
    "related_documents",
    "approx_nearest_documents",
}
# Force even tiny tables through the large-table code paths, with non-default session settings.
STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1000",
    LARGE_DOCUMENT_CONF: "300",
    MIN_TASK_SETTING: "100",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def parametrize_datasets(*names: str):
    cases = [
        (name, data)
        for name in names
        for data in ("sample", "odd", "strained", "empty")
    ]
    cases += [(name, "flat") for name in names if name in VECTOR_QUERIES]
    return pytest.mark.parametrize(("name", "data"), cases)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    datasets = {"odd": EDGE_CASE_TABLES, "flat": UNIFORM_TABLES, "empty": {}}
    paths = {
        key: write_tables(spark, tmp_path_factory.mktemp(key), datasets[key])
        for key in datasets
    }
    return {"sample": data_root / "sf0.01", "strained": paths["odd"], **paths}


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Yield futures for the selected queries, run concurrently as each mostly waits on small jobs."""
    stress_session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        stress_session.conf.set(key, value)

    def run_query(name: str, data: str):
        session = stress_session if data == "strained" else spark
        return QUERIES[name](session, str(folders[data])).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = dict.fromkeys((case["name"], case["data"]) for case in selected)
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name, data):
    return running[name, data].result()


@pytest.fixture
def folder(folders, data):
    return folders[data]


@pytest.fixture
def corpus(folder):
    return main_corpus(folder)


@pytest.fixture
def lines_of_files(folder):
    return extract_file_lines(
        read_table(folder, "corpus_files", "file_path", "file_bytes")
    )


@cache
def main_corpus(folder) -> Corpus:
    return Corpus(read_table(folder, "corpus_lines", "doc_id", "line"))


def to_tuples(table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


@parametrize_datasets("approx_nearest_documents")
def test_nearest_documents_have_exact_cosines_and_high_recall(result, corpus):
    cosines = corpus.cosines()
    neighbors_by_doc = defaultdict(list)
    for doc_id, rank, neighbor_id, cosine in sorted(to_tuples(result)):
        neighbors_by_doc[doc_id].append((-round(cosine, 9), neighbor_id))
        assert rank == len(neighbors_by_doc[doc_id]) <= 5
        assert cosine == pytest.approx(cosines[doc_id, neighbor_id])
    assert all(
        neighbors == sorted(set(neighbors)) for neighbors in neighbors_by_doc.values()
    )
    expected_pairs = {
        (a, b) for a, _, b, cosine in corpus.neighbors(5) if cosine >= 0.4
    }
    actual_pairs = {(a, b) for a, _, b, _ in to_tuples(result)}
    assert len(expected_pairs & actual_pairs) >= 0.9 * len(expected_pairs)


@parametrize_datasets(*REFERENCE_SQL)
def test_query_matches_reference_sql(name, result, folder):
    assert_tables_equal(result, run_sql(REFERENCE_SQL[name], folder))


@parametrize_datasets("corpus_scan")
def test_corpus_scan_returns_file_lines(result, lines_of_files):
    assert_tables_equal(result, lines_of_files)


@parametrize_datasets("weigh_folder")
def test_folder_run_matches_brute_force(result, lines_of_files):
    storable_lines = [
        (name, line) for name, line in lines_of_files if name == name.strip()
    ]
    assert_tables_equal(result, Corpus(storable_lines).result())


@parametrize_datasets("score_with_earlier_run")
def test_scores_files_and_lines_with_saved_weights(
    result, corpus, folder, lines_of_files
):
    saved_weights = dict(to_tuples(run_sql(SAVED_WEIGHTS, folder)))
    expected = [
        (source, doc_id, term, tf, tf * saved_weights[term])
        for source, reference in {
            "folder": Corpus(lines_of_files),
            "table": corpus,
        }.items()
        for doc_id, term, _, _, tf, *_ in reference.result()
        if term in saved_weights
    ]
    assert_tables_equal(result, expected)


@parametrize_datasets("stream_folder_counts")
def test_streaming_folder_counts_match_batch_counts(result, lines_of_files):
    assert_tables_equal(result, [row[:4] for row in Corpus(lines_of_files).result()])


@parametrize_datasets("tfidf_hashed")
def test_hashed_scores_match_brute_force(result, folder):
    def hash_terms(text):
        return [zlib.crc32(word.encode()) % 262144 for word in words(text)]

    hashed_corpus = Corpus(
        read_table(folder, "corpus_lines", "doc_id", "line"), hash_terms
    )
    assert_tables_equal(
        result, [(row[0], row[1], row[6]) for row in hashed_corpus.result()]
    )


@parametrize_datasets("approx_vocabulary_size")
def test_approx_vocabulary_size_is_within_tolerance(result, folder):
    lines = read_table(folder, "corpus_lines", "corpus", "line")
    exact_counts = Corpus(lines + [("(all)", line) for _, line in lines]).counts
    assert sorted(result["corpus"].to_pylist()) == sorted(exact_counts)
    for name, n_tokens, n_terms in to_tuples(result):
        assert n_tokens == exact_counts[name].total()
        assert n_terms == pytest.approx(len(exact_counts[name]), rel=0.05, abs=1)


@parametrize_datasets("approx_frequent_terms")
def test_approx_frequent_terms_has_no_false_negatives(result, corpus):
    n_tokens = corpus.cf.total()
    actual_terms = set(result["term"].to_pylist())
    assert {
        term for term, cf in corpus.cf.items() if cf >= 0.001 * n_tokens
    } <= actual_terms
    for term, cf, total in to_tuples(result):
        assert total == n_tokens
        assert corpus.cf[term] >= 0.0005 * n_tokens
        assert abs(cf - corpus.cf[term]) <= 0.0005 * n_tokens


@parametrize_datasets("approx_idf")
def test_approx_idf_mass_is_within_error_bound(result, corpus):
    assert sorted(result["term"].to_pylist()) == corpus.terms
    for term, n_docs, mass, idf in to_tuples(result):
        assert 0 < mass <= n_docs == len(corpus.counts)
        assert abs(mass - corpus.mass[term]) <= 0.0001 * n_docs
        assert math.isclose(idf, math.log(n_docs / mass))


@parametrize_datasets("approx_document_frequency")
def test_approx_document_frequency_is_within_tolerance(result, corpus):
    assert sorted(result["term"].to_pylist()) == corpus.terms
    for term, n_docs, df, idf in to_tuples(result):
        assert 1 <= df <= n_docs == len(corpus.counts)
        assert abs(df - corpus.df[term]) <= max(1, 0.1 * corpus.df[term])
        assert math.isclose(idf, math.log(n_docs / df))


@parametrize_datasets("approx_score_quantiles")
def test_approx_quantiles_are_within_rank_error(result, corpus):
    measures = {
        "total": np.array([terms.total() for terms in corpus.counts.values()]),
        "idf": np.array(list(corpus.idf.values())),
        "tfidf": np.array([row[6] for row in corpus.result()]),
    }
    assert len({row[:2] for row in to_tuples(result)}) == (18 if corpus.counts else 0)
    for measure, percent, value in to_tuples(result):
        assert np.mean(measures[measure] < value - 1e-9) <= percent / 100 + 0.001
        assert np.mean(measures[measure] <= value + 1e-9) >= percent / 100 - 0.001
