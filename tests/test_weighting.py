from math import exp, log

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from termheft import TermMatrix, Tokenizer
from termheft.operators import stopwords
from termheft.operators.counting import (
    LARGE_DOCUMENT_CONF,
    count_lines,
    count_whole_documents,
)
from termheft.operators.weighting import join_totals, with_idf
from termheft.plans import products
from termheft.sizing import MAX_TASK_SETTING, MIN_TASK_SETTING
from termheft.sources.tables import create_literal_df
from tests.brute_force import Corpus
from tests.odd_tables import generate_documents
from tests.support import (
    GOLDEN_IDF,
    GOLDEN_LINES,
    GOLDEN_RESULT,
    assert_tables_equal,
    documents,
    collect_sorted,
    settings,
)

MEASURES = ("doc_id", "term", "f", "total", "tf", "idf", "tfidf")

text_strategy = st.none() | st.lists(
    st.sampled_from(["a", "b", "B", "the", "7", "é", "İ", " ", " ", "-", "\n"]),
    max_size=14,
).map("".join)


def test_golden_corpus(golden):
    assert golden.n_docs == 3
    assert collect_sorted(golden.totals) == [
        ("one.txt", 4),
        ("three.txt", 4),
        ("two.txt", 2),
    ]
    assert_tables_equal(
        golden.scores.select(*MEASURES), [row[:-1] for row in GOLDEN_RESULT]
    )


def test_keywords_differ_from_frequent_terms(golden):
    assert collect_sorted(golden.top_terms(1), "term") == [("cat",), ("cat",), ("dog",)]
    assert collect_sorted(golden.keywords(1), "term") == [("cat",), ("dog",), ("mat",)]


@pytest.mark.parametrize(("top_n", "n_rows"), [(-1, 0), (0, 0), (1, 3), (2, 6), (5, 7)])
def test_top_terms_returns_at_most_n_rows_per_document(golden, top_n, n_rows):
    assert golden.top_terms(top_n).count() == n_rows


@examples(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    lines=st.lists(
        st.tuples(st.sampled_from(["x", "X", "", "y"]), text_strategy), max_size=12
    )
)
def test_scores_match_reference_implementation(spark, lines):
    scores = TermMatrix.from_lines(documents(spark, *lines)).scores
    assert_tables_equal(
        scores.select(*MEASURES), [row[:-1] for row in Corpus(lines).result()]
    )


@examples(max_examples=15, deadline=None, derandomize=True, database=None)
@given(contents=st.lists(text_strategy, max_size=20))
def test_whole_document_counts_match_reference_implementation(spark, contents):
    docs = [(str(index), text) for index, text in enumerate(contents)]
    expected = [row[:4] for row in Corpus(docs).result()]
    assert_tables_equal(count_whole_documents(documents(spark, *docs)), expected)


def test_sharded_document_counts_match_reference_implementation(spark):
    lines = (
        generate_documents(40)
        + [("hot", text) for _, text in generate_documents(30, seed=1)]
        + [("hot", "same")] * 30
    )
    with settings(spark, {LARGE_DOCUMENT_CONF: "10", MIN_TASK_SETTING: "100"}):
        counts_df = count_lines(documents(spark, *lines))
    assert any("large-documents" in path for path in counts_df.inputFiles())
    assert_tables_equal(counts_df, [row[:4] for row in Corpus(lines).result()])


def test_skewed_document_is_distributed_across_tasks(spark):
    lines_df = spark.range(8000).selectExpr(
        "least(id, 800) AS doc_id", "concat('w', id) AS text"
    )
    with settings(spark, {LARGE_DOCUMENT_CONF: "10", MIN_TASK_SETTING: "100"}):
        output_files = [
            path for path in count_lines(lines_df).inputFiles() if "/cells-" in path
        ]
    rows_per_file_df = (
        spark.read.parquet(*output_files).groupBy("_metadata.file_name").count()
    )
    assert all(row_count < 1200 for _, row_count in collect_sorted(rows_per_file_df))


def test_long_lines_are_partitioned_by_byte_size(spark):
    lines = generate_documents(400, length=2) + [
        ("long", text) for _, text in generate_documents(60, length=500, seed=1)
    ]
    size_conf = {
        LARGE_DOCUMENT_CONF: "10000",
        MIN_TASK_SETTING: "100",
        MAX_TASK_SETTING: "16000",
    }
    with settings(spark, size_conf):
        counts_df = count_lines(documents(spark, *lines))
    assert_tables_equal(counts_df, [row[:4] for row in Corpus(lines).result()])
    output_df = spark.read.parquet(
        *(path for path in counts_df.inputFiles() if "/cells-" in path)
    )
    tokens_per_file = [
        n for _, n in collect_sorted(output_df.groupBy("_metadata.file_name").sum("f"))
    ]
    assert len(tokens_per_file) > 8 and max(tokens_per_file) < sum(tokens_per_file) / 5


def test_default_idf_is_normalized_and_upper_bounds_classical_idf(golden):
    default_idf = dict(collect_sorted(golden.weights, "term", "idf"))
    classical_idf = dict(
        collect_sorted(
            with_idf(golden.masses, golden.n_docs, "classical"), "term", "idf"
        )
    )
    assert sum(exp(-idf) for idf in default_idf.values()) == pytest.approx(1)
    assert classical_idf["cat"] == pytest.approx(log(3 / 2))
    assert all(default_idf[term] >= classical_idf[term] >= 0 for term in default_idf)


def test_rejects_unknown_idf_variant(golden):
    with pytest.raises(ValueError, match="variant"):
        with_idf(golden.masses, 3, "smooth")


def test_join_totals_sums_per_document_and_drops_zero_or_missing_totals(spark):
    counts = [("t", doc_id, 2) for doc_id in ("split", "zero", "missing", "huge")]
    totals = [("split", 3), ("split", 5), ("zero", 0), *[("huge", 10**18)] * 20]
    frequencies = join_totals(
        create_literal_df(spark, counts, "term string, doc_id string, f bigint"),
        create_literal_df(spark, totals, "doc_id string, total bigint"),
    )
    assert collect_sorted(frequencies, "doc_id", "tf") == [
        ("huge", 1e-19),
        ("split", 0.25),
    ]


def test_out_of_vocabulary_terms_count_toward_total_but_are_not_scored(
    spark, golden, tmp_path
):
    products.save_weights(golden, str(tmp_path))
    scores = products.score_with_saved_weights(
        documents(spark, ("n", "cat zebra")), str(tmp_path)
    )
    assert_tables_equal(scores, [("n", "cat", GOLDEN_IDF["cat"] / 2)])


@pytest.mark.parametrize("inline_words", [1, 100])
def test_stop_list_counts_are_independent_of_inline_threshold(spark, inline_words):
    docs = documents(spark, *GOLDEN_LINES)
    stop_list = create_literal_df(
        spark, [[" Cat, THE"], [None], ["dog"]], "word string"
    )
    expected = TermMatrix.from_lines(docs, Tokenizer({"cat", "the", "dog"})).cells
    assert_tables_equal(
        stopwords.count_with_stop_list(docs, stop_list, inline_words).cells, expected
    )
