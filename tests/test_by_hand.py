"""Query tests with hand-computed expected results. All data, including bad records, is synthetic."""

from datetime import date
from math import log, sqrt

import pytest

from termheft.queries import audits, retrieval, updates, weights
from tests.odd_tables import timestamp_at, make_stored_line_rows, write_tables
from tests.support import GOLDEN_LINES, assert_tables_equal

CAT, DOG, RARE = log(3), log(2.4), log(12)


def make_corpus_rows(*lines: tuple) -> list[tuple]:
    """Build `corpus_lines` rows from `(doc_id, text)` or `(doc_id, text, corpus)` tuples."""
    return [
        (x[0], [*x, "main"][2], "box", offset, x[1]) for offset, x in enumerate(lines)
    ]


def make_arrival_rows(*docs: tuple) -> list[tuple]:
    """Build `arrivals` rows from `(hour, text)` or `(hour, text, feed)`, duplicating each row."""
    return [
        (f"d{i}", [*x, None][2], None, timestamp_at(x[0]), x[1])
        for i, x in enumerate(docs)
    ] * 2


def march_date(day: int) -> date:
    return date(2025, 3, day)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, str(write_tables(spark, tmp_path, tables))
    )


def test_doc_spot_check(run):
    docs = [(9, "unchosen"), (4, "b a1 B"), (-1, "the"), (7, "c")]
    expected = [(4, "a1", 1, 3, 1 / 3), (4, "b", 2, 3, 2 / 3), (7, "c", 1, 1, 1.0)]
    assert_tables_equal(run(audits.doc_spot_check, documents=docs), expected)


def test_empty_documents(run):
    lines = make_corpus_rows(
        *GOLDEN_LINES, ("stop.txt", None), ("stop.txt", "The"), ("one.txt", "of")
    )
    expected = [("stop.txt", 3, 5), ("empty.txt", 1, 0)]
    assert_tables_equal(run(audits.empty_docs, corpus_lines=lines), expected)


def test_tf_sum_check(run):
    lines = [
        *["a\tgood\t.5"] * 2,
        "a\tnear\t1.0000000005",
        "a\toff\t1.000000002",
        "a\tbad\tx",
    ]
    assert_tables_equal(
        run(
            audits.tf_sum_check,
            tf_lines=make_stored_line_rows({"part-0": lines, "_tmp": lines}),
        ),
        [
            ("good", 2, 1.0, True),
            ("near", 1, 1.0000000005, True),
            ("off", 1, 1.000000002, False),
        ],
    )


def test_top_terms_listing(run):
    lines = make_corpus_rows(
        *((doc_id, "u v w x y z z") for doc_id in "cba"), ("Z", "q")
    )
    ranking = [(1, "z", 2), (2, "u", 1), (3, "v", 1), (4, "w", 1), (5, "x", 1)]
    top_rows = [
        ("Z", 1, "q", 1),
        *((doc_id, *row) for doc_id in "abc" for row in ranking),
    ][:15]
    expected = [(position, *row) for position, row in enumerate(top_rows, 1)]
    assert_tables_equal(run(audits.top_terms_listing, corpus_lines=lines), expected)


def test_tfidf_listing(run):
    lines = ["a\tsmall\t9.0E-4", "a\ty\t0.1000000001", "a\tx\t0.1", *["b\tt\t5"] * 40]
    expected = [
        (1, "a", "x", 0.1),
        (2, "a", "y", 0.1000000001),
        (3, "a", "small", 0.0009),
    ]
    expected += [(position, "b", "t", 5.0) for position in range(4, 31)]
    assert_tables_equal(
        run(audits.tfidf_listing, score_lines=make_stored_line_rows({"part-0": lines})),
        expected,
    )


def test_stage_preview(run):
    counts = {
        "tfraw-0": [f"t\td\t{f}" for f in range(12, 0, -1)],
        "doctotal-0": ["d\t7"],
    }
    actual = run(
        audits.stage_preview,
        count_lines=make_stored_line_rows(counts),
        tf_lines=make_stored_line_rows({"part-0": ["y\ta\t1", "x\tb\t2"]}),
        idf_lines=make_stored_line_rows({"part-0": ["t\t3"]}),
        score_lines=make_stored_line_rows({"part-0": ["b\tx\t4", "a\ty\t5"]}),
    )
    expected = [("counts", f, "d", "t", f) for f in range(1, 11)]
    expected += [
        ("totals", 1, "d", None, 7),
        ("tf", 1, "b", "x", 2),
        ("tf", 2, "a", "y", 1),
    ]
    expected += [
        ("idf", 1, None, "t", 3),
        ("tfidf", 1, "a", "y", 5),
        ("tfidf", 2, "b", "x", 4),
    ]
    assert_tables_equal(actual, expected)


def test_common_terms(run):
    expected = [(1, "dog", 1.25, DOG), (2, "cat", 1.0, CAT)]
    expected += [(3, "42", 0.25, RARE), (4, "mat", 0.25, RARE), (5, "sat", 0.25, RARE)]
    assert_tables_equal(
        run(weights.common_terms, corpus_lines=make_corpus_rows(*GOLDEN_LINES)),
        expected,
    )


def test_search_by_tfidf(run):
    searches = [(1, "Cat dog CAT"), (2, "the")]
    scores = {"two.txt": (CAT + DOG) / 2, "three.txt": 0.75 * DOG, "one.txt": CAT / 2}
    assert_tables_equal(
        run(
            retrieval.search_tfidf,
            corpus_lines=make_corpus_rows(*GOLDEN_LINES),
            searches=searches,
        ),
        [(1, rank, *hit) for rank, hit in enumerate(scores.items(), 1)],
    )


def test_search_by_bm25(run):
    # The average document length is 10 / 3, giving length normalization terms of 1.38 and 0.84.
    assert_tables_equal(
        run(
            retrieval.search_bm25,
            corpus_lines=make_corpus_rows(*GOLDEN_LINES),
            searches=[(1, "cat")],
        ),
        [
            (1, 1, "one.txt", log(1.6) * 4.4 / 3.38),
            (1, 2, "two.txt", log(1.6) * 2.2 / 1.84),
        ],
    )


def test_relevance_feedback_expands_query_twice(run):
    # Query expansion adds b and then c, but not d. Their IDF is ln 4; the original term's is ln 8.
    lines = make_corpus_rows(("1", "start b"), ("2", "b c"), ("3", "c d"), ("4", "d e"))
    assert_tables_equal(
        run(retrieval.search_feedback, corpus_lines=lines, searches=[(7, "start")]),
        [(7, 1, "1", log(32) / 2), (7, 2, "2", log(4)), (7, 3, "3", log(4) / 2)],
    )


def test_doc_vectors_filter_terms_by_document_frequency(run):
    # Only x and y occur in at least two and at most half of the documents.
    # They have the same TF mass, so their weights differ only by term count.
    lines = make_corpus_rows(
        ("1", "x x y most"), ("2", "x y y most"), ("3", "most"), ("4", "once")
    )
    low, high = 1 / sqrt(5), 2 / sqrt(5)
    expected = [("1", 0, high), ("1", 1, low), ("2", 0, low), ("2", 1, high)]
    assert_tables_equal(run(retrieval.doc_vectors, corpus_lines=lines), expected)


def test_trending_terms_use_seven_day_lookback(run):
    docs = make_arrival_rows((0, "x"), (7 * 24, "x y"), (15 * 24, "x"))
    expected = [(march_date(1), 1, "x", 1, 0, 1.0), (march_date(16), 1, "x", 1, 0, 1.0)]
    expected += [(march_date(8), 1, "y", 1, 0, 2.0), (march_date(8), 2, "x", 1, 1, 1.0)]
    assert_tables_equal(run(updates.trending_terms, arrivals=docs), expected)


def test_vocabulary_growth(run):
    docs = make_arrival_rows((23.9, "x x y"), (24, None), (72, "y z"), (73, "z"))
    expected = [
        (march_date(1), 3, 2, 2, 3, 2),
        (march_date(2), 0, 0, 0, 3, 2),
        (march_date(4), 3, 2, 1, 6, 3),
    ]
    assert_tables_equal(run(updates.vocabulary_growth, arrivals=docs), expected)


def test_tfidf_as_of_arrival_uses_only_prior_days(run):
    docs = make_arrival_rows((0, "x y"), (24, "x z"), (25, "z"), (48, "z"))
    expected = [
        ("d1", "x", march_date(2), log(2) / 2),
        ("d3", "z", march_date(3), log(3 / 1.5)),
    ]
    assert_tables_equal(run(updates.tfidf_as_of_arrival, arrivals=docs), expected)


def test_edit_changes_keywords_of_another_document(run):
    lines = make_corpus_rows(("idle", "u v w x y z"), ("edited", "u"))
    edits = [
        (2, "edited", timestamp_at(1), timestamp_at(9), False, "stale"),
        (1, "edited", timestamp_at(2), timestamp_at(3), False, "v"),
    ]
    expected = [("idle", "u", "added"), ("idle", "v", "dropped")]
    expected += [("edited", "u", "dropped"), ("edited", "v", "added")]
    assert_tables_equal(
        run(updates.keyword_changes, corpus_lines=lines, doc_changes=edits), expected
    )


def test_corpus_profile(run):
    lines = make_corpus_rows(
        ("d", "x x y", "left"),
        ("d", "x", "right"),
        ("e", "z", "right"),
        ("f", "", "mute"),
    )
    expected = [
        ("left", 1, 1, 3, 2, 2, 3),
        ("right", 2, 2, 2, 2, 2, 1),
        ("mute", 1, 0, 0, 0, 0, 0),
    ]
    expected += [("(all)", 3, 2, 5, 3, 3, 4)]
    assert_tables_equal(run(audits.corpus_profile, corpus_lines=lines), expected)


def test_tokenizer_sensitivity(run):
    lines = make_corpus_rows(
        ("1", "the cat"), ("2", "x cat"), ("3", "of"), ("4", "cat cat")
    )
    expected = [
        ("default", 3, 5, 2, 0),
        ("keep_stopwords", 4, 7, 4, 2),
        ("min_length", 3, 4, 1, 1),
    ]
    assert_tables_equal(run(audits.tokenizer_sensitivity, corpus_lines=lines), expected)


def test_idf_drift(run):
    saved_idf = make_stored_line_rows(
        {"part-1": ["x\t9", "x\t0.5", "old\t2"], "part-0": ["x\t7"]}
    )
    expected = [
        ("x", "both", 0.5, log(2), log(2) - 0.5),
        ("y", "new", None, log(2), None),
    ]
    expected += [("old", "gone", 2.0, None, None)]
    assert_tables_equal(
        run(
            audits.idf_drift,
            corpus_lines=make_corpus_rows(("d", "x y")),
            idf_lines=saved_idf,
        ),
        expected,
    )


def test_saved_idf_coverage(run):
    docs = make_arrival_rows(
        (0, "x y y"), (1, "z", "unknown"), (2, "x", "wire"), (3, "the", "mute")
    )
    assert_tables_equal(
        run(
            audits.saved_idf_coverage,
            arrivals=docs,
            idf_lines=make_stored_line_rows({"part-0": ["x\t0"]}),
        ),
        [
            (march_date(1), "unknown", 2, 4, 3, 1, 0.75),
            (march_date(1), "wire", 1, 1, 0, 0, 0.0),
        ],
    )


def test_counts_totals_audit(run):
    counts = [f"t\t{doc_id}\t2" for doc_id in ("ok", "ok", "bare", "zero", "off")]
    totals = ["ok\t1", "ok\t3", "zero\t0", "off\t3", "orphan\t0"]
    count_lines = make_stored_line_rows({"tfraw-0": counts, "doctotal-0": totals})
    expected = [
        ("ok", 4, 4, "ok"),
        ("bare", 2, None, "no_total"),
        ("zero", 2, 0, "zero_total"),
    ]
    expected += [("off", 2, 3, "mismatch"), ("orphan", None, 0, "no_counts")]
    assert_tables_equal(
        run(audits.counts_totals_audit, count_lines=count_lines), expected
    )
