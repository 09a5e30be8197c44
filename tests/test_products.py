from datetime import date
from math import log

from termheft import TermMatrix
from termheft.functions.text import UNFILTERED_TOKENIZER
from termheft.operators import sketches, stopwords
from termheft.plans import products
from termheft.sources.tables import create_literal_df
from tests.brute_force import Corpus
from tests.odd_tables import generate_documents
from tests.support import assert_tables_equal, documents, collect_sorted


def test_publish_corpora_overwrites_only_input_corpora(spark, tmp_path):
    def publish(*lines):
        docs = create_literal_df(
            spark, lines, "corpus string, doc_id string, text string"
        )
        return products.publish_corpora(docs, str(tmp_path))

    publish(("a", "d", "old"), ("b", "d", "kept"))
    assert collect_sorted(publish(("a", "d", "new")), "corpus", "term") == [
        ("a", "new"),
        ("b", "kept"),
    ]
    assert collect_sorted(publish(("a", "d", "the")), "corpus", "term") == [
        ("b", "kept")
    ]


def test_publish_daily_weights_overwrites_only_requested_days(spark, tmp_path):
    day1, day2 = date(2025, 3, 1), date(2025, 3, 2)

    def publish(day1_text, day2_text, days=None):
        lines = [("d1", day1, day1_text), ("d2", day2, day2_text)]
        docs = create_literal_df(spark, lines, "doc_id string, day date, text string")
        return products.publish_daily_weights(docs, str(tmp_path), days=days)

    publish("old", "older")
    assert_tables_equal(
        publish("new", "newer", days=[day2]),
        [(day1, "old", 1, 0.0), (day2, "new", 2, log(2)), (day2, "newer", 2, log(2))],
    )
    assert collect_sorted(publish("the", None, days=[day2]), "day", "term") == [
        (day1, "old")
    ]


def test_published_stop_list_can_be_used_for_scoring(spark, tmp_path):
    lines = [
        (f"d{d}", "um " * 20 + " ".join(f"w{d}x{i}" for i in range(50)))
        for d in range(10)
    ]
    docs = documents(spark, *lines)
    stop_list = products.publish_stop_list(
        TermMatrix.from_lines(docs, UNFILTERED_TOKENIZER), str(tmp_path)
    )
    assert_tables_equal(stop_list, [("um", 1, log(70 / 20))])
    matrix = stopwords.count_with_stop_list(
        docs, spark.read.parquet(str(tmp_path / "stop_words"))
    )
    assert collect_sorted(matrix.totals, "total") == [(50,)] * 10


def test_mass_summary_meets_size_and_error_bounds_with_hash_collisions(spark, tmp_path):
    lines = generate_documents(200)
    matrix = TermMatrix.from_lines(documents(spark, *lines))
    exact_mass = Corpus(lines).mass
    sketches.MassSummary.fit(matrix, error=0.001, depth=2, width=16).save(str(tmp_path))
    summary = sketches.MassSummary.load(spark, str(tmp_path))
    assert summary.heavy.count() + summary.grid.count() < 100 < len(exact_mass)
    estimates = dict(collect_sorted(summary.weigh(matrix.weights), "term", "mass"))
    assert all(
        -1e-9 <= estimates[term] - mass <= 0.2 for term, mass in exact_mass.items()
    )


def test_vocabulary_sketches_merge_across_runs(spark):
    def build_sketch(text):
        docs = create_literal_df(spark, [("c", text)], "corpus string, text string")
        return sketches.build_vocabulary_sketches(docs)

    merged = sketches.estimate_vocabulary_sizes(
        build_sketch("x y").union(build_sketch("y z z"))
    )
    assert collect_sorted(merged) == [("(all)", 5, 3), ("c", 5, 3)]


def test_frequent_terms_are_found_when_vocabulary_exceeds_sketch_size(spark):
    text_expr = (
        "concat('hot', id % 2, ' warm', id % 100, ' cold', id, ' icy', id) AS text"
    )
    heavy_hitters = collect_sorted(
        sketches.frequent_terms(spark.range(20_000).selectExpr(text_expr), share=0.02)
    )
    assert [term for term, _, _ in heavy_hitters] == ["hot0", "hot1"]
    assert all(
        abs(cf - 10_000) <= 0.005 * n_tokens for _, cf, n_tokens in heavy_hitters
    )
