from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termheft.llm import language, ngrams, quality
from termheft.llm.arrays import to_code_points
from termheft.llm.logistic import (
    FtrlOptimizer,
    LinearModel,
    by_sigmoid,
    by_temperature,
    softmax,
)
from termheft.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    none_last,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted

UNIT_MODEL = LinearModel(np.array([0]), np.ones((1, 2)), np.zeros(2))


def make_labelled_df(spark, examples):
    return create_literal_df(spark, examples, "text string, lang string")


def generate_spam(seed: int) -> str:
    """Generate synthetic spam text."""
    return generate_text(seed, 40).upper().replace(" ", "!!$ ")


@pytest.fixture(scope="module")
def language_model(spark):
    class_sizes = {"aa": 600, "bb": 100, "cc": 12}
    examples = [
        (generate_text(i, 30, lang), lang)
        for lang, n in class_sizes.items()
        for i in range(n)
    ]
    examples += [(None, "aa"), ("123", "dd"), (generate_text(0, 30, "bb"), None)]
    return language.fit_language_model(
        with_conflicting_columns(make_labelled_df(spark, examples), "label", "lot"), 90
    )


@pytest.mark.parametrize("window", [7, 1 << 19])
def test_ngrams_are_counted_per_row_for_any_window_size(monkeypatch, window):
    monkeypatch.setattr(ngrams, "WINDOW", window)
    batch = ["abracadabra", "", "é", "abra" * 9]
    counts = ngrams.count_ngrams(
        ngrams.iter_ngram_keys(*to_code_points(pa.array(batch)), (1, 3)), len(batch)
    )
    for row, text in enumerate(batch):
        expected = Counter(
            text[i : i + n] for n in (1, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts.row(row)[1]) == sorted(expected.values())


def test_l1_penalty_prunes_uninformative_features():
    labels = np.arange(400) % 2
    examples = [(np.array([i % 2, 2 + i]), np.ones(2, np.float32)) for i in range(400)]
    assert FtrlOptimizer(l1=1.0).fit(examples, labels, 2).features.tolist() == [0, 1]
    assert len(FtrlOptimizer(l1=0.0).fit(examples, labels, 2).features) == 402


@pytest.mark.parametrize("calibrate", [by_temperature, by_sigmoid])
def test_calibration_corrects_overconfidence(calibrate):
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(logits)) < softmax(logits)[:, 1]).astype(int)
    assert calibrate(UNIT_MODEL, 4 * logits, labels).weights[0, 0] == pytest.approx(
        0.25, rel=0.1
    )


def test_identifies_language_of_unseen_texts(spark, language_model):
    unseen = [
        (generate_text(1000 + i, 3 + i, lang), lang)
        for lang in SYLLABLES
        for i in range(40)
    ]
    predictions = language.identify_languages(
        make_labelled_df(spark, unseen), language_model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_edge_case_rows_get_a_language_or_undetermined(spark, language_model):
    mostly_bb_text = generate_text(1, 3, "aa") + " " + generate_text(1, 100_000, "bb")
    docs = [*enumerate([*EDGE_CASE_TEXTS, mostly_bb_text]), (None, "one"), (3, "one")]
    df = with_conflicting_columns(make_texts_df(spark, docs), "score", "lang_pred")
    predictions = language.identify_languages(df, language_model).collect()
    assert (
        len(predictions) == len(docs)
        and predictions[len(EDGE_CASE_TEXTS)].lang_pred == "bb"
    )
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    filtered_df = language.filter_by_language_score(df, language_model)
    assert filtered_df.dtypes == df.dtypes
    assert filtered_df.count() == sum(row.score >= 0.5 for row in predictions)


@pytest.mark.parametrize(
    "examples, expected", [([], ("und", 0)), ([("word", "aa")], ("aa", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, examples, expected):
    model = language.fit_language_model(make_labelled_df(spark, examples))
    docs_df = make_texts_df(spark, [(1, "text")])
    assert collect_sorted(
        language.identify_languages(docs_df, model), "lang_pred", "score"
    ) == [expected]
    assert language.filter_by_language_score(docs_df, model).count() == 1
    assert language.identify_languages(make_texts_df(spark, []), model).isEmpty()


def test_quality_metrics_match_brute_force(spark):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice(["a ", "b ", "\n", "#\r", "é"], 80)) for _ in range(100)
    ]
    boundary_texts = [
        f"{generate_text(1, 5)} {generate_text(2, n)} {generate_text(1, 5)}"
        for n in (39, 40)
    ]
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *boundary_texts,
                generate_text(3, 9),
                generate_text(4, 80_000),
            ]
        ),
        (None, "x"),
    ]
    scored_df = quality.score_quality(
        with_conflicting_columns(make_texts_df(spark, docs * 2), "kept", "n_words"),
        None,
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in docs * 2
    ]
    assert collect_sorted(scored_df, "doc_id", *columns) == sorted(
        expected, key=none_last
    )
    assert scored_df.filter("kept = base_failed").isEmpty()


def test_quality_model_rejects_unlabelled_spam_and_keeps_clean_text(spark):
    docs_df = make_texts_df(
        spark,
        [
            (i, generate_spam(i) if i % 4 == 0 else generate_text(i, 40))
            for i in range(400)
        ],
    )
    labels = [(i, int(i % 4 > 0)) for i in range(200)]
    labels += [(1, 1), (2, 0), (3, None), (None, 0), (-1, 0)]
    model = quality.fit_quality_model(
        docs_df, create_literal_df(spark, labels, "doc_id long, quality int"), 150
    )
    predictions = collect_sorted(
        quality.score_quality(docs_df, model).filter("doc_id >= 200"), "doc_id", "kept"
    )
    assert predictions == [(i, i % 4 > 0) for i in range(200, 400)]


def test_single_class_labels_produce_no_model(spark):
    labels_df = create_literal_df(spark, [(1, 1), (2, 0)], "doc_id long, quality int")
    assert (
        quality.fit_quality_model(make_texts_df(spark, [(1, "text")]), labels_df)
        is None
    )
    assert quality.score_quality(make_texts_df(spark, []), None).isEmpty()
