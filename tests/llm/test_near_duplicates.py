import random

import pytest
from pyspark.sql.functions import spark_partition_id

from termheft.llm import near_duplicates, prefix_filter
from termheft.llm.components import find_component_roots
from termheft.llm.lsh_forest import LshForest
from termheft.llm.near_duplicates import find_duplicates
from termheft.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted, settings


def generate_variants(
    seed: int, n_words: int, n_edits: int, n_variants: int
) -> list[str]:
    original = words(seed, n_words)
    rng = random.Random(seed)
    edits = [set(rng.sample(range(n_words), n_edits)) for _ in range(n_variants)]
    return [
        " ".join(
            f"edit{variant_index}" if i in positions else word
            for i, word in enumerate(original)
        )
        for variant_index, positions in enumerate(edits)
    ]


@pytest.fixture
def confirmations(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each exact shingle-set comparison."""
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return pair_counts


@pytest.mark.parametrize("percent", [80, 85])
def test_duplicate_groups_match_brute_force(spark, percent):
    source_words = words(1, 400)
    boilerplate = generate_text(2, 70)
    corpus = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "Ä b c",
        "ä b c",
        *(" ".join(source_words[start : start + 104]) for start in range(0, 290, 7)),
        *(generate_text(3, n_shingles + 4) for n_shingles in (100, 85, 68, 54)),
        *(f"{boilerplate} {generate_text(100 + i, 1 + i % 25)}" for i in range(150)),
        generate_text(4, 150),
        *generate_variants(4, 150, 2, 120),
        *generate_variants(5, 150, 2, 120),
        *[generate_text(6, 40)] * 50,
        *generate_variants(7, 90_000, 100, 2),
    ]
    docs = list(zip(random.Random(0).sample(range(-50, 5000), len(corpus)), corpus))
    report_df = find_duplicates(make_texts_df(spark, docs), LshForest(percent)).report()
    assert collect_sorted(report_df) == brute_force.find_duplicate_groups(docs, percent)


def test_large_groups_and_boilerplate_need_few_exact_comparisons(spark, confirmations):
    boilerplate = generate_text(1, 70)
    corpus = [
        *generate_variants(2, 200, 1, 600),
        *generate_variants(3, 150, 2, 600),
        generate_text(3, 150),
        *(f"{boilerplate} {generate_text(100 + i, 30)}" for i in range(600)),
    ]
    result = find_duplicates(make_texts_df(spark, enumerate(corpus)), LshForest(85))
    assert result.survivors().count() == 2 + 600
    assert sum(confirmations) < 4 * len(corpus)


def test_comparisons_against_one_document_avoid_skew_without_aqe(spark):
    ids_df = spark.range(3000, numPartitions=16)
    shingles_df = ids_df.selectExpr(
        "id AS doc_id", "10L AS size", "sequence(-9L, -1L) || array(id) shingles"
    )
    pairs_df = ids_df.selectExpr("id AS doc_id", "0L AS other")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges_df = near_duplicates._confirm(
            pairs_df, pairs_df.join(shingles_df, "doc_id"), shingles_df, 80
        )
        partition_sizes = [
            n for _, n in collect_sorted(edges_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1500


def test_pairs_between_singleton_and_large_component_avoid_skew(spark):
    postings_df = spark.range(1200).selectExpr(
        "7L AS shingle",
        "id AS doc_id",
        "10L AS size",
        "12L AS reach",
        "least(id, 1) AS component",
    )
    pairs_df = prefix_filter.find_cross_component_pairs(postings_df)
    assert set(collect_sorted(pairs_df)) == {(member, 0) for member in range(1, 1200)}
    partition_sizes = [
        n for _, n in collect_sorted(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    docs = [
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (5, text_a),
        (5, text_b),
        (4, text_b),
        (6, None),
    ]
    df = with_conflicting_columns(
        make_texts_df(spark, docs), "other", "component", "n_shingles", "size"
    )
    result = find_duplicates(df)
    assert collect_sorted(result.report()) == [
        *[(3, 26, 3, True)] * 2,
        (4, 26, 3, False),
        *[(5, 26, 3, False)] * 2,
        (6, 0, 6, True),
        (None, 26, None, True),
    ]
    assert result.survivors().columns == df.columns
    assert collect_sorted(result.survivors(), "doc_id", "text") == [
        (3, text_a),
        (6, None),
        (None, text_a),
    ]


def test_empty_input_has_no_duplicate_groups(spark):
    assert find_duplicates(make_texts_df(spark, [])).report().isEmpty()


def test_rejects_similarity_threshold_too_low_for_lsh_forest():
    with pytest.raises(ValueError, match="cannot find"):
        LshForest(percent=20)


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_are_independent_of_task_size(spark, links_per_task):
    rng = random.Random(0)
    ids = rng.sample(range(1000), 400)
    chain = list(zip(ids[:80], ids[1:81]))
    star = [(max(ids), id_) for id_ in ids[100:200]]
    edges = chain + star + [tuple(rng.choices(ids[200:], k=2)) for _ in range(120)]
    edges_df = create_literal_df(spark, edges, "doc_id long, other long")
    roots_df = find_component_roots(edges_df, links_per_task)
    expected = brute_force.find_connected_components(ids, edges)
    assert collect_sorted(roots_df) == sorted(
        (id_, root) for id_, root in expected.items() if id_ != root
    )
