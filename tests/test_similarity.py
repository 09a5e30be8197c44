import pytest

from termheft import TermMatrix
from termheft.operators.similarity import (
    _VectorSpace,
    nearest_neighbors,
    find_similar_pairs,
)
from tests.brute_force import Corpus
from tests.odd_tables import generate_documents
from tests.support import assert_tables_equal, documents, settings

# Short texts give a wide range of cosine similarities. A third of the documents duplicate one text.
DIVERSE_LINES = generate_documents(120, length=6)
LINES = (
    DIVERSE_LINES
    + [(f"copy{n:02d}", DIVERSE_LINES[0][1]) for n in range(60)]
    + [("twin", DIVERSE_LINES[1][1])]
)


@pytest.fixture(scope="module")
def matrix(spark):
    return TermMatrix.from_lines(documents(spark, *LINES))


@pytest.mark.parametrize("threshold", [0.15, 0.5, 1.0])
def test_similar_pairs_match_brute_force(matrix, threshold):
    expected = [
        (a, b, cosine)
        for (a, b), cosine in Corpus(LINES).cosines().items()
        if a < b and round(cosine, 9) >= threshold
    ]
    assert_tables_equal(find_similar_pairs(matrix, threshold), expected)


def test_neighbors_above_guaranteed_cosine_are_exact(matrix):
    neighbors_df = nearest_neighbors(matrix, k=3, horizon=0.2, evidence=0.05).filter(
        "cosine >= 0.25"
    )
    assert_tables_equal(
        neighbors_df, [row for row in Corpus(LINES).neighbors(3) if row[3] >= 0.25]
    )


def test_finds_neighbors_sharing_only_their_more_frequent_terms(spark):
    def make_text(pair: int, side: int) -> str:
        shared_template = f"p{pair}w{{}} "
        unique_template = f"p{pair}s{side}w{{}} "
        return "".join(
            [
                *map(shared_template.format, range(10)),
                *map(unique_template.format, range(11)),
            ]
        )

    lines = [
        (f"d{pair}-{side}", make_text(pair, side))
        for pair in range(50)
        for side in range(2)
    ]
    expected = Corpus(lines).neighbors(5)
    assert expected[0][3] == pytest.approx(0.429, abs=0.001)
    assert_tables_equal(
        nearest_neighbors(TermMatrix.from_lines(documents(spark, *lines))), expected
    )


def generate_near_duplicates(count: int) -> list[tuple]:
    """Generate variants of one text, adding a unique term (1-3 times) and a rare shared term."""
    return [
        (
            f"d{n:04d}",
            generate_documents(1, length=40)[0][1]
            + f" own{n}" * (1 + n % 3)
            + f" few{n // 3}",
        )
        for n in range(count)
    ]


def test_neighbors_of_near_duplicates_are_exact(spark):
    lines = generate_near_duplicates(90) + generate_documents(30, seed=1)
    neighbors_df = nearest_neighbors(TermMatrix.from_lines(documents(spark, *lines)))
    expected = [row for row in Corpus(lines).neighbors(5) if row[3] >= 0.4]
    assert_tables_equal(neighbors_df.filter("cosine >= 0.4"), expected)


def test_finds_exact_and_near_duplicates_across_blocks(spark):
    lines = generate_near_duplicates(90) + [
        (f"x-{doc_id}", text) for doc_id, text in LINES
    ]
    matrix = TermMatrix.from_lines(documents(spark, *lines))
    corpus = Corpus(lines)
    with settings(spark, {"spark.termheft.blockRows": str(matrix.cells.count() // 10)}):
        pairs = find_similar_pairs(matrix).toArrow()
        neighbors = nearest_neighbors(matrix).toArrow()
    cosines = corpus.cosines().items()
    assert_tables_equal(
        pairs, [(a, b, x) for (a, b), x in cosines if a < b and round(x, 9) >= 0.5]
    )
    assert_tables_equal(neighbors, nearest_neighbors(matrix))


def test_candidate_count_scales_linearly_with_near_duplicates(spark):
    def count_candidates(n_docs: int) -> int:
        matrix = TermMatrix.from_lines(
            documents(spark, *generate_near_duplicates(n_docs))
        )
        return _VectorSpace.of(matrix, n_rivals=6)._candidates(0.33, 0.07).count()

    assert count_candidates(2000) < 4.2 * count_candidates(500) < 10 * 2000


def test_similar_pairs_rejects_zero_threshold(matrix):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(matrix, 0)
