import numpy as np
import pytest

from termheft.llm.top_k_search import top_k_inner_products, quantize
from termheft.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted


def vectors(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize(
    "spread, tile_cells", [(1, 1 << 21), (60, 2000), (1 << 28, 1 << 21)]
)
def test_top_k_matches_brute_force(spark, spread, tile_cells):
    matrix = np.random.default_rng(0).integers(-spread, spread + 1, (3000, 19))
    matrix[::3] = matrix[0]
    matrix[50] = 0
    candidates = list(enumerate(matrix.tolist()))
    queries = candidates[::25]
    result_df = top_k_inner_products(
        vectors(spark, queries), vectors(spark, candidates), 5, tile_cells
    )
    assert collect_sorted(result_df) == brute_force.top_k_dot_products(
        queries, candidates, 5
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
    ]
    rows += [(4, [-1]), (5, [0, 1, 7]), (6, [2**62, 2**62])]
    df = with_conflicting_columns(vectors(spark, rows), "tile", "own", "score", "rank")
    result_df = top_k_inner_products(df.filter("vec_id < 3"), df, 5)
    assert collect_sorted(result_df) == [
        (0, 1, 6, 2**63 - 1),
        (0, 2, 5, 2),
        (0, 3, 3, 0),
        (0, 4, 4, -1),
    ]
    assert top_k_inner_products(df, vectors(spark, []), 5).isEmpty()
    assert top_k_inner_products(vectors(spark, []), df, 5).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = [0.999, -0.001, float("nan"), float("inf"), -float("inf"), None]
    df = create_literal_df(spark, [(components,)], "embedding array<float>")
    assert df.select(quantize("embedding", 256)).first()[0] == [255, -1, *[None] * 4]
