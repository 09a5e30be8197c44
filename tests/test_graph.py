from collections import defaultdict

from termheft.operators.graph import connected_components, page_rank
from termheft.sources.tables import create_literal_df
from tests.support import assert_tables_equal, collect_sorted


def test_connected_components_of_long_chain_and_star(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = create_literal_df(
        spark, [*chain, *star, *star[:5], (5000, 5000)], "a int, b int"
    )
    members = defaultdict(list)
    for node, component in collect_sorted(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == [list(range(151)), list(range(1000, 1100))]
    assert all(component in nodes for component, nodes in members.items())


def test_page_rank_with_salted_hub_matches_power_iteration(spark):
    edges = [(0, n, n) for n in range(1, 30)] + [(1, 2, 7), (40, 41, 1)]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    out_weight = {
        node: sum(w for a, _, w in directed_edges if a == node)
        for node, _, _ in directed_edges
    }
    scores = dict.fromkeys(out_weight, 1 / len(out_weight))
    for _ in range(6):
        contribs = {
            n: sum(
                scores[a] * w / out_weight[a] for a, b, w in directed_edges if b == n
            )
            for n in scores
        }
        scores = {node: 0.15 / len(scores) + 0.85 * contribs[node] for node in scores}

    edges_df = create_literal_df(spark, edges, "a int, b int, weight int")
    assert_tables_equal(
        page_rank(edges_df, steps=6, links_per_salt=4), list(scores.items())
    )
