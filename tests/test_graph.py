"""Compare graph operators with brute-force results on pathological graphs."""

import random
from itertools import combinations

import numpy as np

from sluice.operators.graph import (
    connected_components,
    links_by_shared_pair,
    weighted_pagerank,
)
from tests.helpers import assert_rows, make_df, collect_rows


def brute_force_components(edges) -> set[frozenset]:
    components = {}
    for u, v in edges:
        merged = components.get(u, frozenset([u])) | components.get(v, frozenset([v]))
        components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


def test_connected_components_with_long_chain_hub_and_self_loops(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
        (2, 2),
    ]
    expected = [
        (n, min(c)) for c in brute_force_components(edges) for n in c if n != min(c)
    ]
    assert_rows(
        connected_components(make_df(spark, edges * 2, "u long, v long")), expected
    )


def test_shared_pair_components_match_pairwise_comparison(spark):
    rng = random.Random(2)
    groups = [
        {int(60 * rng.random() ** 2) for _ in range(rng.randint(1, 4))}
        for _ in range(120)
    ]
    groups.append(set(range(30, 60)))
    rows = [
        (g, member, 100 * g + member)
        for g, group in enumerate(groups)
        for member in group
    ]
    expected = [
        (100 * g + member, 100 * h + member)
        for g, h in combinations(range(len(groups)), 2)
        if len(shared := groups[g] & groups[h]) > 1
        for member in shared
    ]
    links_df = links_by_shared_pair(
        make_df(spark, rows, "group int, member int, node long")
    )
    assert brute_force_components(collect_rows(links_df)) == brute_force_components(
        expected
    )


def test_shared_pair_link_count_is_linear_with_skewed_groups_and_members(spark):
    large_groups_df = spark.range(20_000).selectExpr(
        "id % 2 group", "id div 2 member", "id node"
    )
    frequent_members_df = large_groups_df.selectExpr(
        "-1 - member", "-1 - group", "node + 20000"
    )
    assert (
        links_by_shared_pair(large_groups_df.union(frequent_members_df)).count()
        <= 40_000
    )


def test_pagerank_converges_on_bipartite_graphs(spark):
    star = [(0, n, n) for n in range(1, 40)]
    path = [(n, n + 1, 1) for n in range(40, 70)]
    edges = [*star, *path, (71, 72, 1000), (72, 73, 1)]
    weights = np.zeros((74, 74))
    for u, v, weight in edges:
        weights[u, v] = weights[v, u] = weight
    exact = np.linalg.solve(
        np.eye(74) - 0.85 * weights / weights.sum(0), np.full(74, 0.15 / 74)
    )
    ranks_df = weighted_pagerank(make_df(spark, edges, "u int, v int, weight long"))
    assert_rows(ranks_df.select("node", "score"), enumerate(exact.tolist()), rel=1e-3)
