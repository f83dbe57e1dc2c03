"""Test the graph operators on synthetic graphs with known results."""

import random
from collections import defaultdict
from itertools import pairwise, permutations

import pytest

from bannercast.operators.communities import detect_communities
from bannercast.operators.components import connected_components
from bannercast.operators.pagerank import pagerank
from tests.support import make_df


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(500), 500)
    star = [(1999, leaf) for leaf in range(1000, 1999)]
    edges_df = make_df(
        spark, [*pairwise(chain), *star, *star, (5000, 5000)], "one int, other int"
    )
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in range(1001, 2000)
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_pagerank_of_cycle_and_dangling_node(spark):
    edges = [("cycle", node, (node + 1) % 3, 1.0) for node in range(3)] + [
        ("dead end", 0, 1, 1.0)
    ]
    schema = "name string, source int, target int, probability double"
    scores = {
        row[:2]: row.score
        for row in pagerank(make_df(spark, edges, schema), "name").collect()
    }
    expected = {("cycle", node): 1 / 3 for node in range(3)}
    expected |= {("dead end", 0): 1 / 2.85, ("dead end", 1): 1.85 / 2.85}
    assert scores == pytest.approx(expected, rel=0.001)


def test_detects_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    pairs = [pair for clique in cliques for pair in permutations(clique, 2)]
    for clique in cliques:
        pairs += permutations([clique[-1], (clique[-1] + 1) % 30])
    edges = [("ring", *pair, 1) for pair in pairs]
    schema = "graph string, node int, neighbour int, weight long"
    communities = defaultdict(set)
    for row in detect_communities(make_df(spark, edges, schema)).collect():
        communities[row.community].add(row.node)
    assert sorted(communities.values(), key=min) == [set(clique) for clique in cliques]
