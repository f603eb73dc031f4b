import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from repotide.operators.graph import (
    connected_components,
    find_roots,
    two_hop_in_degree,
    two_hop_pagerank,
)
from tests.support import assert_same_rows, make_df, rows, measure_shuffled_rows

LINKS_SCHEMA = "node bigint, via bigint"


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(201, 260)],
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    members = defaultdict(set)
    for node, component in rows(
        connected_components(
            make_df(spark, "a int, b int", [*edges, *edges, (400, 400)])
        )
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(range(200, 260)),
        {300, 301, 302},
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_find_roots_handles_any_depth_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 71)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101), (105, 104)]
    roots_df = find_roots(
        make_df(spark, "node int, parent int", [*chain, (80, 3), *cycles])
    )
    assert rows(roots_df) == [*[(node, 0, node) for node in range(1, 71)], (80, 0, 4)]


@pytest.fixture(scope="module")
def hops():
    """Return the outgoing links, incoming links and two-hop edge weights of a 40-node graph.

    Intermediate (`via`) nodes 0 to 2 are hubs. Some nodes have only self-loops or no outgoing edges.
    """
    rng = random.Random(3)

    def generate_links():
        hubs = {
            (node, via) for node in range(30) for via in range(3) if rng.random() < 0.4
        }
        return sorted(
            hubs
            | {(rng.randrange(36), rng.randrange(3, 40)) for _ in range(60)}
            | {(38, 99)}
        )

    out_links = generate_links()
    in_links = generate_links()
    edges = Counter(
        (src, dst)
        for src, src_via in out_links
        for dst, dst_via in in_links
        if src_via == dst_via and src != dst
    )
    return out_links, in_links, edges


def test_two_hop_pagerank_matches_pagerank_on_materialized_edges(spark, hops):
    out_links, in_links, edges = hops
    weights = np.zeros((40, 40))
    for edge, weight in edges.items():
        weights[edge] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(40, 1 / 40)
    for _ in range(5):
        expected = 0.15 / 40 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    nodes_df = spark.range(40).toDF("node")
    scores_df = two_hop_pagerank(
        nodes_df,
        make_df(spark, LINKS_SCHEMA, out_links),
        make_df(spark, LINKS_SCHEMA, in_links),
        5,
        0.85,
    )
    assert_same_rows(rows(scores_df), enumerate(expected.tolist()))


@pytest.mark.parametrize("hub_links", [0, 4, 100])
def test_in_degree_is_exact_for_any_hub_threshold(spark, hops, hub_links):
    out_links, in_links, edges = hops
    degrees_df = two_hop_in_degree(
        make_df(spark, LINKS_SCHEMA, out_links),
        make_df(spark, LINKS_SCHEMA, in_links),
        hub_links,
    )
    assert Counter(dict(rows(degrees_df))) == Counter(dst for _, dst in edges)


def test_in_degree_with_many_hubs_is_exact_and_shuffle_scales_linearly(spark):
    def count_shuffled_rows(n_nodes):
        out_matrix, in_matrix = (
            np.random.default_rng(n_nodes).random((2, n_nodes, 24)) < 0.42
        )
        adjacency = out_matrix @ in_matrix.T & ~np.eye(n_nodes, dtype=bool)
        link_dfs = [
            make_df(spark, LINKS_SCHEMA, map(tuple, np.argwhere(matrix).tolist()))
            for matrix in (out_matrix, in_matrix)
        ]
        degrees, n_rows = measure_shuffled_rows(
            spark, lambda: rows(two_hop_in_degree(*link_dfs))
        )
        assert degrees == list(enumerate(adjacency.sum(axis=0).tolist()))
        return n_rows

    assert count_shuffled_rows(2000) < 2.5 * count_shuffled_rows(1000)
