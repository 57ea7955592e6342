"""Test in-task and join-based forests, blocks, chains, hub labels and strong components against brute force."""

import random
from itertools import pairwise

import pytest
from coterie.operators import betweenness, search
from coterie.operators.components import Components
from coterie.operators.distances import compute_landmark_distances
from coterie.operators.strong import strongly_connected_components
from coterie.settings import TASK_EDGES
from tests import brute
from tests.support import (
    assert_rows_equal,
    spy_on_results,
    make_graph,
    parse_edges,
    overridden,
    random_edges,
    collect_rows,
)

LINK_SCHEMA = "src string, dst string"


def path(*vertices) -> list[tuple[str, str]]:
    return [tuple(sorted(pair)) for pair in pairwise(map(str, vertices))]


def sum_edge_credits(credits_df) -> list[tuple]:
    grouped_credits = credits_df.selectExpr(
        "child", "parent", "coarse + fine AS share"
    ).groupBy("child", "parent")
    return collect_rows(grouped_credits.sum("share"))


# A biconnected block with asymmetric edge credits, with a triangle, a pendant path and a cycle attached.
DECORATED = (
    parse_edges("ac ad ae af bd bf ce ef cg ch gh") + path(*"bijk") + path(*"flmnof")
)
# A theta graph (three chains between two junctions) and an isolated cycle. Some shortest paths
# between vertices on the longest chain leave that chain and pass through the junctions.
THETA = path(*"PQ") + path(*"PRQ") + path(*"PSTUVWXYZQ") + path(*"1234561")
EDGES = DECORATED + THETA + random_edges(3, [24], 0.1) + parse_edges("xy")


def test_oversized_chain_of_small_blocks_avoids_join_based_search(spark, monkeypatch):
    def make_vertex_id(block_index: int, letter: str) -> str:
        return f"{block_index + 1}c" if letter == "b" else f"{block_index}{letter}"

    edges = [
        edge
        for n in range(30)
        for a, b in DECORATED[:8]
        for edge in path(make_vertex_id(n, a), make_vertex_id(n, b))
    ]
    join_searches = spy_on_results("search_by_joins", search, patch=monkeypatch.setattr)
    with overridden(spark, {TASK_EDGES: 200}):
        scores_df = betweenness.edge_betweenness(Components(make_graph(spark, edges)))
    assert_rows_equal(
        scores_df,
        [(*edge, float(score)) for edge, score in brute.betweenness(edges).items()],
    )
    assert not join_searches
