"""Test components, shortest-path searches and derived scores with in-task and join-based execution."""

from collections import Counter
from itertools import pairwise

import pytest

from coterie.operators import betweenness
from coterie.operators.bridges import bridges
from coterie.operators.components import Components, connected_components
from coterie.operators.search import ShortestPathSearch
from tests import brute
from tests.support import (
    assert_rows_equal,
    make_graph,
    parse_edges,
    random_edges,
)

ASYMMETRIC = parse_edges("ac ad ae af bd bf ce ef")
EDGES = random_edges(1, [16, 13, 5], 0.25) + ASYMMETRIC + parse_edges("xy")
ADJACENCY = brute.adjacency(EDGES)
SHORTEST_PATHS = {
    (root, node): paths
    for root in ADJACENCY
    for node, paths in brute.shortest_paths(ADJACENCY, root).items()
}


@pytest.mark.usefixtures("limits")
class TestSearch:
    @pytest.fixture(scope="class")
    @classmethod
    def search(cls, spark, limits):
        return ShortestPathSearch(Components(make_graph(spark, EDGES)))

    def test_levels(self, search):
        assert_rows_equal(
            search.levels(),
            [(*pair, len(paths[0]) - 1) for pair, paths in SHORTEST_PATHS.items()],
        )

    def test_level_sizes(self, search):
        sizes = Counter(
            (root, len(paths[0]) - 1)
            for (root, node), paths in SHORTEST_PATHS.items()
            if root != node
        )
        assert_rows_equal(search.level_sizes(), [(*key, n) for key, n in sizes.items()])

    def test_parents_and_path_counts(self, search):
        parents = {
            (root, node): sorted({path[-2] for path in SHORTEST_PATHS[root, node]})
            for root, node in SHORTEST_PATHS
            if root != node
        }
        expected = [
            (*pair, ids, float(len(SHORTEST_PATHS[pair])))
            for pair, ids in parents.items()
        ]
        assert_rows_equal(search.parents(), expected)

    def test_equal_split_betweenness(self, search):
        expected = [
            (*edge, float(score)) for edge, score in brute.betweenness(EDGES).items()
        ]
        assert_rows_equal(
            betweenness.aggregate_edge_betweenness(search.shares()), expected
        )

    def test_path_weighted_edge_credits(self, search):
        expected = Counter()
        for paths in SHORTEST_PATHS.values():
            for parent, child in (edge for path in paths for edge in pairwise(path)):
                expected[child, parent] += 1 / len(paths)
        credits_df = search.shares(by_paths=True).selectExpr(
            "child", "parent", "coarse + fine AS share"
        )
        assert_rows_equal(
            credits_df.groupBy("child", "parent").sum(),
            [(*arc, credit) for arc, credit in expected.items()],
        )
