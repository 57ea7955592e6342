"""Check the divisive search against known results and a brute-force reference that builds every state."""

import random
from itertools import combinations

import numpy as np
import pytest

from coterie.kernels.blocks import Block
from coterie.kernels.removal import DecrementalBetweenness
from coterie.operators.divisive import DivisiveSearch
from tests import brute
from tests.support import assert_rows_equal, make_graph, parse_edges, random_edges

# Each case holds edge betweenness scores, (modularity, component count) per state, and the best communities.
KNOWN_CASES = {
    "edge": ({"ab": 0.5}, [(0.25, 1)], ["ab"]),
    "path": ({"ab": 1, "bc": 1}, [(0.1875, 1)], ["abc"]),
    "square": ({"ab": 1, "bc": 1, "cd": 1, "ad": 1}, [(0.125, 1)], ["abcd"]),
    "barbell": (
        {"ab": 0.5, "ac": 2, "bc": 2, "cd": 4.5, "de": 2, "df": 2, "ef": 0.5},
        [(0.086735, 1), (0.306122, 2), (0.132653, 4)],
        ["abc", "def"],
    ),
    "asymmetric": (
        {
            "ac": 1.5,
            "ad": 2.125,
            "ae": 1,
            "af": 1.375,
            "bd": 1.125,
            "bf": 1.75,
            "ce": 0.875,
            "ef": 1.375,
        },
        [(0.089844, 1), (0.1875, 1), (0.226562, 2), (0.28125, 2)]
        + [(0.226562, 3), (0.167969, 4), (0.058594, 5)],
        ["acef", "bd"],
    ),
}

EDGES = random_edges(2, [15, 12, 6], 0.26) + parse_edges("ab bc cd ad xy")
EXPECTED = brute.DivisiveReference(EDGES, max_size=5)


@pytest.mark.usefixtures("limits")
class TestAgainstEveryState:
    @pytest.fixture(scope="class")
    @classmethod
    def search(cls, spark, limits):
        return DivisiveSearch(make_graph(spark, EDGES))

    def test_sweep(self, search):
        assert_rows_equal(search.sweep(), EXPECTED.sweep)

    def test_best_partition(self, search):
        assert_rows_equal(search.best_partition(), EXPECTED.best)

    def test_split_tree(self, search):
        assert_rows_equal(search.split_tree(), EXPECTED.tree)

    def test_size_limit(self, search):
        assert_rows_equal(search.size_limited(5), EXPECTED.limited.values())

    def test_remaining_degrees(self, search):
        steps = brute.removal_steps(EDGES)

        def degree_after(vertex, cutoff_step):
            return sum(
                vertex in edge and step > cutoff_step for edge, step in steps.items()
            )

        expected = [
            (a, b, step, degree_after(a, step), degree_after(b, step))
            for (a, b), step in steps.items()
        ]
        assert_rows_equal(search.schedule_with_degrees(), expected)


def test_edge_removal_recomputes_only_affected_roots():
    edges = sorted(random.Random(3).sample(list(combinations(range(20), 2)), 80))
    kernel = DecrementalBetweenness(Block(20, *np.array(edges).T))
    stale_roots = set(range(20))
    expected_searches = 0
    naive_searches = 0
    while edges:
        scores, adj = brute.betweenness(edges), brute.adjacency(edges)
        assert kernel.scores() == pytest.approx([float(scores[edge]) for edge in edges])
        expected_searches = expected_searches + len(stale_roots & adj.keys())
        naive_searches = naive_searches + len(adj)
        a, b = top_edge = max(edges, key=scores.get)
        kernel.keep(np.array([edge != top_edge for edge in edges]))
        edges.remove(top_edge)
        stale_roots = {
            root
            for root, hops in brute.distances(adj, a).items()
            - brute.distances(adj, b).items()
        }
    assert kernel.searches == expected_searches < 0.75 * naive_searches
