"""Test local communities, shards, influence and significance against brute-force references."""

import numpy as np
import pytest
from coterie.kernels.groups import grow_community
from coterie.operators.influence import compute_influence
from tests import brute
from tests.support import parse_edges, random_edges

LINK_SCHEMA = "src string, dst string"
BARBELL = parse_edges("ab ac bc cd de df ef")


def test_grow_community_matches_brute_force_with_many_ties():
    adjacency = brute.adjacency(random_edges(6, [30, 30, 12], 0.15))
    ids = sorted(adjacency)
    neighbours = [sorted(map(ids.index, adjacency[vertex])) for vertex in ids]
    for seed, seed_id in enumerate(ids):
        members, conductance = grow_community(neighbours, seed)
        rows = [
            (seed_id, ids[vertex], step, conductance)
            for step, vertex in enumerate(members)
        ]
        assert rows == brute.local_community(adjacency, seed_id)


def test_seed_adjacent_to_hub_does_not_rescan_frontier():
    leaves = range(1, 100_001)
    members, conductance = grow_community(
        [list(leaves), *([0] for _ in leaves)], seed=7
    )
    assert members[:4] == [7, 0, 1, 2] and len(members) == 100_001 and conductance == 0
