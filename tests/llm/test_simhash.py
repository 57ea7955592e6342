"""Tests for BK-trees, oversized bucket splitting and near-duplicate removal on synthetic rows."""

import random

import numpy as np
import pytest

from coterie.llm.bktree import BKForest, hamming_distance
from coterie.operators.components import connected_components


def make_clustered_hashes(
    seed: int, n_clusters: int, cluster_size: int, max_flips: int
) -> list[int]:
    """Generate signed 64-bit hashes within a small Hamming distance of random cluster centres."""
    rng, hashes = random.Random(seed), set()
    for centre in (rng.getrandbits(64) for _ in range(n_clusters)):
        candidate_bits = [63, *rng.sample(range(63), 23)]
        for _ in range(cluster_size):
            flipped_bits = rng.sample(candidate_bits, rng.randint(2, max_flips))
            hashes.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    return sorted(hashes)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_forest_radius_search_matches_brute_force(radius):
    hashes = np.array(make_clustered_hashes(0, 3, 150, 6))
    buckets = np.arange(len(hashes)) % 4
    actual = BKForest(buckets[buckets < 3], hashes[buckets < 3]).search(
        buckets, hashes, radius
    )
    is_match = (
        (hamming_distance(hashes[:, None], hashes) <= radius)
        & (buckets[:, None] == buckets)
        & (buckets < 3)
    )
    assert sorted(actual.T.tolist()) == sorted(hashes[np.argwhere(is_match)].tolist())
