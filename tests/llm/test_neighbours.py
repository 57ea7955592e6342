"""Tests comparing the vector index with brute-force search on synthetic vectors."""

import math

import numpy as np

from coterie.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    squared_distances,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbours(points: np.ndarray) -> set[tuple[int, int]]:
    pairs = set()
    for query_id in range(0, len(points), 20):
        order = np.linalg.norm(points.astype(float) - points[query_id], axis=1).argsort(
            kind="stable"
        )
        pairs |= {
            (query_id, vec_id) for vec_id in order[order != query_id][:10].tolist()
        }
    return pairs


def test_posting_lists_are_balanced_and_replicate_boundary_vectors():
    points = np.random.default_rng(0).uniform(size=(4_000, 4))
    assignments = assign_posting_lists(
        points, fit_balanced_centroids(points, 40), replicas=3, slack=0.1
    )
    sizes = np.bincount([list_ids[0] for list_ids in assignments])
    assert len(sizes) == 40 and sizes.max() < 2 * sizes.min()
    assert set(map(len, assignments)) == {1, 2, 3}


def test_graph_search_finds_the_nearest_centroids():
    centroids, queries = np.split(
        np.random.default_rng(1).normal(size=(1_050, 8)), [1_000]
    )
    graph = CentroidGraph(centroids)
    order = squared_distances(queries, centroids).argsort(axis=1)
    assert np.mean(graph.search(queries, 32)[0][:, :5] == order[:, :5]) > 0.97
    assert np.array_equal(graph.search(queries[:3], 5_000)[0], order[:3])
