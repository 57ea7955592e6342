"""Invariant checks for results that are not unique but must satisfy documented bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute


def check_modularity_communities(edges, rows):
    labels = dict(rows)
    assert len(rows) == len(labels)
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    assert brute.components(internal_edges, brute.adjacency(edges)) == labels
    assert (
        brute.remaining_modularity_gain(
            edges, labels, {vertex: vertex for vertex in labels}
        )
        <= 0.02 + 1e-9
    )
    assert brute.remaining_modularity_gain(edges, labels, labels) <= 0.02 + 1e-9
    assert (
        brute.modularity(edges, labels)
        >= brute.modularity(edges, brute.propagate_labels(edges)) - 1e-12
    )


def check_bisection(edges, rows):
    component_ids = brute.components(edges)
    adj = brute.adjacency(edges)
    assert sorted(row[:2] for row in rows) == sorted(component_ids.items())
    side = {vertex: value for vertex, _, value in rows}
    for component_id, members in brute.group_by_label(component_ids).items():
        assert side[component_id] == 0 and {side[vertex] for vertex in members} == {
            0,
            1,
        }
        adj_matrix = np.array(
            [[other in adj[vertex] for other in members] for vertex in members], float
        )
        sqrt_degrees = np.sqrt(adj_matrix.sum(axis=0))
        fiedler_value = np.linalg.eigvalsh(
            np.eye(len(members)) - adj_matrix / np.outer(sqrt_degrees, sqrt_degrees)
        )[1]
        volume = Counter(side[vertex] for vertex in members for _ in adj[vertex])
        cut = sum(
            side[vertex] < side[neighbour]
            for vertex in members
            for neighbour in adj[vertex]
        )
        assert cut / min(volume.values()) <= 1.05 * math.sqrt(2 * fiedler_value)


def check_betweenness_estimates(exact_rows, rows, error):
    exact, estimate = (
        {(a, b): value for a, b, value in table} for table in (exact_rows, rows)
    )
    assert len(rows) == len(exact) and estimate.keys() == exact.keys()
    component_ids = brute.components(exact)
    sizes = Counter(component_ids.values())
    for component_id, edges in brute.group_by_label(
        {edge: component_ids[edge[0]] for edge in exact}
    ).items():
        assert max(
            abs(estimate[edge] - exact[edge]) for edge in edges
        ) <= error * math.comb(sizes[component_id], 2)
        assert math.isclose(
            sum(map(estimate.get, edges)), sum(map(exact.get, edges)), rel_tol=0.04
        )


def check_shards(edges, rows, shards, tolerance):
    adj = brute.adjacency(edges)
    shard = dict(rows)
    labels = brute.propagate_labels(edges)
    sizes = Counter(shard.values())
    capacity = math.ceil(1.05 * len(adj) / shards)
    assert (
        len(rows) == len(adj)
        and set(sizes) <= set(range(shards))
        and max(sizes.values()) <= capacity
    )
    edge_counts = {
        vertex: Counter(shard[neighbour] for neighbour in adj[vertex]) for vertex in adj
    }
    available = [target for target in range(shards) if sizes[target] < capacity]
    gains = [
        max(
            [
                0,
                *(
                    edge_counts[v][target] - edge_counts[v][shard[v]]
                    for target in available
                ),
            ]
        )
        for v in adj
    ]
    assert sum(gains) <= tolerance * len(edges)
    baseline = {
        v: shards * n // len(adj)
        for n, v in enumerate(sorted(adj, key=lambda v: (labels[v], v)))
    }
    assert sum(shard[a] != shard[b] for a, b in edges) <= sum(
        baseline[a] != baseline[b] for a, b in edges
    )


def check_influence(follows, rows, error):
    exact = brute.influence(set(follows))
    assert [row[:2] for row in sorted(rows)] == [row[:2] for row in exact]
    assert [row[2] for row in sorted(rows)] == pytest.approx(
        [row[2] for row in exact], rel=error
    )


def check_resharding(edges, old_shard, rows, shards):
    """Assert that the fewest possible vertices move and the edge cut is at most 2% above a greedy baseline."""
    adj = brute.adjacency(edges)
    shard = {vertex: new_shard for vertex, _, new_shard in rows}
    capacity = math.ceil(105 * len(adj) / (100 * shards))
    sizes = Counter(shard.values())
    assert sorted(row[:2] for row in rows) == [
        (vertex, old_shard.get(vertex)) for vertex in sorted(adj)
    ]
    assert set(sizes) <= set(range(shards)) and max(sizes.values()) <= capacity

    greedy = {}
    for shard_id, members in brute.group_by_label(old_shard).items():
        members.sort(
            key=lambda vertex: -sum(
                old_shard.get(neighbour) == shard_id for neighbour in adj[vertex]
            )
        )
        greedy |= dict.fromkeys(
            members[: capacity if shard_id < shards else 0], shard_id
        )
    assert sum(
        shard[vertex] == shard_id for vertex, shard_id in old_shard.items()
    ) == len(greedy)
    loads = Counter(greedy.values())
    for vertex in sorted(adj.keys() - greedy.keys()):
        edge_counts = Counter(greedy.get(neighbour) for neighbour in adj[vertex])
        _, _, greedy[vertex] = min(
            (-edge_counts[n], loads[n], n) for n in range(shards) if loads[n] < capacity
        )
        loads[greedy[vertex]] += 1
    assert sum(shard[a] != shard[b] for a, b in edges) <= 1.02 * sum(
        greedy[a] != greedy[b] for a, b in edges
    )
