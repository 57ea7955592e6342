"""Brute-force reference implementations of the graph algorithms, using exact fractions, to test the library."""

from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np
import pandas as pd


def adjacency(edges, vertices=()):
    adj = {vertex: set() for vertex in vertices}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    return adj


def distances(adj, root):
    """Return the hop count from ``root`` to each reachable vertex, in breadth-first order."""
    hops, queue = {root: 0}, [root]
    for vertex in queue:
        for neighbour in adj[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def components(edges, vertices=()):
    """Label each vertex with the smallest id in its connected component."""
    adj, labels = adjacency(edges, vertices), {}
    for vertex in sorted(adj):
        if vertex not in labels:
            labels.update(dict.fromkeys(distances(adj, vertex), vertex))
    return labels


def group_by_label(labels):
    members = defaultdict(list)
    for vertex in sorted(labels):
        members[labels[vertex]].append(vertex)
    return members


def weighted_majority_label(weighted_labels):
    """Return the label with the highest total weight among ``(label, weight)`` pairs, the smallest on ties."""
    votes = Counter()
    for label, weight in weighted_labels:
        votes[label] += weight
    return min((-weight, label) for label, weight in votes.items())[1]


def propagate_labels(
    edges, rounds=5, weight=lambda a, b: 1, first_label=lambda vertex: vertex
):
    adj = adjacency(edges)
    labels = {vertex: first_label(vertex) for vertex in adj}
    for _ in range(rounds):
        labels = {
            v: weighted_majority_label((labels[w], weight(v, w)) for w in adj[v])
            for v in adj
        }
    return labels


def edge_credits(edges):
    """Return the equal-split credit of each ``(child, parent)`` edge, summed over all roots."""
    adj = adjacency(edges)
    totals = defaultdict(Fraction)
    for root in adj:
        hops, vertex_credit = distances(adj, root), defaultdict(Fraction)
        for child in reversed(hops):
            parents = [
                neighbour for neighbour in adj[child] if hops[neighbour] < hops[child]
            ]
            for parent in parents:
                share = (1 + vertex_credit[child]) / len(parents)
                vertex_credit[parent] += share
                totals[child, parent] += share
    return totals


def betweenness(edges):
    totals = edge_credits(edges)
    return {(a, b): min(totals[a, b], totals[b, a]) / 2 for a, b in edges}


def shortest_paths(adj, root):
    """Return all shortest paths from ``root``, keyed by target vertex."""
    hops, paths = distances(adj, root), {}
    for vertex in hops:
        prefixes = [
            path
            for neighbour in adj[vertex]
            if hops[neighbour] < hops[vertex]
            for path in paths[neighbour]
        ]
        paths[vertex] = [[*path, vertex] for path in prefixes or [[]]]
    return paths


def weakness(edges):
    adj = adjacency(edges)
    max_triangles = {(a, b): min(len(adj[a]), len(adj[b])) - 1 for a, b in edges}
    return {
        (a, b): Fraction(max_triangles[a, b], len(adj[a] & adj[b]) + 1)
        for a, b in edges
    }


def removal_steps(edges, scoring=betweenness):
    scores = {edge: round(score, 9) for edge, score in scoring(edges).items()}
    step_by_score = {
        score: n
        for n, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
    }
    return {edge: step_by_score[score] for edge, score in scores.items()}


def divisive_states(edges, scoring):
    """Yield ``(remaining edges, components)`` for every state, including the final one with no edges."""
    steps = removal_steps(edges, scoring)
    vertices = adjacency(edges)
    for state in range(max(steps.values(), default=-1) + 1):
        remaining = [edge for edge in edges if steps[edge] > state]
        yield remaining, components(remaining, vertices)


def divisive_q(original_edges, remaining_edges, labels, m):
    degree = Counter(v for edge in remaining_edges for v in edge)
    volume = Counter()
    products = 0
    for vertex, label in labels.items():
        products += degree[vertex] * volume[label]
        volume[label] += degree[vertex]
    return (
        sum(labels[a] == labels[b] for a, b in original_edges)
        - Fraction(products, 2 * m)
    ) / (2 * m)


class DivisiveReference:
    """Expected outputs of divisive clustering, computed by building each state in turn."""

    def __init__(self, edges, max_size=20, scoring=betweenness):
        self.sweep = []
        self.tree = []
        self.limited = {}
        self.best = []
        first_state, parents, best_q = {}, {}, None
        for state, (remaining, labels) in enumerate(divisive_states(edges, scoring)):
            communities = group_by_label(labels)
            if remaining:
                q = divisive_q(edges, remaining, labels, len(edges))
                self.sweep.append((state, len(remaining), len(communities), float(q)))
                if best_q is None or q > best_q:
                    best_q = q
                    self.best = [(*pair, state, float(q)) for pair in labels.items()]
            for label, members in communities.items():
                if (label, len(members)) not in first_state:
                    first_state[label, len(members)] = state
                    self.tree.append(
                        (label, state, len(members), *parents.get(label, (None, None)))
                    )
                    for vertex in members:
                        parents[vertex] = (label, state)
                        if len(members) <= max_size:
                            self.limited.setdefault(
                                vertex, (vertex, label, len(members))
                            )


def recomputed_divisive_communities(edges):
    """Return the highest-modularity partition of each component, recomputing betweenness after each removal."""
    component_ids, result = components(edges), {}
    for vertices in group_by_label(component_ids).values():
        component_edges = [
            edge for edge in edges if component_ids[edge[0]] == vertices[0]
        ]
        remaining, candidates, score_cache = component_edges, [], {}
        while remaining:
            labels = components(remaining, vertices)
            candidates.append(
                (divisive_q(component_edges, remaining, labels, len(edges)), labels)
            )
            scores = {}
            for subgraph in map(
                tuple,
                group_by_label({edge: labels[edge[0]] for edge in remaining}).values(),
            ):
                if subgraph not in score_cache:
                    score_cache[subgraph] = {
                        edge: round(score, 9)
                        for edge, score in betweenness(subgraph).items()
                    }
                scores |= score_cache[subgraph]
            max_score = max(scores.values())
            remaining = [edge for edge in remaining if scores[edge] < max_score]
        result |= max(candidates, key=lambda pair: pair[0])[1]
    return result


def community_lines(labels):
    ordered = sorted(
        group_by_label(labels).values(), key=lambda members: (len(members), members)
    )
    return [
        (n, len(ids), ", ".join(f"'{i}'" for i in ids))
        for n, ids in enumerate(ordered, 1)
    ]


def bridges(edges):
    adj = adjacency(edges)
    for a, b in edges:
        if not adj[a] & adj[b]:
            pruned_adj = adj | {a: adj[a] - {b}, b: adj[b] - {a}}
            if b not in (reachable := distances(pruned_adj, a)):
                yield a, b, len(reachable), len(distances(pruned_adj, b))


def core_numbers(edges):
    adj, core, k = adjacency(edges), {}, 0
    remaining = set(adj)
    while remaining:
        core.update(dict.fromkeys(remaining, k))
        k += 1
        while low_degree := {
            vertex for vertex in remaining if len(adj[vertex] & remaining) < k
        }:
            remaining -= low_degree
    return core


def triangle_communities(edges):
    adj = adjacency(edges)
    triangles = [(a, b, c) for a, b in edges for c in adj[a] & adj[b] if c > b]
    edge_pairs = [
        pair
        for triangle in triangles
        for pair in combinations(combinations(triangle, 2), 2)
    ]
    return {
        (*label, vertex)
        for edge, label in components(edge_pairs).items()
        for vertex in edge
    }


def modularity(edges, labels):
    volume = Counter(labels[vertex] for edge in edges for vertex in edge)
    internal_count = sum(labels[a] == labels[b] for a, b in edges)
    return internal_count / len(edges) - sum(
        (total / (2 * len(edges))) ** 2 for total in volume.values()
    )


def remaining_modularity_gain(edges, labels, group_ids):
    """Sum each vertex group's best modularity gain from moving to a neighbouring community."""
    m, edge_counts = len(edges), defaultdict(Counter)
    volume = Counter(labels[vertex] for edge in edges for vertex in edge)
    degree = Counter(group_ids[vertex] for edge in edges for vertex in edge)
    for a, b in edges:
        if group_ids[a] != group_ids[b]:
            edge_counts[group_ids[a], labels[a]][labels[b]] += 1
            edge_counts[group_ids[b], labels[b]][labels[a]] += 1
    total = 0
    for (group_id, source), counts in edge_counts.items():
        k = degree[group_id]
        gains = [
            (n - counts[source]) / m
            - k * (volume[target] - volume[source] + k) / (2 * m * m)
            for target, n in counts.items()
            if target != source
        ]
        total += max([0, *gains])
    return total


def item_sets(pairs):
    items = defaultdict(set)
    for user, item in pairs:
        items[user].add(item)
    return items


def overlap_counts(pairs):
    items = item_sets(pairs)
    return {(a, b): len(items[a] & items[b]) for a, b in combinations(sorted(items), 2)}


def area_under_curve(positives, negatives):
    """Return the ROC AUC: the probability that a positive outscores a negative, with ties counting half."""
    ranks = pd.Series([*positives, *negatives]).rank()
    n = len(positives)
    return (ranks[:n].sum() - n * (n + 1) / 2) / (n * len(negatives))


def local_community(adj, seed):
    def conductance(members):
        return Fraction(
            sum(len(adj[v] - set(members)) for v in members),
            sum(len(adj[v]) for v in members),
        )

    members = [seed]
    while candidates := set().union(*map(adj.get, members)) - set(members):
        min_conductance, best_vertex = min(
            (conductance([*members, vertex]), vertex) for vertex in candidates
        )
        if min_conductance >= conductance(members):
            break
        members.append(best_vertex)
    return [
        (seed, vertex, step, float(conductance(members)))
        for step, vertex in enumerate(members)
    ]


def influence(follows):
    """Return ``(id, followers, influence)`` rows by solving the PageRank linear system directly."""
    ids = sorted({vertex for pair in follows for vertex in pair})
    adj_matrix = np.array(
        [[(src, dst) in follows for src in ids] for dst in ids], float
    )
    transitions = np.where(adj_matrix.any(axis=0), adj_matrix, 1)
    system = np.eye(len(ids)) - 0.85 * transitions / transitions.sum(axis=0)
    return list(
        zip(
            ids,
            adj_matrix.sum(axis=1),
            np.linalg.solve(system, np.full(len(ids), 0.15 / len(ids))),
        )
    )


def lockstep_groups(items, min_users, min_items):
    itemsets = set()
    for basket in (
        frozenset(basket) for basket in items.values() if len(basket) >= min_items
    ):
        itemsets |= {
            overlap
            for itemset in [basket, *itemsets]
            if len(overlap := itemset & basket) >= min_items
        }
    groups = [
        (sorted(user for user in items if itemset <= items[user]), sorted(itemset))
        for itemset in itemsets
    ]
    return sorted(
        (group for group in groups if len(group[0]) >= min_users),
        key=lambda g: (len(g[0]), g),
    )


def components_after_changes(initial_edges, changes):
    """Return the connected components after applying ``(change_id, op, src, dst)`` rows in id order."""
    edges = set(initial_edges)
    users = set(adjacency(initial_edges))
    for _, op, *pair in sorted(changes):
        if op == "add":
            edges.add(tuple(sorted(pair)))
            users.update(pair)
        elif op == "remove":
            edges.discard(tuple(sorted(pair)))
    return components(edges, users)


def biconnected_components(edges):
    """Find biconnected blocks by grouping edges that stay connected when any single vertex is removed."""
    adj = adjacency(edges)
    signatures = defaultdict(tuple)
    for removed in adj:
        component_ids = components([edge for edge in edges if removed not in edge], adj)
        for a, b in edges:
            signatures[a, b] += (component_ids[b if a == removed else a],)
    rows = []
    for block in group_by_label(signatures).values():
        pruned_adj = adjacency(set(edges) - set(block), adj)
        rows += [
            (*block[0], member, len(distances(pruned_adj, member)))
            for member in adjacency(block)
        ]
    block_counts = Counter(row[2] for row in rows)
    return [
        (a, b, member, block_counts[member], reachable_count)
        for a, b, member, reachable_count in rows
    ]


def backbone(edges):
    adj = adjacency(edges)
    component_ids = components(edges)
    shortest = {}
    junctions = {
        vertex
        for vertex in adj
        if len(adj[vertex]) != 2 or component_ids[vertex] == vertex
    }
    for path in ([start, neighbour] for start in junctions for neighbour in adj[start]):
        while path[-1] not in junctions:
            path += adj[path[-1]] - {path[-2]}
        if path[0] < path[-1]:
            shortest[path[0], path[-1]] = min(
                len(path) - 1, shortest.get((path[0], path[-1]), len(path))
            )
    return [(*endpoints, length) for endpoints, length in shortest.items()]


def strong_components(follows):
    follows = [(src, dst) for src, dst in follows if src != dst]
    successors = {
        vertex: {dst for src, dst in follows if src == vertex}
        for vertex in adjacency(follows)
    }
    reachable = {vertex: distances(successors, vertex) for vertex in successors}
    sccs = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in reachable
    }
    return [(vertex, min(members), len(members)) for vertex, members in sccs.items()]


def consensus(edges, runs):
    votes = Counter()
    for run in range(1, runs + 1):
        labels = propagate_labels(
            edges, first_label=lambda v: (sha256(f"{run}:{v}".encode()).hexdigest(), v)
        )
        votes.update((a, b) for a, b in edges if labels[a] == labels[b])
    adj = adjacency(edges)
    community = components([edge for edge in edges if 2 * votes[edge] > runs], adj)
    internal_votes = {
        v: [votes[min(v, w), max(v, w)] for w in adj[v] if community[w] == community[v]]
        for v in adj
    }
    return [
        (v, community[v], sum(counts) / len(counts) / runs if counts else None)
        for v, counts in internal_votes.items()
    ]
