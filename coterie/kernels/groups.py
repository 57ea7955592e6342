"""Kernels for local community detection, closed itemset mining and strongly connected components."""

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np

from coterie.kernels.blocks import Block

# One row per user: (is_heavy, is_involved, user_id, items in ascending order).
TransactionRow = tuple[bool, bool, object, list[int]]


def grow_community(adjacency: list[list[int]], seed: int) -> tuple[list[int], float]:
    """Greedily expand a seed as in ``operators.local``; return the members in insertion order and cut / volume.

    Among candidates of equal degree, the one with the most edges into the community is best. Candidates are
    therefore kept in one heap per degree, and only the top of each heap is compared.
    """
    members = {}
    internal_degree = Counter()
    heaps = defaultdict(list)
    best = seed
    cut = len(adjacency[seed])
    volume = len(adjacency[seed])
    while best >= 0:
        members[best] = True
        for neighbour in adjacency[best]:
            if neighbour not in members:
                internal_degree[neighbour] += 1
                heappush(
                    heaps[len(adjacency[neighbour])],
                    (-internal_degree[neighbour], neighbour),
                )
        best, old_cut, old_volume = -1, cut, volume
        for degree, heap in heaps.items():
            while heap and heap[0][1] in members:
                heappop(heap)
            if heap:
                candidate_cut = old_cut + degree + 2 * heap[0][0]
                vertex = heap[0][1]
                if (candidate_cut * volume, vertex) < (
                    cut * (old_volume + degree),
                    best,
                ):
                    best = vertex
                    cut = candidate_cut
                    volume = old_volume + degree
    return list(members), cut / volume


def mine_closed_itemsets(
    path: list[int],
    transactions: list[TransactionRow],
    min_support: int,
    min_items: int,
) -> Iterator[tuple[list[int], list]]:
    """Yield the closed itemsets in a search subtree of ``operators.lockstep``, with their supporting users.

    Non-heavy users must come first in ``transactions``. Branches with only heavy users or no involved user are pruned.
    """
    stack = [(path, transactions)]
    while stack:
        (*prefix, pivot), transactions = stack.pop()
        support = Counter(chain.from_iterable(items for *_, items in transactions))
        common_items = [
            item for item in transactions[0][-1] if support[item] == len(transactions)
        ]
        if common_items[0] < pivot:
            continue
        closed_itemset = prefix + common_items
        if len(closed_itemset) >= min_items:
            yield closed_itemset, [user for *_, user, _ in transactions]
        items_needed = max(min_items - len(closed_itemset) - 1, 0)
        branches = defaultdict(list)
        for *user_fields, items in transactions:
            candidates = [
                item
                for item in items
                if min_support <= support[item] < len(transactions)
            ]
            for item in candidates[
                bisect(candidates, pivot) : max(len(candidates) - items_needed, 0)
            ]:
                branches[item].append((*user_fields, candidates))
        for item, projected_rows in branches.items():
            if (
                len(projected_rows) >= min_support
                and not projected_rows[0][0]
                and any(row[1] for row in projected_rows)
            ):
                stack.append(([*closed_itemset, item], projected_rows))


def label_strong_components(
    block: Block, forward: np.ndarray, backward: np.ndarray
) -> list[int]:
    """Label each vertex with a representative of its strongly connected component (Sharir, 1981).

    Edge i is directed from ``a[i]`` to ``b[i]`` if ``forward[i]``, and from ``b[i]`` to ``a[i]`` if ``backward[i]``.
    """
    successors, predecessors = ([[] for _ in range(block.size)] for _ in range(2))
    sources = np.append(block.a[forward], block.b[backward])
    targets = np.append(block.b[forward], block.a[backward])
    for source, target in zip(sources.tolist(), targets.tolist()):
        successors[source].append(target)
        predecessors[target].append(source)

    postorder = []
    visited = set()
    stack = [(vertex, False) for vertex in range(block.size)]
    while stack:
        vertex, is_done = stack.pop()
        if is_done:
            postorder.append(vertex)
        elif vertex not in visited:
            visited.add(vertex)
            stack += [
                (vertex, True),
                *((neighbour, False) for neighbour in successors[vertex]),
            ]

    labels = [-1] * block.size
    stack = [(vertex, vertex) for vertex in postorder]
    while stack:
        vertex, root = stack.pop()
        if labels[vertex] < 0:
            labels[vertex] = root
            stack += [(neighbour, root) for neighbour in predecessors[vertex]]
    return labels
