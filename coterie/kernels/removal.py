"""Edge-removal kernels for connected components of bounded size."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np

from coterie.kernels.blocks import Block
from coterie.kernels.search import iter_level_shares


def iter_components_by_step(
    block: Block, steps: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield the components left by each removal step, by re-adding the edges in reverse order.

    The fields are ``step, parent, piece, size, volume, ends, squares, cut``.
    """
    neighbours = [arcs.tolist() for arcs in np.split(block.target, block.first_arc[1:])]
    component_of = list(range(block.size))
    min_vertex = list(range(block.size))
    members = [[vertex] for vertex in range(block.size)]
    volume = [0] * block.size
    degree = [0] * block.size

    edges = sorted(
        zip(steps.tolist(), block.a.tolist(), block.b.tolist()), reverse=True
    )
    for step, removed in groupby(edges, itemgetter(0)):
        removed = [edge[1:] for edge in removed]
        stats = {}
        for vertex in (endpoint for edge in removed for endpoint in edge):
            component = component_of[vertex]
            row = stats.setdefault(
                component,
                [
                    min_vertex[component],
                    len(members[component]),
                    volume[component],
                    0,
                    0,
                    0,
                ],
            )
            row[3] += 1
            row[4] += 2 * degree[vertex] + 1
            degree[vertex] += 1
            volume[component] += 1
        for a, b in removed:
            if component_of[a] == component_of[b]:
                continue
            small, large = sorted(
                (component_of[a], component_of[b]), key=lambda c: len(members[c])
            )
            stats[small][5] = sum(
                component_of[w] == large for v in members[small] for w in neighbours[v]
            )
            for vertex in members[small]:
                component_of[vertex] = large
            members[large] += members[small]
            volume[large] += volume[small]
            min_vertex[large] = min(min_vertex[large], min_vertex[small])
        for component, row in stats.items():
            yield step, min_vertex[component_of[component]], *row


def compute_removal_histories(
    block: Block, histories: list[list[float]], decimals: int
) -> list[list[float]]:
    """Remove each component's top-scoring edges until none remain, and return each edge's removal history.

    ``histories`` holds the history so far of each edge's component, as defined in ``operators.recomputed``.
    """
    histories, history_idx, betweenness = (
        list(histories),
        np.arange(len(histories)),
        DecrementalBetweenness(block),
    )
    while len(remaining := betweenness.left):
        score = np.round(betweenness.scores(), decimals)
        subgraph = betweenness.rest
        _, first_edge, component = np.unique(
            subgraph.component[subgraph.a], return_index=True, return_inverse=True
        )
        thresholds = np.zeros(len(first_edge))
        np.minimum.at(thresholds, component, -score)
        extended = [
            [
                *(previous for previous in histories[idx] if previous >= threshold),
                threshold,
            ]
            for idx, threshold in zip(
                history_idx[remaining[first_edge]].tolist(), thresholds.tolist()
            )
        ]
        history_idx[remaining] = len(histories) + component
        histories += extended
        betweenness.keep(-score > thresholds[component])
    return [histories[idx] for idx in history_idx.tolist()]


class DecrementalBetweenness:
    """Maintains a block's edge betweenness under edge removal by caching each root's share on each arc.

    A root contributes nothing to an edge whose endpoints are on the same BFS level, and removing that edge
    changes none of its levels or parents. Only the other roots are recomputed; ``searches`` counts the BFS runs.
    """

    def __init__(self, block: Block):
        self.rest = block
        self.left = np.arange(len(block.a))
        self.searches = 0
        self._is_stale = np.ones(block.size, bool)
        self._edges = len(block.a)
        # Columns (root, arc, coarse, fine). The arcs of edge i are numbered 2i and 2i + 1.
        self._shares: list[list[np.ndarray]] = []

    def scores(self) -> np.ndarray:
        """Return the betweenness of the edges in ``left``. Call only once between calls to :meth:`keep`."""
        subgraph = self.rest
        roots = np.flatnonzero(self._is_stale & (self.rest.degree > 0))
        arc_ids = 2 * self.left[subgraph.edge] + (subgraph.source < subgraph.target)
        for level, coarse, fine in iter_level_shares(subgraph, roots):
            self._shares.append(
                [level.root[level.child], arc_ids[level.arc], coarse, fine]
            )
        self.searches += len(roots)
        sums = np.zeros((2, 2 * self._edges))
        for _, arc, *parts in self._shares:
            for total, part in zip(sums, parts):
                np.add.at(total, arc, part)
        return sums.sum(axis=0).reshape(-1, 2)[self.left].min(axis=1) / 2

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the edges selected by ``mask``, and invalidate cached searches that used a removed edge."""
        is_removed = np.zeros((self._edges, 2), bool)
        is_removed[self.left[~mask]] = True
        self._is_stale[:] = False
        for root, arc, *_ in self._shares:
            self._is_stale[root[is_removed.ravel()[arc]]] = True
        valid = [np.flatnonzero(~self._is_stale[root]) for root, *_ in self._shares]
        self._shares = [
            [
                np.concatenate(list(map(np.take, column, valid)))
                for column in zip(*self._shares)
            ]
        ]
        self.rest, self.left = (
            Block(self.rest.size, self.rest.a[mask], self.rest.b[mask]),
            self.left[mask],
        )


def compute_core_numbers(block: Block) -> np.ndarray:
    """Return the k-core number of each vertex by repeatedly removing the minimum-degree vertices."""
    degree = block.degree.copy()
    core = np.zeros(block.size, np.int32)
    while len(candidates := np.flatnonzero(core == 0)):
        k = degree[candidates].min()
        while len(
            to_remove := candidates[(core[candidates] == 0) & (degree[candidates] <= k)]
        ):
            core[to_remove] = k
            candidates, decrements = np.unique(
                block.target[block.leaving(to_remove)[0]], return_counts=True
            )
            degree[candidates] -= decrements
    return core
