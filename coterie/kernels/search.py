"""Vectorised multi-source breadth-first search (BFS), processing a whole level per array operation."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from coterie.kernels.bands import ROOTS_PER_BAND, iter_band_levels, find_set_bits
from coterie.kernels.blocks import Block

# Roots are batched until together they can reach this many arcs, which bounds memory usage.
ARCS_PER_WAVE = 1_000_000

# Roots in components with more than BAND_ARCS arcs are searched in bands of at most MAX_BAND_CELLS cells.
BAND_ARCS = 20_000
MAX_BAND_CELLS = 10_000_000

# Shares are summed in two fixed-point parts, multiples of 1/COARSE_SCALE and of 1/FINE_SCALE. Thousands of
# either add up without rounding error, so equal scores stay equal regardless of summation order.
COARSE_SCALE = 2.0**10
FINE_SCALE = 2.0**52


class BfsLevel(NamedTuple):
    """The ``(root, node)`` pairs at one BFS depth, and their incoming arcs from the previous level."""

    root: np.ndarray
    node: np.ndarray
    arc: np.ndarray
    child: np.ndarray
    parent: np.ndarray


def searches(block: Block, roots: np.ndarray) -> Iterator[list[BfsLevel]]:
    """Yield the BFS levels for each batch of roots. Level 0 holds the roots themselves."""
    component_sizes = np.bincount(block.component, minlength=block.size)
    by_component = np.argsort(block.component, kind="stable")
    local_idx = (
        np.argsort(by_component)
        - (np.cumsum(component_sizes) - component_sizes)[block.component]
    )
    target_idx = local_idx[block.target]
    roots = roots[np.argsort(block.component[roots], kind="stable")]
    arc_counts = np.bincount(block.component, block.degree)[block.component[roots]]
    for batch in np.split(
        roots, np.flatnonzero(np.diff(np.cumsum(arc_counts) // ARCS_PER_WAVE)) + 1
    ):
        # Allocate each root one cell per vertex in its component; -1 means unvisited.
        cell_counts = component_sizes[block.component[batch]]
        offsets = np.cumsum(cell_counts) - cell_counts
        cells = np.full(cell_counts.sum(), -1, np.int32)
        cells[offsets + local_idx[batch]] = 0
        yield _levels(block, batch, cells, offsets, target_idx)


def _levels(
    block: Block,
    roots: np.ndarray,
    cells: np.ndarray,
    offsets: np.ndarray,
    target_idx: np.ndarray,
) -> list[BfsLevel]:
    empty = np.empty(0, np.int64)
    levels = [BfsLevel(roots, roots, empty, empty, empty)]
    while True:
        arc, parent = block.leaving(levels[-1].node)
        cell = offsets[parent] + target_idx[arc]
        unvisited = np.flatnonzero(cells[cell] < 0)
        if not len(unvisited):
            return levels
        arc = arc[unvisited]
        parent = parent[unvisited]
        cell = cell[unvisited]
        cells[cell] = indices = np.arange(len(cell))
        unique_idx = np.flatnonzero(cells[cell] == indices)
        cells[cell[unique_idx]] = indices[: len(unique_idx)]
        root = levels[-1].root[parent[unique_idx]]
        offsets = offsets[parent[unique_idx]]
        levels.append(
            BfsLevel(
                root,
                block.target[arc[unique_idx]],
                arc,
                cells[cell].astype(int),
                parent,
            )
        )


def count_shortest_paths(levels: list[BfsLevel]) -> list[np.ndarray]:
    """Return the number of shortest paths for each ``(root, node)`` pair at each level."""
    path_counts = [np.ones(len(levels[0].node))]
    for level in levels[1:]:
        path_counts.append(np.bincount(level.child, path_counts[-1][level.parent]))
    return path_counts


def _split_coarse_fine(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    coarse = np.rint(share * COARSE_SCALE) / COARSE_SCALE
    return coarse, np.rint((share - coarse) * FINE_SCALE) / FINE_SCALE


def compute_share_terms(share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each share's contribution to the ``coarse``, ``fine`` and ``squares`` sums."""
    coarse, fine = _split_coarse_fine(share)
    return coarse, fine, np.square(coarse + fine)


def iter_level_shares(
    block: Block, roots: np.ndarray, by_paths: bool = False
) -> Iterator[tuple[BfsLevel, np.ndarray, np.ndarray]]:
    """Yield each level of each BFS with the ``coarse`` and ``fine`` parts of the shares on its arcs."""

    def get_base_credit(level: BfsLevel) -> np.ndarray | float:
        return (
            1.0
            if block.weight is None
            else block.weight[level.root] * block.weight[level.node]
        )

    for levels in searches(block, roots):
        path_counts = count_shortest_paths(levels) if by_paths else None
        credit = get_base_credit(levels[-1])
        for depth in range(len(levels) - 1, 0, -1):
            parent_level, level = levels[depth - 1 : depth + 1]
            if by_paths:
                share = (credit / path_counts[depth])[level.child] * path_counts[
                    depth - 1
                ][level.parent]
            else:
                share = (credit / np.bincount(level.child))[level.child]
            yield level, *_split_coarse_fine(share)
            credit = get_base_credit(parent_level) + np.bincount(
                level.parent, share, len(parent_level.node)
            )


def compute_arc_credit(
    block: Block, roots: np.ndarray, by_paths: bool = False
) -> np.ndarray:
    """Sum the shares passed from target to source on each arc, as ``coarse``, ``fine`` and ``squares``."""
    sums = np.zeros((3, len(block.target)))
    use_bands = (
        np.bincount(block.component, block.degree)[block.component[roots]] > BAND_ARCS
    )
    for level, coarse, fine in iter_level_shares(block, roots[~use_bands], by_paths):
        for total, term in zip(sums, (coarse, fine, np.square(coarse + fine))):
            np.add.at(total, level.arc, term)
    for band in _bands(block, roots[use_bands]):
        _add_band_credit(sums, block, band, by_paths)
    return sums


def _bands(block: Block, roots: np.ndarray) -> list[np.ndarray]:
    """Band roots by highest-degree neighbour, since roots sharing one reach most vertices at the same depth."""
    if not len(roots):
        return []
    hub_key = np.zeros(block.size, np.int64)
    np.maximum.at(
        hub_key, block.source, block.degree[block.target] * block.size + block.target
    )
    roots = roots[np.lexsort((roots, hub_key[roots], block.component[roots]))]
    width = min(max(MAX_BAND_CELLS // block.size, 1), ROOTS_PER_BAND)
    return [roots[start : start + width] for start in range(0, len(roots), width)]


def _add_band_credit(
    sums: np.ndarray, block: Block, roots: np.ndarray, by_paths: bool
) -> None:
    """Add the shares of one band to ``sums``. A cell's ``divisor`` is its parent or shortest-path count."""
    width = len(roots)
    weight = block.weight
    levels = list(iter_band_levels(block, roots))
    divisor, received = np.zeros((2, block.size * width))
    divisor[roots * width + np.arange(width)] = 1
    for arc, mask in chain.from_iterable(levels):
        row, root = find_set_bits(mask)
        increment = (
            divisor[(block.source[arc] * width)[row] + root] if by_paths else 1.0
        )
        np.add.at(divisor, (block.target[arc] * width)[row] + root, increment)
    for arc, mask in chain.from_iterable(reversed(levels)):
        row, root = find_set_bits(mask)
        parent, child = (
            (endpoint[arc] * width)[row] + root
            for endpoint in (block.source, block.target)
        )
        base_credit = (
            1.0
            if weight is None
            else weight[roots][root] * weight[block.target[arc]][row]
        )
        share = (base_credit + received[child]) / divisor[child]
        share = share * divisor[parent] if by_paths else share
        np.add.at(received, parent, share)
        row_starts = np.flatnonzero(np.diff(row, prepend=-1) != 0)
        for total, term in zip(sums, compute_share_terms(share)):
            total[arc] += np.add.reduceat(term, row_starts)
