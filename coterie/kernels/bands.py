"""Bit-parallel multi-source BFS over a *band*: a batch of up to 64 roots, each assigned one bit of a mask.

Each vertex or arc is visited once for all roots that reach it at the same depth. A vertex's per-root
values (its *cells*) are stored contiguously.
"""

from collections.abc import Iterator

import numpy as np

from coterie.kernels.blocks import Block

ROOTS_PER_BAND = 64

# Number of arcs expanded into per-root entries at a time, chosen so the arrays fit in the CPU cache.
_ARCS_PER_CHUNK = 4_096


def find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``masks`` and the bit position of every set bit, in ascending order."""
    bits = np.flatnonzero(
        np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
    )
    return bits >> 6, bits & 63


def iter_band_levels(
    block: Block, roots: np.ndarray
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """For each BFS level from ``roots``, yield chunks of the forward arcs and their root bitmasks."""
    unvisited = np.full(block.size, -1, np.int64)
    reached = np.zeros(block.size, np.int64)
    frontier = roots
    frontier_masks = np.int64(1) << np.arange(len(roots))
    while len(frontier):
        unvisited[frontier] &= ~frontier_masks
        arc, source_idx = block.leaving(frontier)
        mask = frontier_masks[source_idx] & unvisited[block.target[arc]]
        forward_idx = np.flatnonzero(mask != 0)
        arc, mask = arc[forward_idx], mask[forward_idx]
        yield [
            (arc[n : n + _ARCS_PER_CHUNK], mask[n : n + _ARCS_PER_CHUNK])
            for n in range(0, len(arc), _ARCS_PER_CHUNK)
        ]
        targets = block.target[arc]
        np.bitwise_or.at(reached, targets, mask)
        # Scanning all vertices is only worthwhile when the level has many arcs.
        frontier = (
            np.flatnonzero(reached != 0)
            if 64 * len(arc) > block.size
            else np.unique(targets)
        )
        frontier_masks = reached[frontier]
        reached[frontier] = 0
