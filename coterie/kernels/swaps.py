"""Swapping the ends of edges, in one block of the pools of one trial. An edge is ``a << 32 | b``."""

from typing import NamedTuple

import numpy as np

from coterie.kernels.bundles import MessageBatch

_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def encode_edges(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The edges between numbers below 2**31."""
    return np.minimum(x, y) << 32 | np.maximum(x, y)


def decode_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smaller and the greater end of the ``edges``."""
    return edges >> 32, edges & 0xFFFFFFFF


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """XXH64 of each row of 32-bit and 64-bit columns, equal to the SQL function of that name."""

    def turned(words: np.ndarray, bits: int) -> np.ndarray:
        return words << np.uint64(bits) | words >> np.uint64(64 - bits)

    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    state = np.full(1, 42, np.uint64)
    for column in columns:
        state, words = state + p5 + np.uint64(column.itemsize), column.view(
            f"u{column.itemsize}"
        )
        if column.itemsize == 4:
            state = turned(state ^ words.astype(np.uint64) * p1, 23) * p2 + p3
        else:
            state = turned(state ^ turned(words * p2, 31) * p1, 27) * p1 + p4
        for bits, factor in ((33, p2), (29, p3), (32, np.uint64(1))):
            state = (state ^ state >> np.uint64(bits)) * factor
    return state.view(np.int64)


class EdgeSwapSweep(NamedTuple):
    """One sweep, in which each trial has so many ``pools`` in so many ``blocks``.

    An edge's lot decides its pool. A wanted edge is claimed in the block where it would lie if it existed.
    """

    number: int
    pools: int
    blocks: int

    def trial_of(self, block: int) -> int:
        """The trial, from 1, that a block belongs to."""
        return block // self.blocks + 1

    def dealt(
        self, trial: int | np.ndarray, edges: np.ndarray, *further: np.ndarray
    ) -> MessageBatch:
        """The ``edges`` for the blocks of their pools."""
        pools = (self._lots(trial, edges) >> 1) % self.pools
        return (trial - 1) * self.blocks + pools % self.blocks, [edges, *further]

    def claimed(self, block: int, rows: np.ndarray) -> MessageBatch:
        """``(edge, block)``: what the couples of a block want to become."""
        wanted = self._couples(block, rows[0])[1].ravel()
        return self.dealt(self.trial_of(block), wanted, np.full(len(wanted), block))

    def swapped(
        self, block: int, rows: np.ndarray, refusals: np.ndarray
    ) -> MessageBatch:
        """The edges of the next sweep. A couple stays as it is if either of its claims was refused."""
        edges = rows[0].copy()
        places, wanted = self._couples(block, edges)
        granted = ~np.isin(wanted, refusals[0]).any(axis=0)
        edges[places[:, granted]] = wanted[:, granted]
        return self._replace(number=self.number + 1).dealt(self.trial_of(block), edges)

    def _lots(self, trial: int | np.ndarray, edges: np.ndarray) -> np.ndarray:
        trial, number = (
            np.array(value, np.int32, ndmin=1) for value in (trial, self.number)
        )
        return xxhash64(trial, *decode_edges(edges), number)

    def _couples(self, block: int, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of couples a-b and c-d, and their edges a-d and c-b. The odd one of a pool stays out."""
        lots = self._lots(self.trial_of(block), edges)
        pools = (lots >> 1) % self.pools
        order = np.lexsort((edges, lots, pools))
        pools = pools[order]
        seconds = np.flatnonzero(
            (np.arange(len(pools)) - np.searchsorted(pools, pools)) % 2
        )
        first, second = places = order[np.array([seconds - 1, seconds])]
        (a, b), other = decode_edges(edges[first]), decode_edges(edges[second])
        c, d = np.where(lots[second] & 1, other[::-1], other)
        return places, np.array([encode_edges(a, d), encode_edges(c, b)])


def refused(_: int, rows: np.ndarray, claims: np.ndarray) -> MessageBatch:
    """The claimed edges that are loops, exist, or are wanted twice, for the blocks that claimed them."""
    wanted, claimants = claims
    everything = np.sort(np.append(rows[0], wanted))
    contested = np.isin(wanted, everything[1:][np.diff(everything) == 0]) | np.equal(
        *decode_edges(wanted)
    )
    return claimants[contested], [wanted[contested]]
