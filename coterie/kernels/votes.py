"""Label propagation for one block of integer-encoded vertices and all their arcs.

Each edge is stored in the blocks of both endpoints, and both blocks sort their shared edges in the same order.
Each round therefore sends only labels, without source or target vertex ids.
"""

import numpy as np

from coterie.kernels.bundles import MessageBatch

VoterState = dict[str, np.ndarray]


def hash_to_block(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Hash-partition ``ids`` evenly across ``num_blocks`` blocks, regardless of patterns in the ids."""
    return (
        ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    ).astype(np.int64) % num_blocks


def build_voter_state(arcs: np.ndarray, num_blocks: int) -> VoterState:
    """Build a block's state: vertex ``ids``, their ``first`` labels, and the label send and receive orders."""
    (ids, local_idx), neighbours = np.unique(arcs[0], return_inverse=True), arcs[1]
    local_idx = local_idx.astype(np.int32)
    neighbour_blocks = hash_to_block(neighbours, num_blocks)
    initial_labels = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(initial_labels, local_idx, neighbours)
    return {
        "ids": ids,
        "first": initial_labels,
        "telling": local_idx[np.lexsort((local_idx, neighbours, neighbour_blocks))],
        "hearing": local_idx[np.lexsort((neighbours, local_idx, neighbour_blocks))],
        "across": np.bincount(neighbour_blocks, minlength=num_blocks),
    }


def select_majority_labels(
    voters: VoterState, ballots: np.ndarray | None = None
) -> np.ndarray:
    """Return each vertex's most frequent neighbour label (smallest on ties). Round one needs no ``ballots``."""
    if ballots is None:
        return voters["first"]
    labels, codes = np.unique(
        ballots[1, np.argsort(ballots[0], kind="stable")], return_inverse=True
    )
    num_labels = max(len(labels), 1)
    best = np.zeros(len(voters["ids"]), np.int64)
    vote_keys, vote_counts = np.unique(
        voters["hearing"].astype(np.int64) * num_labels + codes, return_counts=True
    )
    np.minimum.at(
        best, vote_keys // num_labels, vote_keys % num_labels - vote_counts * num_labels
    )
    return labels[best % num_labels]


def told(
    block: int, voters: VoterState, ballots: np.ndarray | None = None
) -> MessageBatch:
    """Return the ``(sequence number, label)`` messages for the next round."""
    labels = select_majority_labels(voters, ballots)[voters["telling"]]
    block_counts = voters["across"]
    return np.repeat(np.arange(len(block_counts)), block_counts), [
        (block << 32) + np.arange(len(labels)),
        labels,
    ]
