"""Kernels for one block of user-item pairs in ``learning.mixtures``. A *slot* is a block-local user or item index.

A user or item that spans several blocks is owned by one *home* block and replicated as a *guest* in the others.
Replicas send partial counts (``reports``) to the home block, which returns the sums. Counts are sent as
doubles bit-cast to int64.
"""

import numpy as np
import pyarrow as pa

from coterie.kernels.blocks import encode_ids
from coterie.kernels.bundles import MessageBatch

# Each pair's slots (``users``, ``items``) and, per topic, pair responsibilities (``parts``) and slot ``counts``.
PairState = dict[str, np.ndarray]


def slots_of(rows: pa.Table) -> pa.Table:
    """Return one row per user and item in a block. User rows include item slots and the minimum hash (``lowest``)."""
    (user_ids, (users,)), (item_ids, (items,)) = (
        encode_ids(rows[name]) for name in ("user_id", "item_id")
    )
    min_hashes = np.full(len(user_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, users, rows["hashed"].to_numpy())
    users, items = np.divmod(
        np.unique(users.astype(np.int64) * len(item_ids) + items), len(item_ids)
    )
    sizes = np.bincount(users)
    item_slots = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)), (items + len(user_ids)).astype(np.int32)
    )
    slot_tables = [
        pa.table(
            {
                "user_id": user_ids,
                "pairs": sizes,
                "lowest": min_hashes,
                "items": item_slots,
            }
        ),
        pa.table({"item_id": item_ids, "pairs": np.bincount(items)}),
    ]
    slots = pa.concat_tables(slot_tables, promote_options="default")
    slots = slots.append_column("block", pa.repeat(rows["block"][0], len(slots)))
    return slots.append_column("slot", pa.array(np.arange(len(slots))))


def init_pair_state(rows: np.ndarray, num_topics: int) -> PairState:
    """Initialize the state from ``(user, item, topic)`` rows, with one-hot responsibilities."""
    return _build_pair_state(
        *rows[:2].astype(np.int32),
        (np.arange(num_topics)[:, None] == rows[2]).astype(np.float32)
    )


def reported(block: int, pairs: PairState, guests: np.ndarray) -> MessageBatch:
    """Build a ``(home slot, slot, block, counts...)`` message for each ``(slot, home, home slot)`` in ``guests``."""
    slots, home_blocks, home_slots = guests
    return home_blocks, [
        home_slots,
        slots,
        np.full(len(slots), block),
        *pairs["counts"][:, slots].view(np.int64),
    ]


def answered(_: int, pairs: PairState, reports: np.ndarray) -> MessageBatch:
    """Build ``(slot, counts...)`` responses with the aggregated counts for the replicas that sent ``reports``."""
    return reports[2], [
        reports[1],
        *compute_local_counts(pairs, reports)[:, reports[0]].view(np.int64),
    ]


def compute_local_counts(pairs: PairState, reports: np.ndarray) -> np.ndarray:
    """Sum the local and reported counts per topic and slot. Counts for replica slots remain partial."""
    counts = pairs["counts"].copy()
    for local_counts, remote_counts in zip(counts, reports[3:].view(np.float64)):
        np.add.at(local_counts, reports[0], remote_counts)
    return counts


def update_responsibilities(
    pairs: PairState,
    reports: np.ndarray,
    responses: np.ndarray,
    totals: np.ndarray,
    smoothing: tuple[float, float],
) -> PairState:
    """Recompute each pair's topic responsibilities from all other pairs with the same user or item."""
    users = pairs["users"]
    items = pairs["items"]
    counts = compute_local_counts(pairs, reports)
    counts[:, responses[0]] = responses[1:].view(np.float64)
    probs = np.empty(pairs["parts"].shape)
    for topic, (count, old_prob, total) in enumerate(
        zip(counts, pairs["parts"], totals)
    ):
        probs[topic] = (
            (count[users] - old_prob + smoothing[0])
            * (count[items] - old_prob + smoothing[1])
            / total
        )
    probs /= probs.sum(axis=0)
    return _build_pair_state(users, items, probs.astype(np.float32))


def at_home(
    block: int, pairs: PairState, reports: np.ndarray, guests: np.ndarray
) -> list[np.ndarray]:
    """Return ``(block, slot, counts...)`` for the users and items owned by this block."""
    counts = compute_local_counts(pairs, reports)
    slots = np.delete(np.arange(counts.shape[1]), guests[0])
    return [np.full(len(slots), block), slots, *counts[:, slots]]


def _build_pair_state(
    users: np.ndarray, items: np.ndarray, responsibilities: np.ndarray
) -> PairState:
    num_slots = items.max(initial=-1) + 1
    counts = [
        np.bincount(users, probs, num_slots) + np.bincount(items, probs, num_slots)
        for probs in responsibilities
    ]
    return {
        "users": users,
        "items": items,
        "parts": responsibilities,
        "counts": np.array(counts, np.float64),
    }
