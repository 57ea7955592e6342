"""One BFS pass over a *tile*: the cells of a subset of vertices for one band of roots.

Each row identifies a vertex by its ``slot`` in the tile and a set of ``roots`` by a bitmask, with one value
per root packed in ``amounts``. Rows are streamed, so task memory depends only on the tile's slot count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from coterie.kernels.bands import ROOTS_PER_BAND, find_set_bits
from coterie.kernels.search import compute_share_terms

Batches = Iterator[pa.RecordBatch]

# Row kinds: a root's weight, a vertex's existing state, or a message from a neighbour.
ROOT, KNOWN, SENT = range(3)

_SHARE_COLUMNS = ("coarse", "fine", "squares")


def _select_rows_by_kind(
    batch: pa.RecordBatch, kind: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the rows of the given ``kind``, plus the row and cell index of each root in their bitmasks."""
    rows = batch.filter(batch["kind"].to_numpy() == kind)
    row, root = find_set_bits(rows["roots"].to_numpy())
    return rows, row, (rows["slot"].to_numpy() * ROOTS_PER_BAND)[row] + root


def _decode_amounts(rows: pa.RecordBatch, count: int) -> np.ndarray:
    return (
        np.frombuffer(rows["amounts"].buffers()[2], np.float64, count)
        if count
        else np.empty(0)
    )


def _pack_cells(cells: np.ndarray, template: pa.RecordBatch) -> dict:
    """Pack the vertices that have a non-zero cell into output columns."""
    is_nonzero = cells.reshape(-1, ROOTS_PER_BAND) != 0
    masks = np.packbits(is_nonzero, bitorder="little").view(np.int64)
    slot = np.flatnonzero(masks)
    offsets = np.append(0, np.cumsum(8 * np.count_nonzero(is_nonzero[slot], axis=1)))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cells[is_nonzero.ravel()])]
    amounts = pa.Array.from_buffers(pa.large_binary(), len(slot), buffers).cast(
        template["amounts"].type
    )
    tile = np.full(len(slot), template["tile"][0].as_py(), np.int32)
    return {"tile": tile, "slot": slot, "roots": masks[slot], "amounts": amounts}


def next_level(batches: Batches, slots: int, by_paths: bool) -> Batches:
    """Yield the unvisited cells that received a message, with parent counts (path counts if ``by_paths``)."""
    sums = np.zeros(slots * ROOTS_PER_BAND)
    visited = []
    batch = None
    for batch in filter(len, batches):
        visited.append(_select_rows_by_kind(batch, KNOWN)[2])
        rows, _, cell = _select_rows_by_kind(batch, SENT)
        np.add.at(sums, cell, _decode_amounts(rows, len(cell)) if by_paths else 1.0)
    for cell in visited:
        sums[cell] = 0
    if batch is not None:
        yield pa.record_batch(_pack_cells(sums, batch))


def credit_level(batches: Batches, slots: int, by_paths: bool) -> Batches:
    """Yield the shares that ``KNOWN`` cells receive from each ``child``, then the credit they propagate.

    Credit is sent already divided by the sender's parent count (path count if ``by_paths``).
    Input rows must be sorted by kind.
    """
    divisor, received = np.zeros((2, slots * ROOTS_PER_BAND))
    weight, root_weight, batch = np.ones(slots), np.ones(ROOTS_PER_BAND), None

    def build_batch(columns: dict) -> pa.RecordBatch:
        types = {
            name: batch[name].type
            for name in ("tile", "slot", "roots", "amounts", "child")
        }
        types |= dict.fromkeys(_SHARE_COLUMNS, pa.float64())
        null_columns = {
            name: pa.nulls(len(columns["slot"]), dtype) for name, dtype in types.items()
        }
        return pa.record_batch(null_columns | columns)

    for batch in filter(len, batches):
        rows, _, cell = _select_rows_by_kind(batch, ROOT)
        root_weight[cell] = rows["weight"].to_numpy()
        rows, _, cell = _select_rows_by_kind(batch, KNOWN)
        divisor[cell], weight[rows["slot"].to_numpy()] = (
            _decode_amounts(rows, len(cell)),
            rows["weight"].to_numpy(),
        )
        rows, row, cell = _select_rows_by_kind(batch, SENT)
        matched = np.flatnonzero(divisor[cell] != 0)
        share, row, cell = (
            _decode_amounts(rows, len(cell))[matched],
            row[matched],
            cell[matched],
        )
        if len(share):
            share = share * divisor[cell] if by_paths else share
            np.add.at(received, cell, share)
            row_starts = np.flatnonzero(np.diff(row, prepend=-1) != 0)
            arcs = {
                name: rows[name].take(row[row_starts])
                for name in ("tile", "slot", "child")
            }
            yield build_batch(
                arcs
                | {
                    n: np.add.reduceat(t, row_starts)
                    for n, t in zip(_SHARE_COLUMNS, compute_share_terms(share))
                }
            )
    if batch is not None:
        cell = np.flatnonzero(divisor != 0)
        base_credit = (
            weight[cell // ROOTS_PER_BAND] * root_weight[cell % ROOTS_PER_BAND]
        )
        received[cell] = (base_credit + received[cell]) / divisor[cell]
        yield build_batch(_pack_cells(received, batch))
