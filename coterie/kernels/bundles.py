"""Serialize numeric rows into compressed bundles, which are much smaller to shuffle than individual rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# The destination block of each row, and the row data as columns.
MessageBatch = tuple[np.ndarray, Sequence[np.ndarray]]


def pack_bundles(
    blocks: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, bytes]]:
    """Yield one bundle per block. The first column is sorted and delta-encoded, so it compresses best."""
    order = np.lexsort((columns[0], blocks))
    rows = np.asarray(columns, np.int64)[:, order]
    blocks = blocks[order]
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    for block, chunk in zip(
        blocks[starts].tolist(), np.split(rows, starts[1:], axis=1)
    ):
        chunk[0, 1:] = np.diff(chunk[0])
        byte_planes = chunk.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()
        yield block, chunk.shape[1].to_bytes(4) + pa.compress(
            byte_planes, "zstd", asbytes=True
        )


def unpack_bundles(bundles: Iterable[bytes], num_cols: int) -> np.ndarray:
    """Decode and concatenate ``bundles`` into an array of shape ``(num_cols, num_rows)``."""
    chunks = [np.empty((num_cols, 0), np.int64)]
    for bundle in bundles:
        data = pa.decompress(
            bundle[4:], 8 * num_cols * int.from_bytes(bundle[:4]), "zstd"
        )
        chunk = (
            np.frombuffer(data, np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view(np.int64)
            .reshape(num_cols, -1)
        )
        chunk[0] = np.cumsum(chunk[0])
        chunks.append(chunk)
    return np.hstack(chunks)
