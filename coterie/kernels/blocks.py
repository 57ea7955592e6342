"""Integer array representation of the edges processed by a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode_ids(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode id columns, returning the sorted distinct ids and each column as indices into them."""
    ids = pa.concat_arrays([column.combine_chunks() for column in columns])
    codes = np.zeros(len(ids), np.int64)
    for field in ids.flatten() if pa.types.is_struct(ids.type) else [ids]:
        encoded = pc.dictionary_encode(field)
        rank = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
        codes = codes * len(rank) + rank[encoded.indices.to_numpy()]
    _, first_idx, indices = np.unique(codes, return_index=True, return_inverse=True)
    return ids.take(first_idx), np.split(
        indices, np.cumsum([len(c) for c in columns[:-1]])
    )


def label_connected_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex in its component, using hooking and pointer jumping."""
    labels = np.arange(size)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_crossing = labels[a] != labels[b]
        a = labels[a[is_crossing]]
        b = labels[b[is_crossing]]
    return labels


def find_spanning_forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the edge indices of a spanning forest, skipping edges that form a cycle with earlier ones."""
    edge_idx, forest_edges = np.arange(len(a)), []
    while len(edge_idx):
        _, first_endpoint_idx = np.unique(np.column_stack([a, b]), return_index=True)
        selected = np.unique(first_endpoint_idx // 2)
        forest_edges.append(edge_idx[selected])
        labels = label_connected_components(size, a[selected], b[selected])
        is_crossing = labels[a] != labels[b]
        edge_idx = edge_idx[is_crossing]
        a = labels[a[is_crossing]]
        b = labels[b[is_crossing]]
    return np.concatenate(forest_edges)


class Block:
    """A graph of ``size`` vertices and edges ``a[i]``-``b[i]`` in compressed sparse row (CSR) format.

    A vertex's outgoing arcs are stored contiguously from its ``first_arc`` offset, sorted by target
    so that floating-point sums do not depend on the input edge order. The optional ``weight`` is the
    number of original vertices that each vertex represents.
    """

    def __init__(
        self, size: int, a: np.ndarray, b: np.ndarray, weight: np.ndarray | None = None
    ):
        self.size = size
        self.a = a
        self.b = b
        self.weight = weight
        sources = np.concatenate([a, b])
        targets = np.concatenate([b, a])
        order = np.argsort(sources * size + targets)
        self.source = sources[order]
        self.target = targets[order]
        self.edge = np.tile(np.arange(len(a)), 2)[order]
        self.degree = np.bincount(sources, minlength=size)
        self.first_arc = np.cumsum(self.degree) - self.degree
        self.component = label_connected_components(size, a, b)

    def leaving(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``vertices`` and the index of each arc's source in ``vertices``."""
        degrees = self.degree[vertices]
        source_idx = np.repeat(np.arange(len(vertices)), degrees)
        offsets = self.first_arc[vertices] - (np.cumsum(degrees) - degrees)
        return np.arange(len(source_idx)) + offsets[source_idx], source_idx
