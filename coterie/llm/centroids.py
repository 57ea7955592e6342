"""The in-memory part of the vector index: balanced centroids and a nearest-neighbour search graph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distance matrices are computed in blocks of about this many cells.
_MAX_BLOCK_CELLS = 1 << 21


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))


def row_block_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Return row slices that split a ``num_rows`` by ``num_cols`` matrix into blocks of bounded size."""
    step = max(1, _MAX_BLOCK_CELLS // max(num_cols, 1))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows of ``x`` and ``y``. The matrix product loses some precision."""
    return np.maximum(
        (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T), 0
    )


def argsort_smallest(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, smallest first."""
    k = min(k, matrix.shape[1])
    columns = np.argpartition(matrix, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        columns, np.take_along_axis(matrix, columns, 1).argsort(axis=1), 1
    )


def fit_balanced_centroids(
    sample: np.ndarray, k: int, num_iterations: int = 6
) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using recursive 2-means splits at a fixed rank."""
    if k == 1:
        return sample.mean(axis=0, keepdims=True)
    split_idx = len(sample) * (k // 2) // k
    direction = sample[0] - sample.mean(axis=0)
    for _ in range(num_iterations):
        low, high = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return np.vstack(
        [fit_balanced_centroids(low, k // 2), fit_balanced_centroids(high, k - k // 2)]
    )


def assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, replicas: int, slack: float
) -> list[np.ndarray]:
    """Assign each vector to up to ``replicas`` centroids, nearest first.

    Only centroids within ``1 + slack`` times the distance to the nearest one are included.
    """
    assignments = []
    for block in row_block_slices(len(vectors), len(centroids)):
        sq_dists = squared_distances(vectors[block], centroids)
        nearest = argsort_smallest(sq_dists, replicas)
        sq_dists = np.take_along_axis(sq_dists, nearest, 1)
        assignments += map(
            np.compress, sq_dists <= (1 + slack) ** 2 * sq_dists[:, :1], nearest
        )
    return assignments


class CentroidGraph:
    """Links each centroid to its ``degree`` nearest neighbours and as many approximate reverse neighbours.

    The reverse links keep outliers reachable. Skip links to the centroids at row offsets 1, 2, 4, ...
    keep the graph connected and let a search move away from its entry point in a few hops.
    """

    def __init__(self, centroids: np.ndarray, degree: int = 12):
        self.centroids = centroids
        num_centroids = len(centroids)
        blocks = row_block_slices(num_centroids, num_centroids)
        strides = 2 ** np.arange((num_centroids - 1).bit_length())
        knn = np.vstack(
            [
                argsort_smallest(squared_distances(centroids[b], centroids), degree + 1)
                for b in blocks
            ]
        )
        sq_radius = ((centroids - centroids[knn[:, -1]]) ** 2).sum(axis=1)
        required_links = np.hstack(
            [knn, (np.arange(num_centroids)[:, None] + strides) % num_centroids]
        )
        links = []
        for block in blocks:
            excess_sq_dists = squared_distances(centroids[block], centroids) - sq_radius
            np.put_along_axis(excess_sq_dists, required_links[block], -np.inf, axis=1)
            links.append(
                argsort_smallest(excess_sq_dists, required_links.shape[1] + degree)
            )
        self.links = np.vstack(links)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` nearest centroids found by best-first search, and their distances."""
        cells_per_query = len(self.centroids) + self.links.shape[1] * queries.shape[1]
        results = [
            self._search(queries[block], beam_width)
            for block in row_block_slices(len(queries), cells_per_query)
        ]
        return np.vstack([nodes for nodes, _ in results]), np.vstack(
            [distances for _, distances in results]
        )

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        beam_width = min(beam_width, len(self.centroids))
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        beam = np.zeros((len(queries), beam_width), np.int64)
        distances = np.full((len(queries), beam_width), np.inf)
        unexpanded = np.zeros_like(beam, bool)
        candidates = np.zeros_like(rows)
        while True:
            is_new = ~visited[rows, candidates]
            visited[rows, candidates] = True
            new_dists = np.full(candidates.shape, np.inf)
            new_dists[is_new] = np.linalg.norm(
                self.centroids[candidates[is_new]] - queries[is_new.nonzero()[0]],
                axis=1,
            )
            order = np.hstack([distances, new_dists]).argsort(axis=1, kind="stable")[
                :, :beam_width
            ]
            to_merge = (
                (beam, candidates),
                (distances, new_dists),
                (unexpanded, is_new),
            )
            beam, distances, unexpanded = (
                np.hstack(pair)[rows, order] for pair in to_merge
            )
            if not unexpanded.any():
                return beam, distances
            best = unexpanded.argmax(axis=1, keepdims=True)
            unexpanded[rows, best] = False
            candidates = self.links[beam[rows, best][:, 0]]
