"""BK-trees (Burkhard and Keller, 1973) over 64-bit values under the Hamming distance."""

import numpy as np

from coterie.llm.words import expand_ranges

# Distances range from 0 to 64, so ``node * _NUM_DISTANCES + distance`` is a unique edge key.
_NUM_DISTANCES = 65


def hamming_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between 64-bit integers."""
    return np.bitwise_count((x ^ y).view(np.uint64)).astype(np.int64)


class BKForest:
    """One BK-tree per bucket, stored in shared flat arrays.

    A node has at most one child per distance, and every value in that child's subtree is exactly that
    distance from the node. ``edges`` is sorted, so a node's children are contiguous and ordered by distance.
    """

    def __init__(self, buckets: np.ndarray, values: np.ndarray):
        self.values = values
        self.buckets, self.roots, bucket_idx = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        pending = np.delete(np.arange(len(values)), self.roots)
        parents = self.roots[bucket_idx[pending]]
        edges, children = [pending[:0]], [pending[:0]]
        # Build all trees level by level: the first value with a given edge key becomes the child node.
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                values[pending], values[parents]
            )
            level_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(level_edges)
            children.append(pending[first_idx])
            pending, parents = np.delete(pending, first_idx), np.delete(
                pending[first_idx][edge_idx], first_idx
            )
        order = np.argsort(np.concatenate(edges))
        self.edges = np.concatenate(edges)[order]
        self.children = np.concatenate(children)[order]

    def search(
        self, buckets: np.ndarray, values: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return a 2 x N array of (query, stored value) pairs in the same bucket within ``radius`` bits.

        By the triangle inequality, a query at distance d from a node need only follow the edges from
        d - radius to d + radius.
        """
        has_tree = np.isin(buckets, self.buckets)
        queries = values[has_tree]
        nodes = self.roots[np.searchsorted(self.buckets, buckets[has_tree])]
        matches = [np.empty((2, 0), values.dtype)]
        while len(nodes):
            distances = hamming_distance(queries, self.values[nodes])
            in_radius = distances <= radius
            matches.append(
                np.stack([queries[in_radius], self.values[nodes[in_radius]]])
            )
            min_dist = np.maximum(distances - radius, 0)
            max_dist = np.minimum(distances + radius, 64)
            start = np.searchsorted(self.edges, nodes * _NUM_DISTANCES + min_dist)
            stop = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + max_dist, side="right"
            )
            edge_idx, query_idx = expand_ranges(start, stop - start)
            queries = queries[query_idx]
            nodes = self.children[edge_idx]
        return np.concatenate(matches, axis=1)
