"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    """Training hyperparameters. ``l2`` regularises leaf values; ``min_leaf`` is the minimum samples per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf: int = 1


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, whose leaf values sum to the log-odds.

    Node ``n`` routes a sample to node ``2n + 1``, or to ``2n + 2`` if its ``feature`` exceeds the
    ``threshold``. A node that does not split has an infinite threshold.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, vectorised over rows and trees."""
        rows = np.arange(len(features))[:, None]
        trees = np.arange(len(self.leaf))
        num_internal = self.feature.shape[1]
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return _sigmoid(self.bias + self.leaf[trees, node - num_internal].sum(axis=1))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Fit ``labels`` in [0, 1] by Newton boosting on the log loss. With no samples, the model predicts 0.5."""
    num_internal = 2**options.depth - 1
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (options.trees if len(labels) else 0, num_internal)
    model = BoostedTrees(
        bias,
        np.zeros(shape, int),
        np.full(shape, np.inf),
        np.zeros((shape[0], num_internal + 1)),
    )
    if not len(labels):
        return model
    bin_edges = np.array(
        [_compute_bin_edges(column, options.bins) for column in features.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    rows = np.arange(len(labels))
    log_odds = np.full(len(labels), bias)
    for tree in range(options.trees):
        probability = _sigmoid(log_odds)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(options.depth):
            feature, split_bin = _find_best_splits(
                binned, node, num_nodes, gradient, hessian, options
            )
            model.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        step = np.bincount(node, gradient, num_internal + 1) / (
            np.bincount(node, hessian, num_internal + 1) + options.l2
        )
        model.leaf[tree] = -options.learning_rate * step
        log_odds += model.leaf[tree, node]
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next larger value. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="inverted_cdf"
    )
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    options: BoostingOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    hist_idx = binned + node * options.bins
    hist_size = num_nodes * options.bins
    hist_weights = (gradient, hessian, None)
    histograms = np.array(
        [
            [np.bincount(idx, weights, hist_size) for idx in hist_idx]
            for weights in hist_weights
        ]
    )
    left = histograms.reshape(3, len(binned), num_nodes, options.bins).cumsum(axis=3)
    total = left[..., -1:]
    right = total - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + options.l2) for sums in (left, right, total)
    )
    gain = np.where(
        np.minimum(left[2], right[2]) >= options.min_leaf,
        left_score + right_score - parent_score,
        0,
    )
    gain = gain.swapaxes(0, 1).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), options.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, options.bins - 1)
