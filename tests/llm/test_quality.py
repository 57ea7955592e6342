"""Tests for boosted trees, text statistics and classifier edge cases. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from coterie.llm.boosting import BoostingOptions, fit_trees
from coterie.llm.text_statistics import compute_text_statistics


def test_trees_learn_interaction_and_predictions_match_manual_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (3_000, 4))
    labels = (points[:, 0] ** 2 + points[:, 1] ** 2 < 0.6).astype(float)
    model = fit_trees(points[:2_000], labels[:2_000])
    assert np.mean((model.predict(points[2_000:]) >= 0.5) == labels[2_000:]) > 0.96
    for point in points[:20]:
        logit = model.bias
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if point[feature[node]] > threshold[node] else 1)
            logit += leaf[node - len(feature)]
        assert model.predict(point[None])[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_fit_handles_empty_and_single_class_training_data():
    point = np.zeros((1, 2))
    assert fit_trees(np.empty((0, 0)), np.empty(0)).predict(point) == 0.5
    assert 0.5 < fit_trees(np.ones((3, 2)), np.ones(3)).predict(point) < 1


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["a B a B!\n\na B a B!", "", " \n"]))
    assert all(
        np.isfinite(values).all() and values[1] == 0 for values in stats.values()
    )
    expected = {
        "words": 8,
        "lines": 2,
        "upper_share": 4 / 18,
        "repeated_word_share": 5 / 8,
        "top_word_share": 3 / 8,
        "repeated_bigram_share": 3 / 7,
        "closed_line_share": 1,
        "repeated_line_share": 0.5,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)


def test_every_split_maximizes_gain_over_all_features_and_thresholds():
    rng = np.random.default_rng(4)
    points = rng.integers(8, size=(400, 3)).astype(float)
    labels = (
        rng.uniform(size=400) < (points[:, 0] + points[:, 1] * (points[:, 2] > 3)) / 14
    ).astype(float)
    model = fit_trees(points, labels, BoostingOptions(trees=1, depth=3))
    prior = 1 / (1 + np.exp(-model.bias))
    nodes = [np.arange(400)]

    def score_split(rows, feature, threshold):
        children = (
            rows[points[rows, feature] <= threshold],
            rows[points[rows, feature] > threshold],
        )
        return sum(
            sum(prior - labels[child]) ** 2 / (len(child) * prior * (1 - prior) + 1)
            for child in children
        )

    for rows, feature, threshold in zip(nodes, model.feature[0], model.threshold[0]):
        best_score = max(
            score_split(rows, candidate, value)
            for candidate in range(3)
            for value in range(8)
        )
        assert score_split(rows, feature, threshold) == pytest.approx(best_score)
        nodes += [
            rows[points[rows, feature] <= threshold],
            rows[points[rows, feature] > threshold],
        ]
