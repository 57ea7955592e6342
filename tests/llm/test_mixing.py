"""Tests for mixture raking and sampling on synthetic token counts."""

import random
from dataclasses import replace

import pytest

from coterie.llm.mixing import Mixture


def skewed(spark):
    """Build a skewed DataFrame where source a has two thirds of the rows and overrepresents language x."""
    return spark.range(30_000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'b', 'a') AS source",
        "IF(id % 7 < IF(id % 3 = 0, 2, 5), 'x', 'y') AS lang",
        "id % 2 AS topic",
        "10 + id % 11 AS n_tokens",
    )


@pytest.mark.parametrize(
    "targets", [{}, {"source": -1.0}, {"source": {"a": float("nan")}}]
)
def test_rejects_invalid_targets(targets):
    with pytest.raises(ValueError):
        Mixture(targets)
