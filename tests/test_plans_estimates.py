"""Test that approximate analyses stay within their documented error bounds."""

import math

import numpy as np
import pytest

from coterie.operators.betweenness import compute_path_weighted_betweenness
from coterie.operators.components import Components
from coterie.plans import communities
from coterie.plans.inputs_sql import LINK_GRAPH
from tests import laws
from tests.support import NO_COALESCE_SETTINGS, query_edges, overridden, collect_rows


def collect_deterministic_rows(spark, analysis, tables_dir):
    """Return the sorted rows of an analysis, asserting that different partitioning gives the same result."""
    rows = sorted(collect_rows(analysis(spark, tables_dir)))
    with overridden(spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": 3}):
        assert sorted(collect_rows(analysis(spark, tables_dir))) == rows
    return rows


def test_modularity_communities(spark, larger_tables, larger_sql):
    rows = collect_rows(communities.modularity_communities(spark, larger_tables))
    laws.check_modularity_communities(query_edges(larger_sql, LINK_GRAPH), rows)
