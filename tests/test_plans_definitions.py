"""Test named analyses, including their large-scale plans, against pure-Python references."""

import pytest

from coterie.plans import communities, divisive, paths, profiles, similarity, whole_jobs
from coterie.settings import HOT_KEY_ROWS, POPULAR_ITEM_ROWS, TASK_EDGES
from tests import brute, laws
from tests.definitions import ReferenceAnalyses, undirected_edges
from tests.support import (
    assert_rows_equal,
    overridden,
    collect_rows,
    run_analyses_concurrently,
    selected_param_values,
)

# Analyses whose plans change most when keys are treated as hot and components as oversized.
LIMIT_SENSITIVE_ANALYSES = [
    divisive.partition_modularity,
    divisive.adjacency_entries,
    similarity.neighbour_lists,
    similarity.edge_evidence,
    paths.vertex_load,
    communities.lockstep_groups,
]

PROPERTY_CHECKED_ANALYSES = [
    whole_jobs.balanced_shards,
    whole_jobs.reshard_after_growth,
    profiles.community_significance,
    profiles.follower_influence,
]


@pytest.fixture(scope="module")
def defined(tables):
    return ReferenceAnalyses(tables)


@pytest.fixture(scope="module")
def result_of(request, spark, tables):
    return run_analyses_concurrently(
        spark,
        PROPERTY_CHECKED_ANALYSES + selected_param_values(request, "analysis"),
        tables,
    )


@pytest.fixture(scope="module")
def tight_result_of(request, spark, tables):
    with overridden(spark, {TASK_EDGES: 60, HOT_KEY_ROWS: 40, POPULAR_ITEM_ROWS: 10}):
        return run_analyses_concurrently(
            spark, selected_param_values(request, "sensitive"), f"{tables}/."
        )


@pytest.mark.parametrize(
    "sensitive", LIMIT_SENSITIVE_ANALYSES, ids=lambda analysis: analysis.__name__
)
def test_results_match_reference_with_low_limits(tight_result_of, defined, sensitive):
    assert_rows_equal(
        collect_rows(tight_result_of(sensitive)), getattr(defined, sensitive.__name__)()
    )


def test_balanced_shards(result_of, defined):
    laws.check_shards(
        defined.links,
        collect_rows(result_of(whole_jobs.balanced_shards)),
        shards=8,
        tolerance=0.02,
    )


def test_reshard_after_growth(result_of, defined):
    links = defined.read("user_links", "src", "dst", "linked_at")
    labels = brute.propagate_labels(
        undirected_edges(
            link[:2] for link in links if not link[2] or link[2].year < 2024
        )
    )
    previous_shards = {
        v: 8 * n // len(labels)
        for n, v in enumerate(sorted(labels, key=lambda v: (labels[v], v)))
    }
    laws.check_resharding(
        defined.links,
        previous_shards,
        collect_rows(result_of(whole_jobs.reshard_after_growth)),
        shards=12,
    )


def test_community_significance(result_of, defined):
    [row] = result_of(profiles.community_significance).to_pylist()
    assert row["modularity"] == pytest.approx(
        brute.modularity(defined.edges, defined.labels)
    )
    assert (
        row["random_mean"] < row["random_max"] < row["modularity"]
        and row["p_value"] == 0.05
    )


def test_follower_influence(result_of, defined):
    pairs = [
        (src, dst)
        for src, dst, relationship in defined.declared
        if relationship == "follows"
    ]
    follow_edges = [(src, dst) for src, dst in pairs if src and dst and src != dst]
    laws.check_influence(
        follow_edges, collect_rows(result_of(profiles.follower_influence)), error=0.001
    )
