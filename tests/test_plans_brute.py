"""Test exact analyses that cannot be expressed in SQL against brute-force references."""

from collections import Counter

import pytest

from coterie.plans import communities, divisive, paths, whole_jobs
from coterie.plans.inputs_sql import EXPORT_GRAPH, FRIEND_GRAPH, LINK_GRAPH, VISIT_GRAPH
from tests import brute
from tests.support import assert_rows_equal, query_edges, collect_rows


@pytest.fixture(scope="module")
def similar(sql):
    return query_edges(sql, VISIT_GRAPH)


@pytest.fixture(scope="module")
def similar_search(similar):
    return brute.DivisiveReference(similar)


@pytest.fixture(scope="module")
def friend_search(sql):
    return brute.DivisiveReference(query_edges(sql, FRIEND_GRAPH))


def test_divisive_job(spark, tables, sql):
    best_partition = brute.DivisiveReference(query_edges(sql, EXPORT_GRAPH)).best
    expected = brute.community_lines(
        {vertex: community for vertex, community, *_ in best_partition}
    )
    assert_rows_equal(whole_jobs.divisive_job(spark, tables), expected)


def test_betweenness_lines(spark, tables, similar):
    scores = brute.betweenness(similar)
    ranked_edges = sorted(scores, key=lambda edge: (-round(scores[edge], 9), edge))
    lines = [
        (n, *line.rsplit(", ", 1))
        for n, line in collect_rows(paths.betweenness_lines(spark, tables))
    ]
    assert_rows_equal(
        [(n, edge, float(score)) for n, edge, score in lines],
        [
            (n, f"('{a}', '{b}')", float(scores[a, b]))
            for n, (a, b) in enumerate(ranked_edges, 1)
        ],
    )


def test_modularity_sweep(spark, tables, friend_search):
    assert_rows_equal(divisive.modularity_sweep(spark, tables), friend_search.sweep)


def test_best_partition(spark, tables, friend_search):
    assert_rows_equal(divisive.best_partition(spark, tables), friend_search.best)


def test_split_tree(spark, tables, friend_search):
    assert_rows_equal(divisive.divisive_split_tree(spark, tables), friend_search.tree)


def test_size_limit(spark, tables, similar_search):
    assert_rows_equal(
        divisive.divisive_size_limit(spark, tables), similar_search.limited.values()
    )


def test_divisive_recomputed(spark, tables, similar):
    assert_rows_equal(
        divisive.divisive_recomputed(spark, tables),
        brute.recomputed_divisive_communities(similar).items(),
    )


def test_weak_tie_partition(spark, tables, sql):
    reference = brute.DivisiveReference(
        query_edges(sql, LINK_GRAPH), scoring=brute.weakness
    )
    assert_rows_equal(divisive.weak_tie_partition(spark, tables), reference.best)


def test_method_comparison(spark, tables, similar, similar_search):
    propagation_labels = brute.propagate_labels(similar)
    divisive_labels = {row[0]: row[1] for row in similar_search.best}
    propagation_groups = brute.group_by_label(propagation_labels)
    divisive_groups = brute.group_by_label(divisive_labels)
    overlap_counts = Counter(
        (propagation_labels[vertex], divisive_labels[vertex])
        for vertex in propagation_labels
    )
    modularities = (
        brute.modularity(similar, propagation_labels),
        brute.modularity(similar, divisive_labels),
    )
    result_df = divisive.method_comparison(spark, tables).select(
        "id",
        "propagation_label",
        "divisive_community",
        "together",
        "differs",
        "propagation_q",
        "divisive_q",
    )
    vertex_labels = [
        (vertex, propagation_labels[vertex], divisive_labels[vertex])
        for vertex in propagation_labels
    ]
    expected = [
        (
            v,
            x,
            y,
            overlap_counts[x, y],
            propagation_groups[x] != divisive_groups[y],
            *modularities,
        )
        for v, x, y in vertex_labels
    ]
    assert_rows_equal(result_df, expected)


def test_bridges(spark, tables, sql):
    assert_rows_equal(
        paths.bridge_edges(spark, tables), brute.bridges(query_edges(sql, LINK_GRAPH))
    )


def test_overlapping_communities(spark, tables, similar):
    assert_rows_equal(
        communities.overlapping_communities(spark, tables),
        brute.triangle_communities(similar),
    )


def test_core_numbers(spark, tables, similar):
    assert_rows_equal(
        communities.core_numbers(spark, tables), brute.core_numbers(similar).items()
    )
