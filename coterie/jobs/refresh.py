"""Incremental refresh of stored results, rewriting only the data affected by input changes.

Refreshes are idempotent: each one diffs against the stored table, so a rerun writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from coterie.operators.betweenness import edge_betweenness
from coterie.operators.components import Components
from coterie.operators.graph import Graph, get_latest_changes, links_to_edges
from coterie.operators.memberships import Memberships
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.propagation import DEFAULT_ROUNDS, propagate_labels
from coterie.operators.similarity import count_shared_items
from coterie.scratch import materialize, materialize_with_stats
from coterie.sources.store import KeyedTable


def get_edge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the similarity edge table ``(a, b, shared)``."""
    return KeyedTable(spark, path, "a string, b string, shared bigint", ["a", "b"])


def get_label_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the community label table ``(id, label)``."""
    return KeyedTable(spark, path, "id string, label string", ["id"])


def get_betweenness_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the score table ``(a, b, betweenness)``, which also serves as the graph's edge list."""
    return KeyedTable(spark, path, "a string, b string, betweenness double", ["a", "b"])


def refresh_edges(
    edge_table: KeyedTable,
    memberships: Memberships,
    threshold: int,
    changed_users: DataFrame,
) -> DataFrame:
    """Update ``edge_table`` to match a full rebuild from ``memberships``, assuming only ``changed_users`` changed.

    Returns ``(a, b, shared_before, shared_after, effect)``. A count is null where the edge does not exist.
    """
    users = materialize(changed_users)
    memberships = memberships.around(users)
    existing_edges = edge_table.read()
    for endpoint in ("a", "b"):
        changed_flags = users.selectExpr(
            f"user_id AS {endpoint}", f"true AS changed_{endpoint}"
        )
        existing_edges = memberships.join_users(
            existing_edges, changed_flags, "left", on=endpoint
        )
    diff = edge_table.reconcile(
        find_overlap_pairs(memberships, threshold, involving=users),
        existing_edges.filter("changed_a OR changed_b"),
    )
    return diff.selectExpr(
        "a",
        "b",
        "old.shared AS shared_before",
        "new.shared AS shared_after",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'reweighted' END AS effect",
    )


def fill_subthreshold_overlaps(
    report: DataFrame, before: Memberships, after: Memberships
) -> DataFrame:
    """Fill the nulls in a :func:`refresh_edges` report with the below-threshold overlap counts."""
    subthreshold_counts = count_shared_items(
        before, report.filter("effect = 'added'")
    ).union(count_shared_items(after, report.filter("effect = 'removed'")))
    filled_cols = {
        name: coalesce(name, "shared") for name in ("shared_before", "shared_after")
    }
    return (
        report.join(subthreshold_counts, ["a", "b"], "left")
        .withColumns(filled_cols)
        .drop("shared")
    )


def refresh_labels(
    label_table: KeyedTable, graph: Graph, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Update the stored community labels for ``graph`` and return ``(id, old_label, new_label, effect)``.

    Labels are recomputed from scratch, so they never depend on the table's previous contents.
    """
    old_labels = label_table.read()
    changed = label_table.reconcile(
        propagate_labels(graph, rounds), old_labels
    ).selectExpr(
        "id",
        "old.label AS old_label",
        "new.label AS new_label",
        "CASE WHEN old IS NULL THEN 'joined' WHEN new IS NULL THEN 'left' ELSE 'relabelled' END AS effect",
    )
    unchanged = old_labels.join(changed, "id", "left_anti")
    return changed.union(unchanged.selectExpr("id", "label", "label", "'same'"))


def refresh_betweenness(score_table: KeyedTable, links: DataFrame) -> None:
    """Add ``(src, dst)`` links to the stored graph and recompute betweenness for components with new edges."""
    existing_edges = score_table.read().select("a", "b")
    new_edges, stats = materialize_with_stats(
        links_to_edges(links).join(existing_edges, ["a", "b"], "left_anti")
    )
    if not stats["count"]:
        return
    graph = Graph(existing_edges.union(new_edges))
    if graph.edge_count > stats["count"]:
        components = Components(graph)
        affected_components = (
            components.label_edges(new_edges).select("component").distinct()
        )
        graph = Graph(components.edges_of(affected_components))
    score_table.merge(edge_betweenness(Components(graph)))


def apply_link_changes(score_table: KeyedTable, changes: DataFrame) -> None:
    """Apply ``(change_id, op, src, dst)`` changes to the stored graph and rescore the affected components.

    The latest ``add`` or ``remove`` for each pair wins, regardless of direction. Any component split off by a
    removal contains an endpoint of a removed edge, so the changed edges' endpoints identify all affected components.
    """
    existing_scores = score_table.read()
    latest_changes = get_latest_changes(changes).join(
        existing_scores, ["a", "b"], "left"
    )
    changed, stats = materialize_with_stats(
        latest_changes.filter("linked = (betweenness IS NULL)")
    )
    if not stats["count"]:
        return
    added, removed = (
        changed.filter(condition).select("a", "b")
        for condition in ("linked", "NOT linked")
    )
    remaining_edges = existing_scores.join(removed, ["a", "b"], "left_anti").select(
        "a", "b"
    )
    components = Components(Graph(remaining_edges.union(added)))
    endpoint_labels = components.labels.join(
        changed.selectExpr("explode(array(a, b)) AS id"), "id", "left_semi"
    )
    affected_subgraph = Graph(
        components.edges_of(endpoint_labels.select("component").distinct())
    )
    score_table.merge(edge_betweenness(Components(affected_subgraph)), deletes=removed)
