"""Bridges: edges that are not part of any cycle.

Every spanning forest contains all bridges, and a tree edge is a bridge if no other edge leaves the subtree
below it (Tarjan, 1974). The computation runs on integer-encoded ids; only the bridges are decoded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coterie.functions.ids import canonical_edge_columns
from coterie.operators.forests import build_rooted_forest, compute_subtree_min_max
from coterie.operators.graph import Graph
from coterie.operators.numbering import encode_graph
from coterie.scratch import run_in_scratch_scope


def bridges(graph: Graph) -> DataFrame:
    """Return ``(a, b, side_a, side_b)``: each bridge and the vertex count on each side once it is removed."""
    encoded, ids = encode_graph(graph)
    return ids.named(
        run_in_scratch_scope(graph.spark, lambda: _find_bridges(encoded)),
        "a",
        "b",
        at_most=graph.edge_count,
    )


def _find_bridges(graph: Graph) -> DataFrame:
    tree = build_rooted_forest(graph)
    edges = graph.with_ends(tree["id", "parent", "enter"], graph.edges["a", "b"])
    non_tree_edges = edges.filter("NOT (parent_a <=> b OR parent_b <=> a)")
    bounds = non_tree_edges.selectExpr(
        "stack(2, a, enter_b, b, enter_a) AS (id, step)"
    ).union(tree["id", "enter"])
    bounds = bounds.groupBy("id").agg(
        F.min("step").alias("low"), F.max("step").alias("high")
    )
    subtrees = tree.join(
        compute_subtree_min_max(tree.join(bounds, "id").drop("parent")), "id"
    )
    subtrees = subtrees.filter("parent IS NOT NULL AND low >= enter AND high <= leave")
    return subtrees.withColumn("below", expr("(leave - enter + 1) div 2")).select(
        *canonical_edge_columns("id", "parent"),
        expr("IF(id < parent, below, size - below) AS side_a"),
        expr("IF(id < parent, size - below, below) AS side_b"),
    )
