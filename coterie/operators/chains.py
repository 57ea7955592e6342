"""Chain contraction, so that a join-based search does not need one iteration per hop along a chain.

A *chain* is a path whose interior vertices have degree 2. All other vertices are *junctions*. The smallest id
of each component is also a junction, so a component that is a simple cycle still has one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from coterie.operators.components import connected_components
from coterie.operators.graph import Graph, edges_to_arcs
from coterie.operators.skew import auto_salted_join
from coterie.operators.walks import compute_arc_successors, find_walk_ends
from coterie.scratch import (
    run_in_scratch_scope,
    materialize,
    materialize_with_stats,
    scratch_scope,
)
from coterie.settings import CHAIN_VERTICES


def has_long_chain(graph: Graph) -> bool:
    """Return whether the graph has more than ``spark.coterie.chainVertices`` consecutive degree-2 vertices."""
    limit = CHAIN_VERTICES.of(graph.spark)
    if graph.edge_count <= limit:
        return False
    with scratch_scope(graph.spark):
        interior, stats = materialize_with_stats(
            graph.degrees.filter("degree = 2").select("id")
        )
        if stats["count"] <= limit:
            return False
        return (
            not connected_components(Graph(graph.with_ends(interior)))
            .filter(f"size > {limit}")
            .isEmpty()
        )


class ContractedChains:
    """A graph with its chains contracted. Distances between junctions are preserved.

    ``junctions`` holds ``(id)``. ``shortcuts`` is the graph of junctions, where ``length`` is the length of
    the shortest edge or chain between a pair.

    ``walks`` has one row per arc ``(id, neighbour)``, with the first ``junction`` in that direction and the
    ``length`` to it. Walks in the same direction along the same chain share a ``way`` id. ``exits`` holds the
    walks that start at interior vertices, two per vertex.
    """

    def __init__(self, graph: Graph):
        roots = connected_components(graph).filter("id = component")
        interior = materialize(
            graph.degrees.filter("degree = 2")
            .join(roots, "id", "left_anti")
            .select("id")
        )
        self.graph = graph
        self.junctions = graph.vertices.join(interior, "id", "left_anti")
        self.walks = run_in_scratch_scope(
            graph.spark, lambda: _build_chain_walks(graph, interior)
        )
        self.exits = self.walks.filter("is_inner")
        junction_pairs = self.walks.filter("NOT is_inner AND id < junction").groupBy(
            "id", "junction"
        )
        self.shortcuts = Graph(junction_pairs.min("length").toDF("a", "b", "length"))

    def filled_in(self, distances: DataFrame, source_column: str) -> DataFrame:
        """Extend junction ``distances`` to interior vertices, returning ``(<source_column>, id, hops)``."""
        junction_distances = distances.withColumnRenamed("id", "junction")
        reached = auto_salted_join(
            self.exits,
            junction_distances,
            ["junction"],
            at_most=2 * self.graph.edge_count,
        )
        candidates = distances.unionByName(
            reached.selectExpr(source_column, "id", "hops + length AS hops")
        )
        return candidates.groupBy(source_column, "id").agg(F.min("hops").alias("hops"))


def _build_chain_walks(graph: Graph, interior: DataFrame) -> DataFrame:
    edges = graph.edges.select("a", "b")
    is_chain_edge = expr("is_inner_a OR is_inner_b")
    for end in ("a", "b"):
        edges = graph.join_vertices(
            edges, interior.selectExpr(f"id {end}", f"true is_inner_{end}"), end, "left"
        )
    edges = materialize(edges.fillna(False))
    arcs = compute_arc_successors(chains := Graph(edges.filter(is_chain_edge)))
    successors = arcs.selectExpr(
        "arc", "IF(IF(id < neighbour, is_inner_b, is_inner_a), next, NULL) AS next"
    )
    targets = arcs.selectExpr("arc AS last", "neighbour AS junction")
    walks = auto_salted_join(
        find_walk_ends(successors), targets, ["last"], at_most=chains.edge_count
    ).join(arcs, "arc")
    is_inner = "IF(id < neighbour, is_inner_a, is_inner_b) AS is_inner"
    walks = walks.selectExpr(
        "id", "neighbour", is_inner, "junction", "int(steps + 1) length", "last AS way"
    )
    # An edge between two junctions gets a separate `way` id for each direction.
    direct_arcs = edges_to_arcs(edges.filter(~is_chain_edge)).withColumn(
        "way", -monotonically_increasing_id()
    )
    return walks.union(
        direct_arcs.selectExpr("id", "neighbour", "false", "neighbour", "1", "way")
    )
