"""Spanning forests and subtree aggregates, computed without a separate pass per tree level."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from coterie.functions.ids import canonical_edge_columns
from coterie.kernels.blocks import find_spanning_forest, encode_ids
from coterie.operators.components import (
    Columns,
    connected_components,
    is_small_graph,
    map_partitions,
)
from coterie.operators.graph import Graph
from coterie.operators.skew import auto_salted_join
from coterie.operators.tallies import union_all
from coterie.operators.walks import compute_arc_successors, find_walk_ends
from coterie.scratch import run_in_scratch_scope, materialize, materialize_with_stats


def build_spanning_forest(graph: Graph) -> DataFrame:
    """Return the edges of a spanning forest, preserving any extra edge columns.

    Each iteration selects every vertex's lowest-hash edge and contracts the selected edges, which at least
    halves the vertex count (Borůvka, 1926). The result is deterministic for a given graph.
    """

    def build_local_forest(edges: pa.Table) -> Iterator[Columns]:
        ids, (a, b) = encode_ids(edges["a"], edges["b"])
        yield {
            "edge": edges["edge"]
            .take(find_spanning_forest(len(ids), a, b))
            .combine_chunks()
        }

    def build_forest() -> DataFrame:
        hashed_edges = graph.edges.selectExpr(
            "a", "b", "struct(xxhash64(a, b) AS hash, struct(*) AS row) AS edge"
        )
        remaining, forest_edges = Graph(hashed_edges), []
        while not is_small_graph(remaining):
            min_edges = remaining.arcs.groupBy("id").agg(
                F.min(struct("edge", "neighbour")).alias("pick")
            )
            trees = Graph(
                min_edges.select(
                    *canonical_edge_columns("id", "pick.neighbour"), "pick.edge"
                ).distinct()
            )
            forest_edges.append(trees.edges.select("edge"))
            remaining = contract_graph(
                remaining, materialize(connected_components(trees).drop("size"))
            )
        sorted_edges = remaining.edges.coalesce(1).sortWithinPartitions("edge")
        forest_edges.append(
            map_partitions(
                sorted_edges, build_local_forest, "edge {id}", id_column="edge"
            )
        )
        return union_all(forest_edges).select("edge.row.*")

    return run_in_scratch_scope(graph.spark, build_forest)


def contract_graph(graph: Graph, groups: DataFrame) -> Graph:
    """Contract each group of ``(id, <group>)`` rows to one vertex, keeping the minimum ``edge`` per group pair."""
    cross_edges = graph.with_ends(groups.toDF("id", "group")).filter(
        "group_a <> group_b"
    )
    return Graph(
        cross_edges.groupBy(*canonical_edge_columns("group_a", "group_b")).agg(
            F.min("edge").alias("edge")
        )
    )


def build_rooted_forest(graph: Graph) -> DataFrame:
    """Return a spanning forest as ``(id, component, size, parent, enter, leave)`` rows.

    Each tree is rooted at its smallest id, and a root's parent is null. ``enter`` and ``leave`` are the steps
    at which the tree's Euler tour (Tarjan and Vishkin, 1985) enters and leaves the vertex's subtree. That
    subtree has ``(leave - enter + 1) / 2`` vertices.
    """

    def build_forest() -> DataFrame:
        forest = Graph(build_spanning_forest(graph).select("a", "b"))
        vertices = materialize(connected_components(forest))
        arcs = compute_arc_successors(forest)
        roots = vertices.filter("id = component").selectExpr(
            "id AS neighbour", "true AS is_root"
        )
        tours = forest.join_vertices(arcs, roots, "neighbour", "left")
        ranked_arcs = find_walk_ends(
            tours.selectExpr("arc", "IF(wraps AND is_root, NULL, next) AS next")
        )
        # Of an edge's two arcs, the one further from the end of the tour points from parent to child.
        down_arc = F.max(struct("steps", "id", "neighbour")).alias("down")
        edges = ranked_arcs.join(arcs, "arc").groupBy(
            *canonical_edge_columns("id", "neighbour")
        )
        edges = edges.agg(down_arc, F.min("steps").alias("up")).withColumn(
            "id", col("down.neighbour")
        )
        return vertices.join(edges, "id", "left").selectExpr(
            *vertices.columns,
            "down.id AS parent",
            "coalesce(2 * size - 2 - down.steps, 0) AS enter",
            "2 * size - 2 - coalesce(up, -1) AS leave",
        )

    return run_in_scratch_scope(graph.spark, build_forest)


def compute_subtree_min_max(vertices: DataFrame) -> DataFrame:
    """Return ``(id, low, high)`` with the minimum ``low`` and maximum ``high`` in each vertex's subtree.

    ``vertices`` holds the rows of :func:`build_rooted_forest` with added ``low`` and ``high`` columns. A subtree
    is a contiguous range of the Euler tour, so this is a segment tree query: aligned segments of 1, 2, 4, ...
    steps are aggregated once, and each range combines at most two segments of each length.
    """
    vertices, stats = materialize_with_stats(vertices)
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    levels_sql = "explode(sequence(0, int(ceil(log2({}))))) AS level".format
    segments = vertices.selectExpr("*", levels_sql("2 * size")).withColumn(
        "span", expr("enter >> level")
    )
    segments = segments.groupBy("component", "level", "span").agg(*min_max_aggs)
    start = "(shiftright(enter - 1, level) + 1)"
    stop = "shiftright(leave, level)"
    boundary_segments = f"array(IF({start} % 2 = 1, {start}, NULL), IF({stop} % 2 = 1, {stop} - 1, NULL))"
    ranges = vertices.selectExpr("*", levels_sql("leave - enter")).filter(
        f"{start} < {stop}"
    )
    ranges = ranges.selectExpr(
        "id", "component", "level", f"explode({boundary_segments}) AS span"
    ).dropna()
    range_segments = auto_salted_join(
        ranges, segments, ["component", "level", "span"], at_most=stats["count"]
    )
    return range_segments.groupBy("id").agg(*min_max_aggs)
