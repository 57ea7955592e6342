"""Cohesive subgraphs: triangles, overlapping triangle communities and k-cores."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, least

from coterie.kernels.blocks import Block
from coterie.kernels.removal import compute_core_numbers
from coterie.operators.components import Columns, Components, connected_components
from coterie.operators.graph import Graph
from coterie.operators.tallies import sum_by_key
from coterie.scratch import discard, materialize, materialize_with_stats


def find_triangles(graph: Graph) -> DataFrame:
    """Return ``(corners)``: one row per triangle, as a sorted array of three ids.

    Each edge is oriented towards its higher-degree endpoint, which bounds the out-degree by sqrt(2m)
    (Suri and Vassilvitskii, 2011) and avoids enumerating a hub's neighbour pairs.
    """
    oriented_edges = graph.with_ends(graph.degrees).selectExpr(
        "IF(degree_a <= degree_b, a, b) AS id",
        "IF(degree_a <= degree_b, b, a) AS higher",
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("id").agg(collect_list("higher").alias("higher"))
    )
    triangles = graph.with_ends(adjacency_lists).selectExpr(
        "a", "b", "explode(array_intersect(higher_a, higher_b)) AS c"
    )
    return triangles.selectExpr("sort_array(array(a, b, c)) AS corners")


def compute_clustering_coefficients(graph: Graph) -> DataFrame:
    """Return ``(id, degree, triangles, clustering)``: the fraction of neighbour pairs that are adjacent."""
    triangle_vertices = find_triangles(graph).selectExpr(
        "explode(corners) AS id", "1L AS triangles"
    )
    counts = sum_by_key(
        [graph.arcs.selectExpr("id", "1L AS degree"), triangle_vertices], ["id"]
    )
    coefficient_expr = (
        "coalesce(try_divide(2 * triangles, double(degree) * (degree - 1)), 0)"
    )
    return counts.withColumn("clustering", expr(coefficient_expr))


def compute_tie_weakness(graph: Graph) -> DataFrame:
    """Return ``(a, b, triangles, weakness)``, where ``weakness`` is possible triangles / (``triangles`` + 1).

    Edges between communities belong to few triangles, so this is a proxy for betweenness whose cost
    does not grow with the size of the component (Radicchi et al., 2004).
    """
    triangle_edges = find_triangles(graph).selectExpr(
        "stack(3, corners[0], corners[1], corners[0], corners[2], corners[1], corners[2]) AS (a, b)",
        "1L AS triangles",
    )
    max_triangles = graph.with_ends(graph.degrees).selectExpr(
        "a", "b", "least(degree_a, degree_b) - 1 AS room"
    )
    edges = sum_by_key([triangle_edges, max_triangles], ["a", "b"])
    return edges.selectExpr("a", "b", "triangles", "room / (triangles + 1) AS weakness")


def find_triangle_communities(graph: Graph) -> DataFrame:
    """Return ``(community_a, community_b, id)``: groups of triangles connected by shared edges.

    This is clique percolation (Palla et al., 2005) with k = 3. A community is identified by its
    smallest edge, and a vertex may belong to any number of communities, including none.
    """
    edge_expr = "named_struct('low', corners[{}], 'high', corners[{}])".format
    edge_pairs = find_triangles(graph).selectExpr(
        f"{edge_expr(0, 1)} AS a",
        f"explode(array({edge_expr(0, 2)}, {edge_expr(1, 2)})) AS b",
    )
    members = connected_components(Graph(edge_pairs)).selectExpr(
        "component.low AS community_a",
        "component.high AS community_b",
        "explode(array(id.low, id.high)) AS id",
    )
    return members.distinct()


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, core)``: the largest k for which a vertex is in a subgraph of minimum degree k."""

    def compute_block_cores(block: Block, ids: pa.Array, _: pa.Table) -> Columns:
        return {"id": ids, "core": compute_core_numbers(block)}

    components = Components(graph)
    cores = components.map_bounded(compute_block_cores, "id {id}, core int")
    if components.any_oversized:
        cores = cores.unionByName(_compute_cores_by_h_index(components.oversized_graph))
    return cores


def _compute_cores_by_h_index(graph: Graph) -> DataFrame:
    """Lower each core estimate to the h-index of its neighbours' estimates until convergence (Lu et al., 2016)."""
    # Core numbers never exceed sqrt(2m). The cap bounds the distinct neighbour estimates, even for hubs.
    initial_core_expr = f"int(least(degree, sqrt({2 * graph.edge_count}))) AS core"
    cores, stats = materialize_with_stats(
        graph.degrees.selectExpr("id", initial_core_expr), total="sum(core)"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("core"))
    )
    while True:
        previous_cores = cores
        previous_total = stats["total"]
        neighbour_counts = graph.inbox(cores).groupBy("id", "core").count()
        bounds = neighbour_counts.select(
            "id", least("core", cumulative_count).cast("int").alias("core")
        )
        cores, stats = materialize_with_stats(
            bounds.groupBy("id").agg(F.max("core").alias("core")), total="sum(core)"
        )
        discard(previous_cores)
        if stats["total"] == previous_total:
            return cores
