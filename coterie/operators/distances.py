"""Hop distances and the vertex and component metrics derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from coterie.operators.components import Components, is_small_graph
from coterie.operators.graph import Graph
from coterie.operators.join_search import search_by_joins
from coterie.operators.search import ShortestPathSearch
from coterie.scratch import materialize


def _compute_distance_sums(components: Components) -> DataFrame:
    return (
        ShortestPathSearch(components)
        .level_sizes()
        .groupBy(col("root").alias("id"))
        .agg(
            F.sum("nodes").alias("reach"),
            expr("sum(double(nodes) * level) AS distance"),
            expr("sum(nodes / level) AS harmonic"),
            F.max("level").alias("eccentricity"),
        )
    )


def compute_closeness(components: Components) -> DataFrame:
    """Return ``(id, reach, closeness, harmonic, eccentricity)``, computed over the other reachable vertices."""
    return _compute_distance_sums(components).selectExpr(
        "id", "reach", "reach / distance AS closeness", "harmonic", "eccentricity"
    )


def compute_component_stats(components: Components) -> DataFrame:
    """Return ``(component, vertices, edges, diameter, radius, mean_distance)`` for each component."""
    vertices = _compute_distance_sums(components).join(components.vertices, "id")
    return vertices.groupBy("component").agg(
        count("*").alias("vertices"),
        F.max("edges").alias("edges"),
        F.max("eccentricity").alias("diameter"),
        F.min("eccentricity").alias("radius"),
        expr("sum(distance) / sum(double(reach)) AS mean_distance"),
    )


def compute_landmark_distances(graph: Graph, landmarks: int) -> DataFrame:
    """Return ``(landmark, id, hops)`` from the highest-degree vertices, breaking ties by smallest id."""
    roots = graph.degrees.orderBy(desc("degree"), "id").limit(landmarks)
    # With so few roots, a join-based search is cheaper than splitting a large graph into components.
    search = (
        ShortestPathSearch(Components(graph), roots)
        if is_small_graph(graph)
        else search_by_joins(graph)(roots)
    )
    return search.levels().toDF("landmark", "id", "hops")


def compute_modularity_matrix(components: Components) -> DataFrame:
    """Return ``(a, b, adjacency, expected)``: the modularity matrix for pairs ``a <= b`` in the same component.

    The output is quadratic in the component sizes. The modularity operators use closed-form
    expressions and do not need it.
    """
    graph = components.graph
    reachable_pairs = (
        ShortestPathSearch(components)
        .levels()
        .filter("root <= node")
        .toDF("a", "b", "level")
    )
    return graph.with_ends(materialize(graph.degrees), reachable_pairs).selectExpr(
        "a",
        "b",
        "IF(level = 1, 1D, 0D) AS adjacency",
        f"double(degree_a) * degree_b / {2 * graph.edge_count} AS expected",
    )
