"""Divisive search per original component, recomputing betweenness after each removal (Girvan-Newman).

Once a component splits, its subcomponents have independent scores, so their highest-scoring edges
can be removed in parallel by any task. The sequential removal order is reconstructed from score
histories, stored in the ``trail`` column. A subcomponent's history lists its negated maximum scores
so far; appending an entry first drops all smaller entries. Sorting edges by their history at removal
reproduces the sequential order exactly, and edges with equal histories are removed in the same step.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from coterie.kernels.blocks import Block
from coterie.kernels.removal import compute_removal_histories
from coterie.operators.betweenness import (
    TIE_DECIMALS,
    aggregate_edge_betweenness,
    round_score,
)
from coterie.operators.components import Columns, Components, connected_components
from coterie.operators.divisive import build_removal_schedule, compute_state_scores
from coterie.operators.graph import Graph
from coterie.operators.search import WORK_PER_SLICE, ShortestPathSearch
from coterie.operators.skew import auto_salted_join
from coterie.operators.splits import build_split_table
from coterie.scratch import IterationScratch, materialize, new_scratch_path
from coterie.settings import PIECE_WORK


def recomputed_schedule(graph: Graph) -> DataFrame:
    """Return the edge removal order within each original component as ``(a, b, step)``."""
    removed_path = new_scratch_path(graph.spark, "removed")
    scratch = IterationScratch(graph.spark)
    remaining_graph = Graph(
        graph.edges.selectExpr("a", "b", "CAST(array() AS array<double>) AS trail")
    )
    schema = remaining_graph.edges.schema
    while remaining_graph is not None:
        with scratch.next():
            remaining_graph = _remove_edges(Components(remaining_graph), removed_path)
    histories = graph.spark.read.schema(schema).parquet(removed_path)
    return build_removal_schedule(histories, col("trail"), graph.edge_count)


def _remove_edges(components: Components, removed_path: str) -> Graph | None:
    """Run one removal round and append the removed edges to ``removed_path``.

    Each cheap component is fully decomposed within one task. Expensive components are rescored with
    their roots distributed across the cluster, and only their highest-scoring edges are removed.
    Returns the remaining graph, or ``None`` if there were no expensive components.
    """

    def decompose_block(block: Block, ids: pa.Array, edges: pa.Table) -> Columns:
        histories = compute_removal_histories(
            block, edges["trail"].to_pylist(), TIE_DECIMALS
        )
        return {"a": ids.take(block.a), "b": ids.take(block.b), "trail": histories}

    is_cheap = f"({components.is_bounded} AND double(size) * edges <= {PIECE_WORK.of(components.graph.spark)})"
    work, num_expensive = components.vertices.selectExpr(
        f"sum(IF({is_cheap}, edges, 0))", f"count_if(NOT {is_cheap})"
    ).first()
    schema = "a {id}, b {id}, trail array<double>"
    num_tasks = math.ceil((work or 0) / WORK_PER_SLICE)
    components.map_bounded(
        decompose_block, schema, where=is_cheap, min_tasks=num_tasks
    ).write.mode("append").parquet(removed_path)
    if not num_expensive:
        return None
    flagged_edges = _mark_top_edges(components, f"NOT {is_cheap}")
    flagged_edges.filter("is_top").drop("is_top").write.mode("append").parquet(
        removed_path
    )
    return Graph(flagged_edges.filter("NOT is_top").drop("is_top"))


def _mark_top_edges(components: Components, predicate: str) -> DataFrame:
    """Flag the highest-betweenness edges in each component that matches ``predicate``.

    Returns ``(a, b, trail, is_top)``, with ``trail`` updated for this removal.
    """
    credits = ShortestPathSearch(
        components, components.vertices.filter(predicate).select("id")
    ).shares()
    negated_scores = aggregate_edge_betweenness(credits).select(
        "a", "b", (-round_score()).alias("mark")
    )
    edges = materialize(
        components.label_edges(where=predicate).join(negated_scores, ["a", "b"])
    )
    top_scores = edges.groupBy("component").agg(F.min("mark").alias("top"))
    return materialize(
        auto_salted_join(
            edges, top_scores, ["component"], at_most=components.graph.edge_count
        ).selectExpr(
            "a",
            "b",
            "array_append(filter(trail, earlier -> earlier >= top), top) AS trail",
            "mark = top AS is_top",
        )
    )


def find_recomputed_communities(graph: Graph) -> DataFrame:
    """Return ``(id, community)``, splitting each original component at its highest-modularity step."""
    components = Components(graph)
    schedule = recomputed_schedule(graph)
    state_scores = compute_state_scores(
        build_split_table(components, schedule), graph.edge_count, by=["component"]
    )
    best_steps = state_scores.groupBy("component").agg(
        expr("min(struct(-score, step)).step AS first_kept")
    )
    edges = auto_salted_join(
        components.label_edges(schedule),
        best_steps,
        ["component"],
        at_most=graph.edge_count,
    )
    pruned_graph = Graph(edges.filter("step >= first_kept").select("a", "b"))
    return connected_components(pruned_graph, components.labels).selectExpr(
        "id", "component AS community"
    )
