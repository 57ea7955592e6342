"""Influence scores for a directed follower graph, using PageRank (Brin and Page, 1998) with an error bound.

Redistributing the rank of dangling vertices uniformly only rescales the solution. Each vertex therefore
starts with rank 1 and pushes a ``DAMPING`` fraction of all its rank to the vertices it follows, and the
totals are normalised to sum to 1 at the end. No rank flows between components. A vertex pushes its residual
only once it exceeds ``error``. Since every vertex starts with 1, ``error`` bounds each total's relative error.

After the first iteration, only *relays* (vertices with both incoming and outgoing edges) have rank to push.
Later iterations run on the relay subgraph, and one final step sends their accumulated rank to the other vertices.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from coterie.functions.ids import canonical_edge_columns
from coterie.kernels.blocks import Block
from coterie.operators.components import Columns, Components
from coterie.operators.graph import Graph, filter_valid_links
from coterie.operators.ordering import with_row_number
from coterie.operators.tallies import sum_by_key
from coterie.scratch import IterationScratch, materialize, materialize_with_stats

DAMPING = 0.85


def compute_influence(follows: DataFrame, error: float = 2e-4) -> DataFrame:
    """Compute ``(id, followers, influence)`` from ``(src, dst)`` rows, each score within a relative ``error``."""
    if not 0 < error < 1:
        raise ValueError(f"the error must lie between 0 and 1, not {error}")

    by_edge = filter_valid_links(follows).groupBy(*canonical_edge_columns("src", "dst"))
    follow_graph = Graph(
        by_edge.agg(expr("any(src < dst) AS up"), expr("any(src > dst) AS down"))
    )
    vertices = follow_graph.arcs.groupBy("id").agg(
        expr("count_if(IF(id < neighbour, up, down)) AS follows"),
        expr("count_if(IF(id < neighbour, down, up)) AS followers"),
    )
    vertices = with_row_number(vertices, ["id"], "number")
    edges = follow_graph.with_ends(
        vertices.selectExpr("id", "number", "follows", "follows * followers > 0 relays")
    )
    edge_columns = ["up", "down", "follows_a", "follows_b"]
    graph = Graph(
        edges.selectExpr(
            "number_a a", "number_b b", *edge_columns, "relays_a AND relays_b AS relays"
        )
    )

    initial_residuals = materialize(
        _sum_incoming_rank(_get_follow_arcs(graph).withColumn("passed", lit(1.0)))
    )
    relay_graph = Graph(
        graph.with_ends(initial_residuals, graph.edges.filter("relays").drop("relays"))
    )
    pushed_rank = initial_residuals.join(
        _propagate_rank(relay_graph, error), "id", "left"
    )
    pushed_rank = pushed_rank.selectExpr(
        "id", f"1 + coalesce(passed, IF(held > {error}D, held, 0)) AS passed"
    )
    messages = graph.join_vertices(
        _get_follow_arcs(graph), pushed_rank, "id", "left"
    ).fillna(1.0, "passed")
    ranks = vertices.join(
        _sum_incoming_rank(messages).toDF("number", "received"), "number", "left"
    )
    ranks = ranks.selectExpr("id", "followers", "1 + coalesce(received, 0) AS total")
    ranks, stats = materialize_with_stats(ranks, whole="sum(total)")
    return ranks.select(
        "id", "followers", (col("total") / (stats["whole"] or 1)).alias("influence")
    )


def _get_follow_arcs(graph: Graph) -> DataFrame:
    """Return ``(id, neighbour, follows)`` rows: the follower, the followed vertex and the follower's out-degree."""
    arcs_sql = "stack(2, a, b, follows_a, up, b, a, follows_b, down) AS (id, neighbour, follows, holds)"
    return graph.edges.selectExpr(arcs_sql).filter("holds").drop("holds")


def _sum_incoming_rank(arcs: DataFrame, *previous_states: DataFrame) -> DataFrame:
    """Sum each vertex's incoming rank contributions into ``(id, held)``, adding any ``previous_states``."""
    contributions = arcs.selectExpr(
        "neighbour AS id", f"{DAMPING}D * passed / follows AS held"
    )
    return sum_by_key([contributions, *previous_states], ["id"])


def _propagate_rank(relay_graph: Graph, error: float) -> DataFrame:
    """Return ``(id, passed)``: the total rank each relay pushes, starting from its first-iteration residual ``held``."""

    def propagate_in_block(block: Block, ids: pa.Array, edges: pa.Table) -> Columns:
        a_follows_b = edges["up"].to_numpy()
        b_follows_a = edges["down"].to_numpy()
        src = np.append(block.a[a_follows_b], block.b[b_follows_a])
        dst = np.append(block.b[a_follows_b], block.a[b_follows_a])
        out_degree, residual, total_pushed = np.zeros((3, block.size))
        for endpoint, vertex in (("a", block.a), ("b", block.b)):
            out_degree[vertex] = edges[f"follows_{endpoint}"].to_numpy()
            residual[vertex] = edges[f"held_{endpoint}"].to_numpy()
        arc_weight = DAMPING / out_degree[src]
        while (pushed := np.where(residual > error, residual, 0)).any():
            received = np.bincount(dst, pushed[src] * arc_weight, block.size)
            total_pushed = total_pushed + pushed
            residual = residual - pushed + received
        return {"id": ids, "passed": total_pushed}

    components = Components(relay_graph)
    pushed_rank = components.map_bounded(propagate_in_block, "id {id}, passed double")
    if components.any_oversized:
        pushed_rank = pushed_rank.unionByName(
            _propagate_rank_by_joins(components.oversized_graph, error)
        )
    return pushed_rank


def _propagate_rank_by_joins(graph: Graph, error: float) -> DataFrame:
    """Join-based :func:`_propagate_rank` for components of any size. Only residuals above ``error`` are pushed."""
    state = graph.edges.selectExpr(
        "stack(2, a, held_a, b, held_b) AS (id, held)"
    ).distinct()
    state = materialize(state.withColumn("passed", lit(0.0)))
    iterations = IterationScratch(graph.spark)
    is_active = f"held > {error}D"
    pushed_sql = f"IF({is_active}, held, 0)"
    while True:
        with iterations.next():
            active_vertices = state.filter(is_active).selectExpr("id", "held AS passed")
            messages = graph.join_vertices(
                _get_follow_arcs(graph), active_vertices, "id"
            )
            after_push = state.selectExpr(
                "id", f"held - {pushed_sql} AS held", f"passed + {pushed_sql} AS passed"
            )
            state, stats = materialize_with_stats(
                _sum_incoming_rank(messages, after_push),
                senders=f"count_if({is_active})",
            )
        if not stats["senders"]:
            return state.select("id", "passed")
