"""Compute how components split under an edge removal schedule, for all steps at once.

A *schedule* assigns each edge ``(a, b)`` the 1-based ``step`` that removes it. Its *split table*
has one row per step and piece, where a *piece* is a component that remains after the step and lost
an edge in it. The table has at most two rows per edge, regardless of the number of steps:

``component``  the original component
``parent``     smallest id of the component that contained the piece before the step
``piece``      smallest id of the piece; equal to ``parent`` if the parent did not split
``size``       number of vertices in the piece
``volume``     sum of their degrees after the step
``ends``       number of endpoints of the step's removed edges that are in the piece
``squares``    decrease in the piece's sum of squared degrees caused by the step
``cut``        original edges between different pieces of the parent, each counted at one piece
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, expr

from coterie.functions.ids import canonical_edge_columns
from coterie.kernels.blocks import Block
from coterie.kernels.halving import to_single_steps
from coterie.kernels.removal import iter_components_by_step
from coterie.operators.components import Columns, Components, connected_components
from coterie.operators.graph import Graph
from coterie.operators.numbering import encode_graph
from coterie.operators.ordering import with_running_totals
from coterie.operators.skew import hot_keys, salted_join, auto_salted_join
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import run_in_scratch_scope, materialize, materialize_with_stats
from coterie.settings import TASK_EDGES

# Each task reinserts its edges one at a time, so blocks are smaller than for the vectorised searches.
_EDGES_PER_BLOCK = 50_000

_METRIC_COLUMNS = ("size", "volume", "ends", "squares", "cut")
_SCHEMA = "component {id}, step bigint, parent {id}, piece {id}, " + ", ".join(
    f"{name} bigint" for name in _METRIC_COLUMNS
)


def compute_remaining_degrees(schedule: DataFrame) -> DataFrame:
    """Return ``(id, step, ends, degree)``: each vertex's removed edge count and remaining degree per step."""
    endpoints = schedule.selectExpr("explode(array(a, b)) AS id", "step")
    removal_counts = endpoints.groupBy("id", "step").agg(count("*").alias("ends"))
    running_totals = with_running_totals(
        removal_counts, [desc("step")], {"before": "ends"}, by=["id"]
    )
    return running_totals.selectExpr("id", "step", "ends", "before - ends AS degree")


def build_split_table(components: Components, schedule: DataFrame) -> DataFrame:
    """Build the split table for ``schedule``, which must cover every edge of the graph."""

    def compute_block_splits(block: Block, ids: pa.Array, edges: pa.Table) -> Columns:
        rows = np.array(
            list(iter_components_by_step(block, edges["step"].to_numpy())), np.int64
        )
        step, parent, piece, *metrics = rows.T.copy()
        return {
            "component": ids.take(block.component[piece]),
            "step": step,
            "parent": ids.take(parent),
            "piece": ids.take(piece),
            **dict(zip(_METRIC_COLUMNS, metrics)),
        }

    schedule = schedule.select("a", "b", "step")
    task_count = components.graph.edge_count // _EDGES_PER_BLOCK
    split_table = components.map_bounded(
        compute_block_splits, _SCHEMA, schedule, min_tasks=task_count
    )
    if components.any_oversized:
        oversized_edges = components.oversized_edges(schedule)
        split_table = split_table.unionByName(
            run_in_scratch_scope(
                schedule.sparkSession,
                partial(_build_split_table_by_halving, oversized_edges),
            )
        )
    return split_table


def _build_split_table_by_halving(schedule: DataFrame) -> DataFrame:
    """Build the split table for components of any size, by divide and conquer over step ranges.

    Each row belongs to a step range from ``low`` to ``high``. Its endpoints ``u`` and ``v`` are the pieces
    formed by all edges removed after that range. Each pass splits a range at the step of its median edge:
    the later half's edges merge pieces, and the earlier half's rows are remapped to the merged pieces.

    * An *edge* row ends up at its own ``step``, between the pieces left by its removal. It carries its share
      of that step's decrease in the squared degrees of its endpoints.
    * An edge counts towards ``cut`` in the step that disconnects its endpoints. If that is a later step, the
      count moves to a *probe* row (step 0), which continues the search for that step.

    Only ranges that span several steps and do not fit in one task are halved with joins. The number of passes
    therefore depends on the edge count relative to task capacity, not on the number of steps.
    """
    spark = schedule.sparkSession
    graph, id_mapping = encode_graph(Graph(schedule))
    rows = materialize(
        _init_step_range(graph, id_mapping.numbered(graph.edges, "component"))
    )
    resolved_dfs = []
    while True:
        resolved_dfs.append(rows.filter("low = high"))
        rows = rows.filter("low < high")
        split_step = expr(
            "greatest(approx_percentile(nullif(step, 0), 0.5, 100), low + 1) AS middle"
        )
        ranges = rows.groupBy("low").agg(count("*").alias("count"), split_step)
        large_ranges, stats = materialize_with_stats(
            ranges.filter(f"count > {TASK_EDGES.of(spark)}").drop("count")
        )
        small_range_rows = rows.join(broadcast(large_ranges), "low", "left_anti")
        resolved_dfs.append(
            materialize(
                small_range_rows.groupBy("low").applyInArrow(
                    to_single_steps, small_range_rows.schema
                )
            )
        )
        if not stats["count"]:
            break
        rows = run_in_scratch_scope(
            spark,
            partial(
                _halve_step_ranges,
                rows.join(broadcast(large_ranges), "low"),
                id_mapping.count,
            ),
        )

    rows = union_all(resolved_dfs)
    endpoints = rows.selectExpr(
        "component",
        "low",
        "step > 0 AS is_edge",
        """stack(2, u, u_size, u_volume, u_squares, cut, v, v_size, v_volume, v_squares, 0L)
           AS (piece, size, volume, squares, cut)""",
    )
    pieces = endpoints.groupBy("low", "piece").agg(
        *[F.min(name).alias(name) for name in ("component", "size", "volume")],
        expr("count_if(is_edge) AS ends"),
        expr("sum(IF(is_edge, squares, 0)) AS squares"),
        F.sum("cut").alias("cut"),
    )
    split_table = pieces.join(
        _merge_pieces(rows.filter("step > 0"), id_mapping.count),
        ["low", "piece"],
        "left",
    )
    split_table = split_table.selectExpr(
        "component",
        "low AS step",
        "nvl(merged, piece) AS parent",
        "piece",
        *_METRIC_COLUMNS,
    )
    return id_mapping.named(
        materialize(split_table),
        "component",
        "parent",
        "piece",
        at_most=2 * graph.edge_count,
    )


def _init_step_range(graph: Graph, edges: DataFrame) -> DataFrame:
    """Assign ``edges`` to one range covering all steps, after which every vertex is a singleton piece."""
    squared_degree_deltas = materialize(
        compute_remaining_degrees(graph.edges).selectExpr(
            "id", "step", "2 * degree + ends part"
        )
    )
    max_step = graph.edges.selectExpr("max(step)").first()[0]
    select_exprs = [
        "1L AS low",
        f"{max_step}L AS high",
        "bigint(step) AS step",
        "1L AS cut",
        "component",
    ]
    for vertex_column, endpoint in zip("ab", "uv"):
        endpoint_deltas = squared_degree_deltas.toDF(
            vertex_column, "step", f"{endpoint}_squares"
        )
        edges = graph.join_vertices(
            edges, endpoint_deltas, vertex_column, also_on=["step"]
        )
        select_exprs += [
            f"{vertex_column} AS {endpoint}",
            f"1L AS {endpoint}_size",
            f"0L AS {endpoint}_volume",
            f"{endpoint}_squares",
        ]
    return edges.selectExpr(*select_exprs)


def _merge_pieces(edges: DataFrame, vertices: int) -> DataFrame:
    """Return ``(low, piece, merged)``, mapping pieces to the components formed by each range's ``edges``.

    Pieces that do not merge with another piece are omitted.
    """
    stride = f"{vertices + 1}L"
    pairs = edges.filter("u <> v").selectExpr(
        f"low * {stride} + u AS u", f"low * {stride} + v AS v"
    )
    return connected_components(
        Graph(pairs.select(*canonical_edge_columns("u", "v")).distinct())
    ).selectExpr(
        f"id div {stride} AS low",
        f"id % {stride} AS piece",
        f"component % {stride} AS merged",
    )


def _halve_step_ranges(rows: DataFrame, vertices: int) -> DataFrame:
    """Split each range's ``rows`` into the steps before ``middle`` and the steps from ``middle`` onwards."""
    later_half = rows.filter("step >= middle")
    earlier_half = rows.filter("step < middle")
    unpivot_expr = (
        "stack(2, u, u_size, u_volume, v, v_size, v_volume) AS (piece, size, volume)"
    )
    pieces = later_half.selectExpr("low", unpivot_expr).groupBy("low", "piece")
    pieces = pieces.agg(
        F.min("size").alias("size"), expr("min(volume) + count(*) AS volume")
    )
    pieces = pieces.join(_merge_pieces(later_half, vertices), ["low", "piece"], "left")
    pieces, stats = materialize_with_stats(
        pieces.withColumn("merged", coalesce("merged", "piece"))
    )
    merged_totals = sum_by_key([pieces.drop("piece")], ["low", "merged"])
    piece_mapping = auto_salted_join(
        pieces.drop("size", "volume"),
        merged_totals,
        ["low", "merged"],
        at_most=stats["count"],
    )
    piece_mapping = materialize(
        piece_mapping.select("low", "piece", "merged", "size", "volume")
    )

    joined_rows, remap_exprs = earlier_half, {}
    for endpoint in ("u", "v"):
        endpoint_columns = [endpoint, f"{endpoint}_size", f"{endpoint}_volume"]
        lookup = piece_mapping.toDF(
            "low", endpoint, *[f"new_{name}" for name in endpoint_columns]
        )
        joined_rows = salted_join(
            joined_rows,
            lookup,
            ["low", endpoint],
            hot_keys(earlier_half, ["low", endpoint]),
            "left",
        )
        remap_exprs |= {
            name: f"coalesce(new_{name}, {name})" for name in endpoint_columns
        }

    columns = [name for name in rows.columns if name != "middle"]

    def build_row_expr(condition: str, **overrides: str) -> str:
        return f"IF({condition}, struct({', '.join(f'{overrides.get(n, n)} AS {n}' for n in columns)}), NULL)"

    is_same_piece = "coalesce(new_u = new_v, false)"
    earlier_row_expr = build_row_expr(
        f"step > 0 OR NOT {is_same_piece}",
        high="middle - 1",
        cut=f"IF({is_same_piece}, 0L, cut)",
        **remap_exprs,
    )
    probe_row_expr = build_row_expr(
        f"cut > 0 AND {is_same_piece}", low="middle", step="0L"
    )
    split_rows = joined_rows.selectExpr(
        f"inline(array({earlier_row_expr}, {probe_row_expr}))"
    ).filter("low IS NOT NULL")
    return split_rows.unionByName(
        later_half.withColumn("low", col("middle")).select(columns)
    )
