"""Partition a graph into balanced shards with a small edge cut.

Vertices are sorted by their label propagation community and split into equal ranges. Each vertex then
moves to the shard holding most of its neighbours, provided that shard has spare capacity or other
vertices leave it (based on Ugander and Backstrom, 2013).
"""

import math
from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, struct

from coterie.operators.components import connected_components
from coterie.operators.graph import Graph, edges_to_arcs
from coterie.operators.ordering import with_running_totals, with_row_number
from coterie.operators.propagation import propagate_labels
from coterie.scratch import IterationScratch, materialize, materialize_with_stats


def assign_balanced_shards(
    graph: Graph, num_shards: int, slack: float = 0.05, tolerance: float = 0.02
) -> DataFrame:
    """Return ``(id, shard)``, with shard sizes capped at ``1 + slack`` times the mean, rounded up.

    Every round reduces the edge cut. Refinement stops when the combined gain of each vertex's best
    move is at most ``tolerance`` times the edge count. The result is deterministic.
    """
    _validate_shard_params(num_shards, slack, tolerance)
    assigned = assign_shards_by_community(graph, num_shards)
    return _refine_assignment(
        graph,
        assigned,
        num_shards,
        _compute_shard_capacity(assigned.count(), num_shards, slack),
        tolerance,
    )


def assign_shards_by_community(graph: Graph, num_shards: int) -> DataFrame:
    """Return ``(id, shard)`` by sorting vertices by label and ID and splitting them into equal ranges."""
    labels, stats = materialize_with_stats(propagate_labels(graph))
    shard_expr = (
        f"int((place - 1) * {num_shards} div {max(stats['count'], 1)}) AS shard"
    )
    return with_row_number(labels, ["label", "id"]).selectExpr("id", shard_expr)


def rebalance_shards(
    graph: Graph,
    previous: DataFrame,
    num_shards: int,
    slack: float = 0.05,
    tolerance: float = 0.002,
) -> DataFrame:
    """Rebalance the ``previous`` assignment, moving as few of its vertices as possible.

    Returns ``(id, shard)`` within the size limit of :func:`assign_balanced_shards`. Shards over capacity
    evict the vertices with the fewest neighbours in that shard, and shards numbered ``num_shards`` or
    higher evict all their vertices. Evicted and new vertices join the shard holding most of their
    neighbours while it has capacity, and the rest are assigned by their own communities. Refinement
    may then move any evicted or new vertex, but all other vertices stay fixed.
    """
    _validate_shard_params(num_shards, slack, tolerance)
    capacity = _compute_shard_capacity(graph.vertices.count(), num_shards, slack)
    internal_degrees = (
        edges_to_arcs(graph.with_ends(previous).filter("shard_a = shard_b"))
        .groupBy("id")
        .count()
    )
    candidates = materialize(
        previous.filter(f"shard < {num_shards}").join(internal_degrees, "id", "left")
    )
    ranked = with_running_totals(
        candidates, [desc("count"), "id"], {"turn": lit(1)}, by=["shard"]
    )
    retained = materialize(ranked.filter(f"turn <= {capacity}").select("id", "shard"))

    free_slots_expr = f"{_array_literal_sql(_compute_remaining_capacity(retained, num_shards, capacity))}[shard]"
    neighbour_counts = (
        graph.inbox(retained.filter(f"{free_slots_expr} > 0"))
        .groupBy("id", "shard")
        .count()
    )
    neighbour_counts = neighbour_counts.join(retained, "id", "left_anti").groupBy("id")
    best_shards = neighbour_counts.agg(
        F.max(struct("count", "shard")).alias("best")
    ).select("id", "best.*")
    ranked = with_running_totals(
        materialize(best_shards), [desc("count"), "id"], {"turn": lit(1)}, by=["shard"]
    )
    preassigned = materialize(
        retained.union(
            ranked.filter(f"turn <= {free_slots_expr}").select("id", "shard")
        )
    )
    assigned = preassigned.union(
        _assign_remaining_vertices(
            graph,
            preassigned,
            _compute_remaining_capacity(preassigned, num_shards, capacity),
        )
    )
    return _refine_assignment(
        graph, materialize(assigned), num_shards, capacity, tolerance, fixed=retained
    )


def _validate_shard_params(num_shards: int, slack: float, tolerance: float) -> None:
    if num_shards < 1 or slack < 0 or tolerance < 0:
        raise ValueError(
            "it takes at least one shard, and no negative slack or tolerance"
        )


def _compute_shard_capacity(num_vertices: int, num_shards: int, slack: float) -> int:
    return math.ceil((1 + Fraction(str(slack))) * num_vertices / num_shards)


def _compute_remaining_capacity(
    assigned: DataFrame, num_shards: int, capacity: int
) -> list[int]:
    shard_sizes = dict(assigned.groupBy("shard").count().collect())
    return [capacity - shard_sizes.get(shard, 0) for shard in range(num_shards)]


def _assign_remaining_vertices(
    graph: Graph, assigned: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Return ``(id, shard)`` for unassigned vertices, distributed in proportion to each shard's ``free_slots``."""
    unassigned, stats = materialize_with_stats(
        graph.vertices.join(assigned, "id", "left_anti")
    )
    subgraph = Graph(graph.with_ends(unassigned))
    communities = materialize(
        connected_components(subgraph, unassigned).join(
            propagate_labels(subgraph), "id", "left"
        )
    )
    upper_bounds = _array_literal_sql(
        total * stats["count"] // max(sum(free_slots), 1)
        for total in accumulate(free_slots)
    )
    ranked = with_row_number(communities, [desc("size"), "component", "label", "id"])
    return ranked.selectExpr(
        "id", f"size(filter({upper_bounds}, last -> last < place)) AS shard"
    )


def _refine_assignment(
    graph: Graph,
    assigned: DataFrame,
    num_shards: int,
    capacity: int,
    tolerance: float,
    fixed: DataFrame | None = None,
) -> DataFrame:
    """Move vertices not in ``fixed`` until the available gain is at most ``tolerance`` times the edge count."""
    scratch = IterationScratch(graph.spark)
    while True:
        free_slots = _compute_remaining_capacity(assigned, num_shards, capacity)
        moves = _find_best_moves(graph, assigned, free_slots)
        moves = moves if fixed is None else moves.join(fixed, "id", "left_anti")
        with scratch.next():
            candidates, stats = materialize_with_stats(
                moves, gain="sum(IF(has_room, gain, 0))"
            )
            if (stats["gain"] or 0) <= tolerance * graph.edge_count:
                return materialize(assigned)
            with_targets = assigned.join(
                _limit_moves_to_capacity(
                    _drop_conflicting_moves(graph, candidates), free_slots
                ),
                "id",
                "left",
            )
            assigned = materialize(
                with_targets.selectExpr("id", "coalesce(target, shard) AS shard")
            )


def _array_literal_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _find_best_moves(
    graph: Graph, assigned: DataFrame, free_slots: list[int]
) -> DataFrame:
    """Return ``(id, shard, has_room, gain, target)`` for each vertex whose move would reduce the edge cut.

    A full shard is chosen as the target only if no shard with spare capacity gives a positive gain.
    """
    neighbour_counts = (
        graph.inbox(assigned.toDF("id", "target"))
        .groupBy("id", "target")
        .count()
        .join(assigned, "id")
    )
    gain_expr = (
        "count - sum(IF(target = shard, count, 0)) OVER (PARTITION BY id) AS gain"
    )
    moves = neighbour_counts.selectExpr(
        "id",
        "shard",
        f"{_array_literal_sql(free_slots)}[target] > 0 AS has_room",
        gain_expr,
        "target",
    )
    best_move = F.max(struct("has_room", "gain", "target")).alias("best")
    return (
        moves.filter("gain > 0")
        .groupBy("id", "shard")
        .agg(best_move)
        .select("id", "shard", "best.*")
    )


def _drop_conflicting_moves(graph: Graph, moves: DataFrame) -> DataFrame:
    """Drop the lower-priority move when neighbours target different shards, so no move reduces another's gain."""
    priority_expr = "array(int(has_room_{0}), gain_{0}, xxhash64({0}))".format
    conflicts = graph.with_ends(moves).filter("target_a <> target_b")
    rejected_ids = conflicts.selectExpr(
        f"IF({priority_expr('a')} < {priority_expr('b')}, a, b) AS id"
    )
    return materialize(moves.join(rejected_ids, "id", "left_anti"))


def _limit_moves_to_capacity(moves: DataFrame, free_slots: list[int]) -> DataFrame:
    """Return ``(id, target)`` for the highest-gain ``moves`` per shard pair, keeping all shards within capacity."""
    flows = np.zeros((len(free_slots), len(free_slots)), object)
    for source, target, count in moves.groupBy("shard", "target").count().collect():
        flows[source, target] = count
    while (excess := flows.sum(axis=0) - flows.sum(axis=1) - free_slots).max() > 0:
        inflows = flows[:, excess.argmax()]
        max_inflow = inflows.sum() - excess.max()
        inflows[:] = np.diff(inflows.cumsum() * max_inflow // inflows.sum(), prepend=0)
    ranked = with_running_totals(
        moves, [desc("gain"), "id"], {"turn": lit(1)}, by=["shard", "target"]
    )
    return ranked.filter(
        f"turn <= {_array_literal_sql(flows.flat)}[shard * {len(free_slots)} + target]"
    ).select("id", "target")
