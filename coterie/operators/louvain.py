"""Distributed Louvain community detection (Blondel et al., 2008), optimizing standard modularity.

Two phases alternate until the remaining gain of each is within the tolerance. In a *merge* step, each
community selects its best neighbour and the graph is contracted along those edges. In a *move* step,
individual vertices move to their best neighbouring community. Concurrent updates can conflict, so a
step that does not improve modularity is retried with a smaller fraction of the proposals.

Both phases run on integer-encoded vertices. Tie-breaking and sampling use hashes of the original ids.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64

from coterie.functions.ids import canonical_edge_columns, uniform
from coterie.operators.components import connected_components
from coterie.operators.graph import Graph
from coterie.operators.numbering import IdMapping, encode_graph
from coterie.operators.partition import Partition
from coterie.operators.propagation import propagate_labels
from coterie.operators.skew import auto_salted_join
from coterie.scratch import (
    Workspace,
    run_in_scratch_scope,
    materialize,
    materialize_with_stats,
)


@dataclass
class _PartitionState:
    """A graph partition, its modularity, and the best proposal ``(id, target, gain)`` per vertex or community."""

    labels: DataFrame
    units: Graph
    proposals: DataFrame
    count: int
    q: float
    gain: float


def louvain_communities(graph: Graph, tolerance: float = 0.02) -> DataFrame:
    """Return ``(id, community)``, where each community is connected and labelled with its smallest id.

    The best gains of all single-vertex moves sum to at most ``tolerance``, as do those of all
    merges. The modularity is never below that of label propagation.
    """
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive, not {tolerance}")
    return run_in_scratch_scope(
        graph.spark, lambda: _find_communities(graph, tolerance)
    )


def _find_communities(graph: Graph, tolerance: float) -> DataFrame:
    if not graph.edge_count:
        return graph.vertices.selectExpr("id", "id AS community")
    graph, id_mapping = encode_graph(graph)
    singleton_labels = id_mapping.table.selectExpr("number AS id", "number AS label")
    weighted_graph = Graph(graph.edges.selectExpr("a", "b", "1L AS weight"))
    best = _optimize(
        graph,
        id_mapping,
        _propose_merges(singleton_labels, weighted_graph, id_mapping, graph.edge_count),
        tolerance,
    )
    baseline = Partition(graph, propagate_labels(graph))
    if best.q < baseline.modularity().first().standard_q:
        best = _optimize(
            graph,
            id_mapping,
            _propose_connected_merges(graph, id_mapping, baseline.labels),
            tolerance,
        )
    community_ids = best.labels.groupBy("label").agg(F.min("id").alias("community"))
    community_ids = id_mapping.named(community_ids, "community", at_most=1)
    members = auto_salted_join(
        best.labels, community_ids, ["label"], at_most=best.count
    )
    return id_mapping.named(members.select("id", "community"), "id", at_most=1)


def _optimize(
    graph: Graph, id_mapping: IdMapping, state: _PartitionState, tolerance: float
) -> _PartitionState:
    def apply_merges(current: _PartitionState, merges: DataFrame) -> _PartitionState:
        merge_graph = Graph(
            merges.select(*canonical_edge_columns("id", "target")).distinct()
        )
        components = materialize(
            connected_components(merge_graph, current.proposals)
            .drop("size")
            .toDF("id", "label")
        )
        label_mapping = components.toDF("label", "merged")
        labels = auto_salted_join(
            current.labels, label_mapping, ["label"], at_most=graph.edge_count + 1
        )
        labels = materialize(labels.selectExpr("id", "merged AS label"))
        return _propose_merges(
            labels,
            _contract_communities(current.units, components, "weight"),
            id_mapping,
            graph.edge_count,
        )

    def apply_moves(current: _PartitionState, moves: DataFrame) -> _PartitionState:
        joined = current.labels.join(moves.select("id", "target"), "id", "left")
        return _propose_moves(
            graph,
            id_mapping,
            joined.selectExpr("id", "coalesce(target, label) AS label"),
        )

    while True:
        merged = _propose_moves(
            graph,
            id_mapping,
            _hill_climb(state, id_mapping, apply_merges, 1.0, tolerance).labels,
        )
        moved = _hill_climb(merged, id_mapping, apply_moves, 0.7, tolerance)
        if moved is merged:
            return merged
        # Moving a vertex may have disconnected its previous community.
        state = _propose_connected_merges(graph, id_mapping, moved.labels)


def _hill_climb(
    state: _PartitionState,
    id_mapping: IdMapping,
    step_fn: Callable[[_PartitionState, DataFrame], _PartitionState],
    fraction: float,
    tolerance: float,
) -> _PartitionState:
    """Repeatedly apply a ``fraction`` of the proposals until the gain is within ``tolerance`` or progress stalls."""
    spark = state.units.spark
    workspace = Workspace(spark)
    for attempt in count():
        if state.gain <= tolerance:
            break
        proposals = state.proposals.filter("gain > 0")
        best_only = fraction * state.count < 1
        if best_only:
            selected = proposals.orderBy(desc("gain"), "id").limit(1)
        elif fraction < 1:
            sampled_ids = id_mapping.table.filter(
                uniform("id", attempt) < fraction
            ).selectExpr("number AS id")
            selected = proposals.join(sampled_ids, "id", "left_semi")
        else:
            selected = proposals
        with Workspace(spark) as trial_workspace:
            trial_state = step_fn(state, selected)
        if trial_state.q > state.q:
            workspace.clear()
            state, workspace = trial_state, trial_workspace
            continue
        trial_workspace.clear()
        if best_only:
            break
        fraction /= 2
    return state


def _contract_communities(graph: Graph, labels: DataFrame, weight_expr: str) -> Graph:
    """Contract each community into one vertex. Intra-community edges become a self-loop."""
    grouped_edges = graph.with_ends(labels).groupBy(
        *canonical_edge_columns("label_a", "label_b")
    )
    return Graph(grouped_edges.agg(expr(f"sum({weight_expr}) AS weight")))


def _propose_connected_merges(
    graph: Graph, id_mapping: IdMapping, labels: DataFrame
) -> _PartitionState:
    components = materialize(Partition(graph, labels).pieces().toDF("id", "label"))
    return _propose_merges(
        components,
        _contract_communities(graph, components, "1"),
        id_mapping,
        graph.edge_count,
    )


def _lots(id_mapping: IdMapping, key_col: str) -> DataFrame:
    """Return ``(<key_col>, lot)``: each encoded id and the hash used to break ties between targets."""
    return id_mapping.table.select(
        col("number").alias(key_col), xxhash64("id").alias("lot")
    )


def _propose_merges(
    labels: DataFrame, communities: Graph, id_mapping: IdMapping, m: int
) -> _PartitionState:
    volumes = communities.arcs.groupBy("id").agg(
        expr(f"sum(weight) / {2 * m} AS volume")
    )
    candidates = communities.with_ends(
        materialize(volumes.join(_lots(id_mapping, "id"), "id"))
    ).selectExpr(
        "stack(2, a, b, lot_b, volume_a, b, a, lot_a, volume_b) AS (id, target, lot, volume)",
        f"IF(a = b, weight / {2 * m}, 0) AS inside",
        f"IF(a = b, 0, weight / {m} - 2 * volume_a * volume_b) AS gain",
    )
    best = candidates.groupBy("id").agg(
        expr("max(struct(gain, lot, target)) AS best"),
        expr("sum(inside) - pow(max(volume), 2) AS q"),
    )
    return _build_partition_state(
        labels, communities, best.select("id", "best.target", "best.gain", "q")
    )


def _propose_moves(
    graph: Graph, id_mapping: IdMapping, labels: DataFrame
) -> _PartitionState:
    m = graph.edge_count
    members = materialize(
        labels.join(graph.degrees.selectExpr("id", "double(degree) degree"), "id")
    )
    volumes = (
        members.groupBy("label")
        .agg(F.sum("degree").alias("volume"))
        .join(_lots(id_mapping, "label"), "label")
    )
    members = materialize(auto_salted_join(members, volumes, ["label"], at_most=m + 1))
    arcs = graph.with_ends(members).selectExpr(
        """stack(2, a, degree_a, label_a, volume_a, label_b, volume_b, lot_b,
                    b, degree_b, label_b, volume_b, label_a, volume_a, lot_a)
           AS (id, degree, label, volume, target, target_volume, lot)"""
    )
    score_expr = (
        f"count - degree * (target_volume - IF(target = label, degree, 0)) / {2 * m}"
    )
    best = (
        arcs.groupBy(*arcs.columns)
        .count()
        .groupBy("id", "degree", "volume")
        .agg(
            expr(f"max(struct({score_expr} AS pull, lot, target)) AS best"),
            expr("sum(IF(target = label, count, 0)) AS inside"),
        )
    )
    proposals = best.selectExpr(
        "id",
        "best.target",
        f"(best.pull - (inside - degree * (volume - degree) / {2 * m})) / {m} AS gain",
        f"(inside - degree * volume / {2 * m}) / {2 * m} AS q",
    )
    return _build_partition_state(members.select("id", "label"), graph, proposals)


def _build_partition_state(
    labels: DataFrame, units: Graph, proposals: DataFrame
) -> _PartitionState:
    proposals, stats = materialize_with_stats(
        proposals, q="sum(q)", gain="sum(greatest(gain, 0))"
    )
    return _PartitionState(labels, units, proposals, **stats)
