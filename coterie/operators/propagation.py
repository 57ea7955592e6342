"""Synchronous label propagation (Raghavan, Albert and Kumara, 2007).

In each round, all vertices simultaneously adopt the most frequent label among their neighbours. Ties
are broken by the smallest label, so results do not depend on partitioning or row order. Convergence
is not guaranteed (the endpoints of an isolated edge swap labels indefinitely), so the algorithm
always runs for a fixed number of rounds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from coterie.kernels.votes import (
    hash_to_block,
    select_majority_labels,
    told,
    build_voter_state,
)
from coterie.operators.blockwise import Blocks
from coterie.operators.components import is_small_graph
from coterie.operators.graph import Graph
from coterie.operators.tallies import union_all
from coterie.scratch import materialize

DEFAULT_ROUNDS = 5

# Checkpoint interval in rounds. Limits query plan size and recomputation after an executor is lost.
_ROUNDS_PER_PLAN = 5


def validate_rounds(rounds: int) -> int:
    """Return ``rounds``, raising ``ValueError`` if it is less than 1."""
    if rounds < 1:
        raise ValueError(f"label propagation takes at least one round, not {rounds}")
    return rounds


def select_most_frequent_labels(
    votes: DataFrame, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(id, *by, label)`` with the highest-voted label for each vertex and ``by`` group."""
    vote_totals = votes.groupBy("id", *by, "label").agg(
        expr(f"sum({weight or 1}) AS votes")
    )
    return vote_totals.groupBy("id", *by).agg(
        expr("min(struct(-votes, label)).label AS label")
    )


def compute_first_round_labels(graph: Graph, weight: str | None = None) -> DataFrame:
    """Return ``(id, label)`` after round 1. Initial labels are unique, so no vote counting is needed."""
    label_expr = (
        "min(neighbour)"
        if weight is None
        else f"min(struct(-{weight}, neighbour)).neighbour"
    )
    return graph.arcs.groupBy("id").agg(expr(label_expr).alias("label"))


def compute_next_round_labels(
    graph: Graph, labels: DataFrame, weight: str | None = None
) -> DataFrame:
    """Propagate ``labels`` for one round and return ``(id, label)`` for vertices with a labelled neighbour."""
    return select_most_frequent_labels(graph.inbox(labels), weight)


def propagate_labels(
    graph: Graph, rounds: int = DEFAULT_ROUNDS, weight: str | None = None
) -> DataFrame:
    """Run label propagation with vertex IDs as the initial labels and return ``(id, label)``.

    ``weight`` is the name of an optional edge weight column.
    """
    validate_rounds(rounds)
    supports_blocks = weight is None and dict(graph.edges.dtypes)["a"] == "bigint"
    if supports_blocks and not is_small_graph(graph) and not graph.has_hubs:
        return _propagate_in_blocks(graph, rounds)
    labels = compute_first_round_labels(graph, weight)
    for completed_rounds in range(1, rounds):
        if completed_rounds % _ROUNDS_PER_PLAN == 0:
            labels = materialize(labels)
        labels = compute_next_round_labels(graph, labels, weight)
    return labels


def _propagate_in_blocks(graph: Graph, rounds: int) -> DataFrame:
    """Run blockwise propagation on integer IDs, shuffling the arcs once and only labels after that."""
    blocks = Blocks.for_rows(graph.spark, 2 * graph.edge_count)
    num_blocks = blocks.count
    arcs = blocks.deal(
        graph.arcs["id", "neighbour"],
        lambda rows: (hash_to_block(rows[0], num_blocks), rows),
        width=2,
    )
    state = blocks.keep(lambda _, rows: build_voter_state(rows, num_blocks), arcs)
    messages = []
    for _ in range(1, rounds):
        messages = [blocks.send(told, state, *messages, width=2)]
    schema = "id bigint, label bigint"
    labels = blocks.table(
        lambda _, *args: (args[0]["ids"], select_majority_labels(*args)),
        state,
        *messages,
        schema=schema,
    )
    try:
        return materialize(labels)
    finally:
        state.release()


def propagate_seed_labels(
    graph: Graph, seeds: DataFrame, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Propagate labels from the ``(id, label)`` seeds and return ``(id, label, seeded)``.

    Only seeds start with a label, and their labels never change. The label is null for vertices
    that no seed reaches within ``rounds``.
    """
    validate_rounds(rounds)
    vertex_seeds = materialize(
        graph.vertices.join(seeds.selectExpr("id", "label AS seed"), "id", "left")
    )
    state = vertex_seeds.withColumn("label", col("seed"))
    for completed_rounds in range(rounds):
        if completed_rounds and completed_rounds % _ROUNDS_PER_PLAN == 0:
            state = materialize(state)
        next_labels = compute_next_round_labels(
            graph, state.filter("label IS NOT NULL").select("id", "label")
        )
        state = vertex_seeds.join(next_labels, "id", "left").withColumn(
            "label", coalesce("seed", "label")
        )
    return state.selectExpr("id", "label", "seed IS NOT NULL AS seeded")


def infer_missing_labels(
    graph: Graph, labels: DataFrame, weight: str | None = None
) -> DataFrame:
    """Infer ``(id, label)`` for unlabelled vertices with a labelled neighbour, using one propagation round."""
    return compute_next_round_labels(graph, labels, weight).join(
        labels, "id", "left_anti"
    )


def compute_label_history(graph: Graph, rounds: int) -> DataFrame:
    """Return ``(id, label, round_no)`` for every round from 1 to ``rounds``."""
    validate_rounds(rounds)
    history = [materialize(compute_first_round_labels(graph))]
    while len(history) < rounds:
        history.append(materialize(compute_next_round_labels(graph, history[-1])))
    return union_all(
        labels.withColumn("round_no", lit(round_no))
        for round_no, labels in enumerate(history, 1)
    )


def compute_convergence_stats(graph: Graph, rounds: int) -> DataFrame:
    """Return ``(round_no, communities, largest, changed, reverted)`` for each round.

    ``changed`` counts vertices whose label changed. ``reverted`` counts those that changed back to
    their label from two rounds earlier, which indicates oscillation.
    """
    vertex_window = "OVER (PARTITION BY id ORDER BY round_no)"
    label_changes = compute_label_history(graph, rounds).selectExpr(
        "round_no",
        "label",
        f"label <> coalesce(lag(label) {vertex_window}, id) AS changed",
        f"round_no > 1 AND label = coalesce(lag(label, 2) {vertex_window}, id) AS as_before",
    )
    community_stats = label_changes.groupBy("round_no", "label").agg(
        count("*").alias("size"),
        expr("count_if(changed) AS changed"),
        expr("count_if(changed AND as_before) AS reverted"),
    )
    return community_stats.groupBy("round_no").agg(
        count("*").alias("communities"),
        F.max("size").alias("largest"),
        F.sum("changed").alias("changed"),
        F.sum("reverted").alias("reverted"),
    )
