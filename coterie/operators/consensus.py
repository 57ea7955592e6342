"""Consensus communities that are robust to label propagation tie-breaking (Lancichinetti and Fortunato, 2012).

Each run breaks ties with a different label order, given by the SHA-256 of ``<run>:<label>``. Labels are
initialised to the ranks of these digests instead of the ids, so each run is standard label propagation. All
runs share each round's joins, because a vertex sends its labels for all runs as one array.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from coterie.operators.components import connected_components
from coterie.operators.graph import Graph, edges_to_arcs
from coterie.operators.numbering import encode_graph
from coterie.operators.ordering import with_row_number
from coterie.operators.propagation import (
    DEFAULT_ROUNDS,
    select_most_frequent_labels,
    validate_rounds,
)
from coterie.scratch import IterationScratch, materialize


def compute_edge_agreement(
    graph: Graph, runs: int, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Return ``(a, b, agreement)``: the fraction of ``runs`` that give both endpoints the same label."""
    if runs < 1:
        raise ValueError(f"a consensus takes at least one run, not {runs}")
    validate_rounds(rounds)
    (graph, ids), scratch = encode_graph(graph), IterationScratch(graph.spark)
    seeds = ids.table.selectExpr("*", f"explode(sequence(1, {runs})) AS run")
    seeds = seeds.selectExpr(
        "unhex(sha2(concat(run, ':', id), 256)) AS digest", "number AS id", "run"
    )
    with scratch.next():
        labels = materialize(
            _collect_labels_by_vertex(
                with_row_number(seeds, ["run", "digest"], "label")
            )
        )
    for _ in range(rounds):
        neighbour_labels = graph.inbox(labels).selectExpr(
            "id", "posexplode(labels) AS (run, label)"
        )
        with scratch.next():
            labels = materialize(
                _collect_labels_by_vertex(
                    select_most_frequent_labels(neighbour_labels, by=["run"])
                )
            )
    match_count_expr = "size(filter(labels_a, (label, n) -> label = labels_b[n]))"
    edges = materialize(
        graph.with_ends(labels).selectExpr(
            "a", "b", f"{match_count_expr} / {runs} AS agreement"
        )
    )
    return ids.named(edges, "a", "b", at_most=graph.edge_count)


def _collect_labels_by_vertex(labels: DataFrame) -> DataFrame:
    """Aggregate ``(id, run, label)`` rows into ``(id, labels)``, with labels ordered by run."""
    return labels.groupBy("id").agg(
        expr("sort_array(collect_list((run, label))).label AS labels")
    )


def find_consensus_communities(
    graph: Graph, runs: int, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Return ``(id, community, firmness)``: the connected components of the edges with majority agreement.

    ``firmness`` is the mean agreement of all of a vertex's intra-community edges, or null for a singleton.
    """
    edges = materialize(compute_edge_agreement(graph, runs, rounds))
    communities = connected_components(
        Graph(edges.filter("agreement > 0.5")), graph.vertices
    )
    communities = materialize(communities.selectExpr("id", "component AS community"))
    internal_arcs = edges_to_arcs(
        graph.with_ends(communities, edges).filter("community_a = community_b")
    )
    return communities.join(
        internal_arcs.groupBy("id").agg(avg("agreement").alias("firmness")),
        "id",
        "left",
    )
