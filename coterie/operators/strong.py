"""Strongly connected components (SCCs): maximal sets of mutually reachable vertices in a directed graph.

Every SCC lies within one weakly connected component, so bounded components are solved within a task. Larger
ones are decomposed with joins (following Slota, Rajamanickam and Madduri, 2014). Vertices with no incoming or
no outgoing link cannot be on a cycle and are trimmed. Each remaining vertex is labelled with the minimum-hash
vertex that reaches it and the minimum-hash vertex that it reaches. If the two are equal, it belongs to that
vertex's SCC. A link whose endpoints differ in either label is in no SCC and is dropped, which splits the
remaining graph into smaller components.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from coterie.functions.ids import canonical_edge_columns
from coterie.kernels.blocks import Block
from coterie.kernels.groups import label_strong_components
from coterie.operators.components import Columns, Components, is_small_graph
from coterie.operators.graph import Graph, filter_valid_links
from coterie.operators.skew import salted_join_by_count, auto_salted_join
from coterie.operators.tallies import union_all
from coterie.scratch import IterationScratch, materialize, materialize_with_stats

# SQL predicates for a link from an arc's ``id`` to its ``neighbour``, and for the reverse direction.
_IS_OUTGOING = "IF(id < neighbour, forth, back)"
_IS_INCOMING = "IF(id < neighbour, back, forth)"

_SIDES = ("source", "sink")


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component, size)`` for the vertices of the ``(src, dst)`` links.

    Each SCC is identified by its smallest vertex id.
    """

    def label_block_sccs(block: Block, ids: pa.Array, edges: pa.Table) -> Columns:
        leaders = label_strong_components(
            block, edges["forth"].to_numpy(), edges["back"].to_numpy()
        )
        return {"id": ids, "leader": ids.take(leaders)}

    links_by_edge = filter_valid_links(links).groupBy(
        *canonical_edge_columns("src", "dst")
    )
    full_graph = remaining_graph = Graph(
        links_by_edge.agg(
            expr("any(src < dst) AS forth"), expr("any(src > dst) AS back")
        )
    )
    assignment_dfs = []
    for seed in count():
        components = Components(_trim_dead_ends(remaining_graph))
        assignment_dfs.append(
            components.map_bounded(label_block_sccs, "id {id}, leader {id}")
        )
        if not components.any_oversized:
            break
        labels = _find_min_hash_reachable(components.oversized_graph, seed)
        assignment_dfs.append(
            labels.filter("source = sink").selectExpr("id", "source.id AS leader")
        )
        labelled_edges = components.oversized_graph.with_ends(
            labels.filter("source <> sink")
        )
        remaining_graph = Graph(
            labelled_edges.filter("source_a = source_b AND sink_a = sink_b").select(
                full_graph.edges.columns
            )
        )
    members = materialize(
        full_graph.vertices.join(union_all(assignment_dfs), "id", "left")
    )
    members = members.withColumn("leader", coalesce("leader", "id"))
    scc_summary = members.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return salted_join_by_count(
        members, materialize(scc_summary), ["leader"], "size"
    ).drop("leader")


def _trim_dead_ends(graph: Graph) -> Graph:
    """Iteratively remove vertices with no incoming or no outgoing link.

    Stops once the graph is small or a pass removes less than a quarter of the edges.
    """
    prev_edge_count = 2 * graph.edge_count
    while not is_small_graph(graph) and 4 * graph.edge_count <= 3 * prev_edge_count:
        retained_vertices = graph.arcs.groupBy("id").agg(
            expr(f"any({_IS_OUTGOING}) AND any({_IS_INCOMING}) AS both_ways")
        )
        retained_vertices = materialize(
            retained_vertices.filter("both_ways").select("id")
        )
        prev_edge_count = graph.edge_count
        graph = Graph(graph.with_ends(retained_vertices))
    return graph


def _find_min_hash_reachable(graph: Graph, seed: int) -> DataFrame:
    """Return ``(id, source, sink)``: each vertex's minimum-hash ancestor and descendant, including itself.

    Labels propagate from neighbours and also from the vertices named by the current labels (pointer
    jumping), which speeds up convergence on long paths.
    """
    initial_label_exprs = [
        f"struct(xxhash64(id, {seed}) AS hash, id) AS {side}" for side in _SIDES
    ]
    labels = materialize(graph.vertices.selectExpr("id", *initial_label_exprs))
    scratch = IterationScratch(graph.spark)
    while True:
        message_exprs = [
            f"IF({direction}, {side}, NULL) AS {side}"
            for direction, side in zip((_IS_INCOMING, _IS_OUTGOING), _SIDES)
        ]
        candidate_dfs = [
            labels.withColumn("old", struct(*_SIDES)),
            graph.messages(labels).selectExpr("id", *message_exprs),
        ]
        for side in _SIDES:
            pointers = labels.selectExpr("id", f"{side}.id other")
            lookup = labels.selectExpr("id other", side)
            candidate_dfs.append(
                auto_salted_join(
                    pointers, lookup, ["other"], at_most=graph.edge_count + 1
                )
            )
        min_labels = (
            union_all(candidate_dfs)
            .groupBy("id")
            .agg(*[F.min(name).alias(name) for name in (*_SIDES, "old")])
        )
        with scratch.next():
            labels, stats = materialize_with_stats(
                min_labels, fallen="count_if(old <> struct(source, sink))"
            )
        labels = labels.drop("old")
        if not stats["fallen"]:
            return labels
