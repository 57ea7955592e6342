"""Test the statistical significance of communities, since label propagation finds some even in random graphs.

The graph is compared with a null model of degree-preserving random graphs (Maslov and Sneppen, 2002).
All trials are rewired and clustered together as a single disjoint union.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coterie.kernels.swaps import EdgeSwapSweep, encode_edges, refused, decode_edges
from coterie.operators.blockwise import Blocks
from coterie.operators.graph import Graph
from coterie.operators.numbering import encode_graph
from coterie.operators.ordering import with_row_number
from coterie.operators.propagation import propagate_labels
from coterie.scratch import materialize
from coterie.settings import TASK_EDGES

# Approximate size of the random pools within which edges are paired for swapping.
_EDGES_PER_POOL = 256

# Maximum vertex ID, since both endpoints of an edge are packed into one 64-bit integer.
_MAX_INT32 = 2**31 - 1


def rewire_graph(graph: Graph, trials: int, sweeps: int = 6) -> DataFrame:
    """Generate degree-preserving random graphs without self-loops or duplicate edges.

    Returns ``(trial, a, b)``, with trials numbered from 1. Each sweep pairs all edges at random and
    applies a double-edge swap, replacing a-b and c-d with a-d and c-b. A swap is rejected if either new
    edge is a self-loop, already exists, or is also proposed by another pair. A sweep shuffles each
    edge and one proposal per edge.
    """
    is_out_of_range = f"a < 0 OR b > {_MAX_INT32}"
    if (
        dict(graph.edges.dtypes)["a"] != "bigint"
        or not graph.edges.filter(is_out_of_range).isEmpty()
    ):
        encoded_graph, id_mapping = encode_graph(graph)
        if id_mapping.count > _MAX_INT32:
            raise ValueError(
                f"at most {_MAX_INT32} vertices can be rewired, not {id_mapping.count}"
            )
        return id_mapping.named(
            materialize(rewire_graph(encoded_graph, trials, sweeps)), "a", "b"
        )

    target_sizes = _EDGES_PER_POOL, max(
        _EDGES_PER_POOL, TASK_EDGES.of(graph.spark) // 2
    )
    first_sweep = EdgeSwapSweep(
        0, *(max(1, math.ceil(graph.edge_count / size)) for size in target_sizes)
    )
    blocks = Blocks(graph.spark, trials * first_sweep.blocks)
    replicated_edges = graph.edges.selectExpr(
        f"explode(sequence(1, {trials})) AS trial", "a", "b"
    )
    edges = blocks.deal(
        replicated_edges,
        lambda rows: first_sweep.dealt(rows[0], encode_edges(*rows[1:])),
        width=1,
    )
    for sweep_index in range(sweeps):
        sweep = first_sweep._replace(number=sweep_index)
        rejections = blocks.send(
            refused, edges, blocks.send(sweep.claimed, edges, width=2), width=1
        )
        edges = blocks.send(sweep.swapped, edges, rejections, width=1)

    def decode_block(block_id: int, rows: np.ndarray) -> list[np.ndarray]:
        return [
            np.full(rows.shape[1], first_sweep.trial_of(block_id)),
            *decode_edges(np.sort(rows[0])),
        ]

    rewired_edges = blocks.table(
        decode_block, edges, schema="trial bigint, a bigint, b bigint"
    )
    return rewired_edges.selectExpr("int(trial) AS trial", "a", "b")


def compute_modularity_significance(graph: Graph, trials: int = 19) -> DataFrame:
    """Compare the graph's label propagation ``modularity`` with that of ``trials`` random graphs.

    Returns one row, or no rows if the graph has no edges. ``z_score`` is
    ``(modularity - random_mean) / random_stddev``. ``p_value`` is the fraction of all graphs,
    including the observed one, with at least the observed modularity.
    """
    if trials < 1:
        raise ValueError(f"it takes at least one trial, not {trials}")
    # Order-preserving integer IDs break ties like the original IDs and are much cheaper to copy and compare.
    vertex_ranks = with_row_number(graph.vertices, ["id"])
    encoded_graph = Graph(
        graph.with_ends(vertex_ranks).selectExpr("place_a AS a", "place_b AS b")
    )
    edges = encoded_graph.edges.selectExpr("0 AS trial", "a", "b").union(
        rewire_graph(encoded_graph, trials)
    )
    graphs = Graph(
        edges.selectExpr(*(f"{col} * {trials + 1} + trial AS {col}" for col in "ab"))
    )
    endpoints = graphs.with_ends(materialize(propagate_labels(graphs)))
    endpoints = endpoints.selectExpr(
        "explode(array(label_a, label_b)) AS label", "label_a = label_b AS inside"
    )
    total_degree = 2 * graph.edge_count
    modularity_term = expr(
        f"count_if(inside) / {total_degree} - pow(count(*) / {total_degree}, 2) AS q"
    )
    community_terms = endpoints.groupBy("label").agg(modularity_term)
    scores = community_terms.groupBy(expr(f"label % {trials + 1} AS trial")).agg(
        expr("round(sum(q), 12) AS q")
    )
    random_score_expr = "IF(trial > 0, q, NULL)"
    summary = scores.selectExpr(
        "max(IF(trial = 0, q, NULL)) AS modularity",
        f"count({random_score_expr}) AS trials",
        f"avg({random_score_expr}) AS random_mean",
        f"stddev({random_score_expr}) AS random_stddev",
        f"max({random_score_expr}) AS random_max",
        "collect_list(q) AS scores",
    )
    return summary.filter("trials > 0").selectExpr(
        "* EXCEPT (scores)",
        "try_divide(modularity - random_mean, random_stddev) AS z_score",
        "size(filter(scores, q -> q >= modularity)) / size(scores) AS p_value",
    )
