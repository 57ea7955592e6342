"""Spectral bisection: split each component along a low-conductance cut, without computing betweenness.

Vertices are sorted by the second eigenvector of the normalised Laplacian, and the best sweep cut is
selected. By Cheeger's inequality its conductance is at most sqrt(2 * eigenvalue).
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, lit, xxhash64

from coterie.functions.ids import uniform
from coterie.kernels.blocks import Block
from coterie.kernels.spectral import (
    MAX_BASIS_SIZE,
    compute_ritz_vector,
    compute_spectral_positions,
)
from coterie.operators.components import Columns, Components
from coterie.operators.graph import Graph
from coterie.operators.ordering import with_running_totals
from coterie.operators.skew import auto_salted_join
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import IterationScratch, run_in_scratch_scope, materialize

# Relative residual at which the distributed Lanczos iteration is considered converged.
_RESIDUAL_TOLERANCE = 0.02


def bisect(graph: Graph) -> DataFrame:
    """Bisect each component and return ``(id, component, side)``.

    Both sides are non-empty, and the component's smallest id is on side 0.
    """
    components = Components(graph)
    positions = run_in_scratch_scope(
        graph.spark, lambda: _compute_spectral_positions(components)
    )

    # In sweep order, an edge enters the cut at its first endpoint and leaves it at its second.
    endpoints = graph.with_ends(positions).selectExpr(
        "stack(2, a, position_a <= position_b, b, position_a > position_b) AS (id, earlier)"
    )
    vertices = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.expr("sum(IF(earlier, 1, -1)) AS opens")
    )
    vertices = materialize(vertices.join(positions, "id"))
    running_total_columns = {"volume": "degree", "cut": "opens"}
    sweep = materialize(
        with_running_totals(
            vertices, ["position", "id"], running_total_columns, by=["component"]
        )
    )

    def join_to_sweep(component_values: DataFrame) -> DataFrame:
        return auto_salted_join(
            sweep, component_values, ["component"], at_most=components.vertex_count
        )

    component_volumes = sweep.groupBy("component").agg(F.max("volume").alias("whole"))
    conductance_expr = (
        "IF(volume < whole, struct(cut / least(volume, whole - volume), volume), NULL)"
    )
    best_cuts = (
        join_to_sweep(component_volumes)
        .groupBy("component")
        .agg(
            F.expr(f"min({conductance_expr}).volume AS border"),
            F.expr("max(IF(id = component, volume, NULL)) AS anchor"),
        )
    )
    side_expr = "int((volume <= border) <> (anchor <= border)) AS side"
    return join_to_sweep(best_cuts).selectExpr("id", "component", side_expr)


def _compute_spectral_positions(components: Components) -> DataFrame:
    def compute_block_positions(block: Block, ids: pa.Array, _: pa.Table) -> Columns:
        component_ids = ids.take(block.component)
        return {
            "id": ids,
            "component": component_ids,
            "position": compute_spectral_positions(block),
        }

    positions = components.map_bounded(
        compute_block_positions, "id {id}, component {id}, position double"
    )
    if not components.any_oversized:
        return positions
    graph = Graph(components.oversized_edges().select("a", "b"))
    vertices = graph.degrees.join(components.labels, "id")
    initial_columns = {
        "key": xxhash64("component"),
        "x": uniform("id", 0),
        "settled": lit(False),
    }
    vectors = vertices.withColumns(initial_columns)
    scratch = IterationScratch(graph.spark)
    while not vectors.filter("NOT settled").isEmpty():
        with scratch.next():
            refined_vectors = _run_lanczos(graph, vectors.filter("NOT settled"))
            vectors = materialize(
                vectors.filter("settled").unionByName(refined_vectors)
            )
    return positions.unionByName(vectors.selectExpr("id", "component", "x AS position"))


def _run_lanczos(graph: Graph, initial_vectors: DataFrame) -> DataFrame:
    """Refine the eigenvector estimate ``x`` of all components at once, marking converged ones as ``settled``.

    Vectors are orthogonal under the degree-weighted inner product, so the operator averages over each
    vertex's neighbours and the constant vector is the one to project out. Each basis vector is
    materialized as a table. Only a few scalars per component ``key`` are collected to the driver, and
    there is at most one such component per task's worth of edges.
    """
    vertex_columns = ["id", "component", "key", "degree"]
    alphas = defaultdict(list)
    betas = defaultdict(list)
    weights = {}
    converged = {}
    basis = []
    rows = materialize(
        initial_vectors.selectExpr(*vertex_columns, "x AS rest", "0D AS x")
    )
    while True:
        mean_and_norm = {}
        moments = _collect_sums_by_key(
            rows, "degree", "degree * rest", "degree * rest * rest"
        )
        for key, (volume, weighted_sum, sum_of_squares) in moments.items():
            norm = math.sqrt(max(sum_of_squares - weighted_sum**2 / volume, 0))
            if basis:
                betas[key].append(norm)
                weights[key], residual = compute_ritz_vector(alphas[key], betas[key])
                converged[key] = residual <= _RESIDUAL_TOLERANCE
            if not converged.get(key):
                mean_and_norm[key] = [weighted_sum / volume, norm]
        if not mean_and_norm or len(basis) == MAX_BASIS_SIZE:
            break
        scaling_exprs = ["(rest - value[0]) / value[1] AS x", "value[1] * x AS back"]
        unit_vectors = _join_values_by_key(rows, mean_and_norm).selectExpr(
            *vertex_columns, *scaling_exprs
        )
        neighbour_means = (
            graph.messages(unit_vectors.select("id", "x"))
            .groupBy("id")
            .agg(avg("x").alias("image"))
        )
        basis.append(materialize(unit_vectors.join(neighbour_means, "id")))
        inner_products = _collect_sums_by_key(basis[-1], "degree * x * image")
        for key, (alpha,) in inner_products.items():
            alphas[key].append(alpha)
        residual_expr = "image - value[0] * x - back AS rest"
        rows = _join_values_by_key(basis[-1], inner_products).selectExpr(
            *vertex_columns, residual_expr, "x"
        )
    ritz_results = {
        key: {"weights": weights[key].tolist(), "settled": bool(converged[key])}
        for key in weights
    }
    terms = _join_values_by_key(
        union_all(vector.withColumn("n", lit(n)) for n, vector in enumerate(basis)),
        ritz_results,
    )
    terms = terms.selectExpr(
        *vertex_columns, "value.settled", "x * value.weights[n] AS x"
    )
    return sum_by_key([terms], [*vertex_columns, "settled"])


def _collect_sums_by_key(rows: DataFrame, *exprs: str) -> dict[int, list[float]]:
    totals = rows.groupBy("key").agg(
        *[F.expr(f"double(sum({expr}))") for expr in exprs]
    )
    return {key: values for key, *values in totals.collect()}


def _join_values_by_key(rows: DataFrame, values: dict[int, object]) -> DataFrame:
    """Broadcast-join ``values`` on ``key`` as a ``value`` column, dropping unmatched ``rows``."""
    lookup = pa.table(
        {"key": pa.array(list(values), pa.int64()), "value": list(values.values())}
    )
    return rows.join(broadcast(rows.sparkSession.createDataFrame(lookup)), "key")
