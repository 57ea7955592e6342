"""Parallel list ranking, in O(log n) passes, for walks that follow the next edge at each vertex."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coterie.operators.components import Columns, fits_in_one_task, map_partitions
from coterie.operators.graph import Graph
from coterie.operators.ordering import with_row_number
from coterie.scratch import IterationScratch, materialize, materialize_with_stats

# Contraction is not worth its cost when walks average at most this many arcs.
_SHORT_WALK_STEPS = 4


def compute_arc_successors(graph: Graph) -> DataFrame:
    """Return the graph's arcs, numbered by ``arc``, each with its successor ``next`` out of ``neighbour``.

    The successor is the arc after the reverse arc, in id order. ``wraps`` is true where it wraps around
    to that vertex's first arc.
    """
    arcs = with_row_number(graph.arcs, ["id", "neighbour"], "arc")
    arc_ranges = arcs.groupBy("id").agg(
        F.min("arc").alias("first"), F.max("arc").alias("final")
    )
    reverse_arcs = graph.join_vertices(arcs, arc_ranges, "id").withColumn(
        "wraps", expr("arc = final")
    )
    successors = reverse_arcs.selectExpr(
        "neighbour AS id", "id AS neighbour", "IF(wraps, first, arc + 1) next", "wraps"
    )
    return materialize(arcs.join(successors, ["id", "neighbour"]))


def find_walk_ends(arcs: DataFrame) -> DataFrame:
    """Return ``(arc, last, steps)``: the terminal arc reached by following ``next``, and the distance to it.

    ``next`` must be null for terminal arcs and unique otherwise. Arcs on a cycle are omitted. Long walks
    are first contracted by about a third per pass, and the skipped arcs are restored afterwards, so each
    arc is processed only a few times in total, regardless of walk length.
    """
    initial_exprs = [
        "arc",
        "coalesce(next, arc) AS last",
        "nvl2(next, 1L, 0L) AS steps",
        "next IS NULL AS ended",
    ]
    state, stats = materialize_with_stats(
        arcs.selectExpr(*initial_exprs), ended="count_if(ended)"
    )
    spark, skipped_by_pass = arcs.sparkSession, []
    while stats["count"] > _SHORT_WALK_STEPS * stats["ended"] and not fits_in_one_task(
        spark, stats["count"]
    ):
        state, stats = materialize_with_stats(
            _contract_walks(state, seed=len(skipped_by_pass)), ended="count_if(ended)"
        )
        skipped_by_pass.append(
            state.filter("skipped IS NOT NULL").select("arc", "skipped", "gap")
        )
    walk_ends = _find_ends_by_pointer_jumping(state.drop("skipped", "gap"), stats)
    for skipped_arcs in reversed(skipped_by_pass):
        restored_arcs = skipped_arcs.join(walk_ends, "arc").selectExpr(
            "skipped AS arc", "last", "steps - gap AS steps"
        )
        walk_ends = walk_ends.union(materialize(restored_arcs))
    return walk_ends


def _contract_walks(state: DataFrame, seed: int) -> DataFrame:
    """Contract the walks by removing each arc whose hash is lower than those of both its neighbours.

    The predecessor absorbs the removed arc's steps, and records it as ``skipped`` at a distance of ``gap``.
    """
    is_hash_increasing = expr(f"xxhash64({seed}, arc) < xxhash64({seed}, last)")
    removal_candidates = state.filter(is_hash_increasing).selectExpr(
        "arc AS dip", "last AS further", "steps AS more"
    )
    contracted = (
        state.filter(~is_hash_increasing)
        .join(removal_candidates, expr("last = dip"), "full")
        .selectExpr(
            "coalesce(arc, dip) AS arc",
            "coalesce(further, last) AS last",
            "coalesce(steps, 0) + coalesce(more, 0) AS steps",
            "coalesce(ended, false) AS ended",
            "nvl2(arc, dip, NULL) AS skipped",
            "nvl2(dip, steps, NULL) AS gap",
        )
    )
    return contracted.filter("ended OR arc <> last")


def _find_ends_by_pointer_jumping(state: DataFrame, stats: dict) -> DataFrame:
    """Find the terminal arcs of walks that are short or fit in one task.

    Each pass doubles the distance covered by an arc's pointer (Wyllie, 1979).
    """

    def find_ends_in_partition(rows: pa.Table) -> Iterator[Columns]:
        arc, last, steps, has_ended = (
            column.to_numpy() for column in rows.sort_by("arc").columns
        )
        pointers = np.searchsorted(arc, last)
        for _ in range(len(arc).bit_length()):
            pointers, steps = pointers[pointers], steps + steps[pointers]
        reaches_end = has_ended[pointers]
        yield {
            "arc": arc[reaches_end],
            "last": arc[pointers[reaches_end]],
            "steps": steps[reaches_end],
        }

    if fits_in_one_task(state.sparkSession, stats["count"]):
        schema = "arc bigint, last bigint, steps bigint"
        return materialize(
            map_partitions(
                state.coalesce(1), find_ends_in_partition, schema, id_column="arc"
            )
        )
    scratch = IterationScratch(state.sparkSession)
    prev_ended_count = 0
    while prev_ended_count < stats["ended"] < stats["count"]:
        successors = state.toDF("last", "further", "more", "arrives")
        prev_ended_count = stats["ended"]
        updated_arcs = state.filter("NOT ended").join(successors, "last")
        updated_arcs = updated_arcs.selectExpr(
            "arc", "further", "steps + more", "arrives"
        )
        with scratch.next():
            state, stats = materialize_with_stats(
                state.filter("ended").union(updated_arcs), ended="count_if(ended)"
            )
    return state.filter("ended").drop("ended")
