"""Compute edge credit by multi-source BFS on a graph of any size, packing a *band* of 64 roots into each row.

Each BFS level is a materialized table of ``(id, band, roots, amounts)``: a bitmask of the band's roots at that
distance from the vertex, and the vertex's parent or path count for each. Each pass joins a level to the arcs and
shuffles the rows into *tiles* (bounded partitions of the vertices in one band), where they are summed as arrays.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from coterie.kernels.bands import ROOTS_PER_BAND
from coterie.kernels.tiles import KNOWN, ROOT, SENT, credit_level, next_level
from coterie.operators.graph import Graph
from coterie.operators.ordering import with_row_number
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import (
    discard,
    materialize,
    materialize_with_stats,
    shuffle_cleanup,
)
from coterie.settings import TASK_EDGES

# One vertex slot uses about as much task memory as this many edges of a bounded component.
_EDGES_PER_SLOT = 8
_MIN_SLOTS = 16

_LEVEL_SCHEMA = "tile int, slot bigint, roots bigint, amounts binary"
_CREDIT_SCHEMA = (
    f"{_LEVEL_SCHEMA}, child bigint, coarse double, fine double, squares double"
)


class BandSearch:
    """Breadth-first search from the distinct ``roots`` (``id``) of a graph whose vertices are numbered from 1.

    The optional ``weights`` (``id, weight``) give the number of vertices that each vertex represents.
    """

    def __init__(
        self, graph: Graph, roots: DataFrame, weights: DataFrame | None, by_paths: bool
    ):
        self._graph = graph
        self._weights = weights
        self._by_paths = by_paths
        self._roots = with_row_number(roots.select("id"), ["id"]).selectExpr(
            "id",
            f"(place - 1) div {ROOTS_PER_BAND} AS band",
            f"shiftleft(1L, int((place - 1) % {ROOTS_PER_BAND})) AS roots",
        )
        self._bands = max(1, math.ceil(self._roots.count() / ROOTS_PER_BAND))
        num_vertices = graph.edges.selectExpr("coalesce(max(b), 1)").first()[0]
        self._parts = math.ceil(
            num_vertices
            / max(TASK_EDGES.of(graph.spark) // _EDGES_PER_SLOT, _MIN_SLOTS)
        )
        self._slots = num_vertices // self._parts + 1

    def shares(self) -> DataFrame:
        """Return the credit shares on each arc, summed per level, as ``(child, parent, coarse, fine, squares)``."""
        with shuffle_cleanup(self._graph.spark):
            *levels, child_level = self._levels()
            level_sums = []
            partition_ids = expr(f"explode(sequence(0L, {self._parts - 1}L))")
            for level in reversed(levels):
                inputs = {
                    ROOT: self._weighed(self._roots).withColumn("id", partition_ids),
                    KNOWN: self._weighed(level),
                    SENT: self._sent(child_level.filter("roots IS NOT NULL")),
                }
                credit = materialize(
                    self._in_tiles(inputs, credit_level, _CREDIT_SCHEMA, in_order=True)
                )
                arcs = credit.filter("roots IS NULL").withColumnRenamed("id", "parent")
                level_sums.append(
                    materialize(
                        sum_by_key(
                            [arcs.drop("band", "roots", "amounts")], ["child", "parent"]
                        )
                    )
                )
                discard(level, child_level)
                child_level = credit
            discard(child_level)
        return union_all(level_sums)

    def _levels(self) -> list[DataFrame]:
        """Compute all BFS levels, from the roots through the first empty level."""
        level, stats = materialize_with_stats(
            self._roots.withColumn("amounts", lit(np.ones(1).tobytes()))
        )
        levels = [level]
        while stats["count"] or len(levels) == 1:
            frontier = (
                level if self._by_paths else level.withColumn("amounts", lit(b""))
            )
            # In an undirected graph, neighbours are at most one level closer to the root, so two levels suffice.
            inputs = {
                KNOWN: union_all(levels[-2:]).drop("amounts"),
                SENT: self._sent(frontier).drop("child"),
            }
            level, stats = materialize_with_stats(
                self._in_tiles(inputs, next_level, _LEVEL_SCHEMA)
            )
            levels.append(level)
        return levels

    def _sent(self, level: DataFrame) -> DataFrame:
        columns = ["id", "band", "roots", "amounts"]
        return self._graph.messages(level.select(columns)).selectExpr(
            *columns, "neighbour AS child"
        )

    def _weighed(self, df: DataFrame) -> DataFrame:
        if self._weights is None:
            return df.withColumn("weight", lit(1.0))
        return df.join(self._weights.selectExpr("id", "double(weight) AS weight"), "id")

    def _in_tiles(
        self,
        inputs_by_kind: dict[int, DataFrame],
        kernel: Callable,
        schema: str,
        in_order: bool = False,
    ) -> DataFrame:
        """Repartition to one tile per task and apply ``kernel``, sorting rows by kind first if ``in_order``."""
        tiles_per_band = self._parts
        df = union_all(
            input_df.withColumn("kind", lit(kind))
            for kind, input_df in inputs_by_kind.items()
        )
        tile_exprs = [
            f"int(band * {tiles_per_band} + id % {tiles_per_band}) AS tile",
            f"id div {tiles_per_band} AS slot",
        ]
        df = df.selectExpr(*tile_exprs, "* EXCEPT (id, band)").repartitionById(
            self._bands * tiles_per_band, "tile"
        )
        df = df.sortWithinPartitions("kind") if in_order else df
        result = df.mapInArrow(
            partial(kernel, slots=self._slots, by_paths=self._by_paths), schema
        )
        vertex_exprs = [
            f"slot * {tiles_per_band} + tile % {tiles_per_band} AS id",
            f"tile div {tiles_per_band} AS band",
        ]
        return result.selectExpr(*vertex_exprs, "* EXCEPT (tile, slot)")
