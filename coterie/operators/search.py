"""Breadth-first search from multiple roots, used by all distance and betweenness operators.

:class:`BlockSearch` handles bounded components and ``operators.join_search`` handles oversized ones.
Both produce the same rows, and :class:`ShortestPathSearch` combines their results.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, struct

from coterie.kernels.blocks import Block, encode_ids
from coterie.kernels.search import compute_arc_credit, count_shortest_paths, searches
from coterie.operators.components import Columns, Components, map_partitions
from coterie.operators.join_search import search_by_joins
from coterie.operators.skew import auto_salted_join
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import discard, run_in_scratch_scope, materialize_with_stats
from coterie.settings import SEARCH_PAIRS

# Work is measured as roots * edges. A component's roots are split into slices of about WORK_PER_SLICE
# work, but at least ROOTS_PER_SLICE roots, since each slice needs its own copy of the edges.
WORK_PER_SLICE = 2_000_000
ROOTS_PER_SLICE = 64

# Approximate batch size for edges that are replicated to many slices.
_EDGES_PER_BUNDLE = 4_096

_WEIGHT_COLUMNS = ["weight_a", "weight_b"]


class ShortestPathSearch:
    """Shortest-path search from each ``id`` in ``roots``, or from every vertex by default.

    Roots must be distinct. In a ``weighted`` search, the edge columns ``weight_a`` and ``weight_b``
    hold the number of vertices each endpoint represents. A vertex's own credit is then its weight
    times the root's weight, instead of 1.
    """

    def __init__(
        self,
        components: Components,
        roots: DataFrame | None = None,
        weighted: bool = False,
    ):
        is_bounded = components.is_bounded
        if roots is None:
            vertices = components.vertices.selectExpr(
                "*", "size AS roots", "true AS is_root"
            )
            work = components.search_work
        else:
            flagged = components.vertices.join(
                roots.selectExpr("id", "true AS is_root"), "id", "left"
            )
            flagged, stats = materialize_with_stats(
                flagged, work=f"sum(IF(is_root AND {is_bounded}, double(edges), 0))"
            )
            root_counts = (
                flagged.filter("is_root")
                .groupBy("component")
                .agg(count("*").alias("roots"))
            )
            vertices = auto_salted_join(
                flagged, root_counts, ["component"], at_most=stats["count"]
            )
            work = stats["work"] or 0
        self.blocks = BlockSearch(
            components, vertices.filter(is_bounded), work, weighted
        )
        self._weighted = weighted
        self._components = components
        self._large_roots = vertices.filter(f"is_root AND NOT {is_bounded}")

    def _gather(
        self, query: Callable[..., DataFrame], sum_by: list[str] | None = None
    ) -> DataFrame:
        """Run ``query`` on the block search and each batch of oversized-component roots; union the results.

        With ``sum_by``, batches are aggregated incrementally so that only one intermediate table is kept.
        """
        results: list[DataFrame] = []
        if self._components.any_oversized:
            graph = self._components.oversized_graph
            num_pairs = self._large_roots.selectExpr(
                "coalesce(sum(double(size)), 0)"
            ).first()[0]
            num_batches = math.ceil(num_pairs / SEARCH_PAIRS.of(graph.spark))
            search_factory = search_by_joins(graph)

            def run_batch(batch_id: int) -> DataFrame:
                roots = self._large_roots.filter(
                    f"pmod(hash(id), {num_batches}) = {batch_id}"
                )
                batch_result = query(search_factory(roots, self._weighted))
                return (
                    sum_by_key([batch_result, *results], sum_by)
                    if sum_by
                    else batch_result
                )

            for batch_id in range(num_batches):
                results.append(
                    run_in_scratch_scope(graph.spark, partial(run_batch, batch_id))
                )
                if sum_by and batch_id:
                    discard(results.pop(0))
        return union_all([query(self.blocks), *results])

    def levels(self) -> DataFrame:
        """Return ``(root, node, level)`` for every vertex reachable from a root, including the root."""
        return self._gather(lambda search: search.levels())

    def level_sizes(self) -> DataFrame:
        """Return the vertex count at each distance of 1 or more as ``(root, level, nodes)``."""
        return self._gather(
            lambda search: search.level_sizes(), sum_by=["root", "level"]
        )

    def parents(self) -> DataFrame:
        """Return ``(root, node, parents, path_count)`` for every reachable vertex except the root.

        ``parents`` is the sorted list of neighbours one hop closer to the root. ``path_count`` is the
        number of shortest paths from the root to the vertex.
        """
        return self._gather(lambda search: search.parents())

    def shares(self, by_paths: bool = False) -> DataFrame:
        """Return partial sums of betweenness credit as ``(child, parent, coarse, fine, squares)``.

        For each root, every other vertex propagates 1 plus the credit from its children. This is split
        equally among its parents, or in proportion to their shortest-path counts if ``by_paths`` is set.
        ``coarse + fine`` is the sum of the contributions and ``squares`` is their sum of squares.
        A directed edge may appear in multiple rows.
        """
        return self._gather(
            lambda search: search.shares(by_paths), sum_by=["child", "parent"]
        )


class BlockSearch:
    """Distribute the roots of bounded components across tasks, replicating the edges each task needs.

    Small components share a task, while the roots of an expensive one are split across several.
    ``vertices`` holds each vertex's ``is_root`` flag and its component's ``roots`` and ``edges`` counts.
    """

    def __init__(
        self, components: Components, vertices: DataFrame, work: float, weighted: bool
    ):
        graph = components.graph
        edge_cols = ["a", "b", *(_WEIGHT_COLUMNS if weighted else [])]
        max_replicated_edges = graph.edge_count + work / ROOTS_PER_SLICE
        parallelism = graph.spark.sparkContext.defaultParallelism
        num_tasks = max(
            parallelism, math.ceil(max_replicated_edges / components.task_edges)
        )
        # Consecutive slices map to consecutive tasks, so no task receives the same component twice.
        num_slices_expr = f"ceil(least(roots * edges / {WORK_PER_SLICE}, roots / {ROOTS_PER_SLICE}, {num_tasks}))"
        slice_plan = vertices.selectExpr(
            "id AS a", "component", "edges", f"{num_slices_expr} AS slices"
        )
        edges = graph.join_vertices(graph.edges.select(edge_cols), slice_plan, "a")
        if work / ROOTS_PER_SLICE > components.task_edges:
            # Batching spreads a component across tasks before replication and leaves fewer rows to replicate.
            batch_key = expr(f"pmod(hash(a, b), ceil(edges / {_EDGES_PER_BUNDLE}))")
            edge_list_agg = collect_list(struct(edge_cols)).alias("ends")
            edges = edges.groupBy("component", "slices", batch_key).agg(edge_list_agg)
            edges = edges.select(
                "component", "slices", *(f"ends.{col}" for col in edge_cols)
            )
        replicated_edges = edges.selectExpr(
            "component", *edge_cols, "explode(sequence(0, slices - 1)) AS slice"
        )
        roots = vertices.filter("is_root").selectExpr(
            "component", "id AS root", f"pmod(xxhash64(id), {num_slices_expr}) AS slice"
        )
        partition_id = expr(f"CAST(pmod(hash(component) + slice, {num_tasks}) AS int)")
        self._rows = (
            union_all([replicated_edges, roots])
            .repartitionById(num_tasks, partition_id)
            .select("root", *edge_cols)
        )

    def run(
        self,
        work: Callable[[Block, np.ndarray, pa.Array], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Run ``work(block, roots, ids)`` on each partition. ``ids`` maps block-local indices to vertex IDs."""

        def process_partition(table: pa.Table) -> Iterable[Columns]:
            flattened = (
                pc.list_flatten(c) if pa.types.is_list(c.type) else c
                for c in table.columns
            )
            columns = [column.drop_null() for column in flattened]
            ids, (roots, a, b) = encode_ids(*columns[:3])
            vertex_weights = np.empty(len(ids)) if columns[3:] else None
            for endpoints, weights in zip((a, b), columns[3:]):
                vertex_weights[endpoints] = weights.to_numpy()
            return work(Block(len(ids), a, b, vertex_weights), roots, ids)

        return map_partitions(self._rows, process_partition, schema, id_column="root")

    def levels(self) -> DataFrame:
        def compute_levels(
            block: Block, roots: np.ndarray, ids: pa.Array
        ) -> Iterator[Columns]:
            for levels in searches(block, roots):
                for depth, level in enumerate(levels):
                    yield {
                        "root": ids.take(level.root),
                        "node": ids.take(level.node),
                        "level": np.full(len(level.node), depth, np.int32),
                    }

        return self.run(compute_levels, "root {id}, node {id}, level int")

    def level_sizes(self) -> DataFrame:
        def compute_level_sizes(
            block: Block, roots: np.ndarray, ids: pa.Array
        ) -> Iterator[Columns]:
            for levels in searches(block, roots):
                for depth, level in enumerate(levels[1:], 1):
                    root_indices, node_counts = np.unique(
                        level.root, return_counts=True
                    )
                    depths = np.full(len(root_indices), depth, np.int32)
                    yield {
                        "root": ids.take(root_indices),
                        "level": depths,
                        "nodes": node_counts,
                    }

        return self.run(compute_level_sizes, "root {id}, level int, nodes bigint")

    def parents(self) -> DataFrame:
        def compute_parents(
            block: Block, roots: np.ndarray, ids: pa.Array
        ) -> Iterator[Columns]:
            for levels in searches(block, roots):
                for level, path_counts in zip(
                    levels[1:], count_shortest_paths(levels)[1:]
                ):
                    parents = (
                        np.sort(level.child * block.size + block.source[level.arc])
                        % block.size
                    )
                    offsets = np.append(0, np.cumsum(np.bincount(level.child)))
                    yield {
                        "root": ids.take(level.root),
                        "node": ids.take(level.node),
                        "parents": pa.ListArray.from_arrays(offsets, ids.take(parents)),
                        "path_count": path_counts,
                    }

        return self.run(
            compute_parents,
            "root {id}, node {id}, parents array<{id}>, path_count double",
        )

    def shares(self, by_paths: bool) -> DataFrame:
        def compute_credits(
            block: Block, roots: np.ndarray, ids: pa.Array
        ) -> Iterator[Columns]:
            coarse, fine, squares = compute_arc_credit(block, roots, by_paths)
            endpoints = {
                "child": ids.take(block.target),
                "parent": ids.take(block.source),
            }
            yield {**endpoints, "coarse": coarse, "fine": fine, "squares": squares}

        return self.run(
            compute_credits,
            "child {id}, parent {id}, coarse double, fine double, squares double",
        )
