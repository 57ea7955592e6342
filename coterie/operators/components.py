"""Connected components, and the partitioning of bounded components into tasks.

Paths never leave a component, so components are the natural unit of parallelism. Bounded components, with
at most ``spark.coterie.taskEdges`` edges, are shuffled into tasks and processed as in-memory arrays. Each
operator handles oversized components with joins.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from coterie.functions.ids import canonical_edge_columns
from coterie.kernels.blocks import Block, encode_ids, label_connected_components
from coterie.operators.graph import Graph
from coterie.operators.skew import auto_salted_join
from coterie.scratch import materialize, materialize_with_stats
from coterie.settings import TASK_EDGES

Columns = dict[str, object]

# Contraction continues until the graph is about 10 MB, Spark's default broadcast threshold.
_SMALL_GRAPH_EDGES = 200_000


def map_partitions(
    df: DataFrame,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    id_column: str = "a",
) -> DataFrame:
    """Apply ``func`` to each non-empty partition of ``df``. The caller must bound the partition size.

    The ``{id}`` placeholder in ``schema`` is replaced with the data type of ``id_column``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_empty_batches = [batch for batch in batches if batch.num_rows]
        if non_empty_batches:
            yield from map(
                pa.record_batch, func(pa.Table.from_batches(non_empty_batches))
            )

    return df.mapInArrow(
        process_partition,
        schema.format(id=df.schema[id_column].dataType.simpleString()),
    )


def connected_components(graph: Graph, vertices: DataFrame | None = None) -> DataFrame:
    """Return ``(id, component, size)``, where each component is identified by its smallest id.

    If given, ``vertices`` (``id``) must be distinct; those without an edge become singleton components.
    """
    labels = _compute_components_with_sizes(graph).drop("edges")
    if vertices is None:
        return labels
    all_vertices = labels.join(vertices.select("id"), "id", "full")
    return all_vertices.selectExpr(
        "id", "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
    )


def _compute_components_with_sizes(graph: Graph) -> DataFrame:
    """Return ``(id, component, size, edges)``: each vertex with its component's id, vertex count and edge count."""
    if is_small_graph(graph):
        return _compute_small_graph_components(graph)
    clusters = materialize(_contract_components(graph, seed=0))
    cluster_stats = clusters.groupBy("cluster").agg(
        F.min("id").alias("component"),
        count("*").alias("size"),
        expr("sum(degree) div 2 AS edges"),
    )
    return auto_salted_join(clusters, cluster_stats, ["cluster"]).select(
        "id", "component", "size", "edges"
    )


def _contract_components(graph: Graph, seed: int) -> DataFrame:
    """Return ``(id, cluster, degree)`` with one cluster per component, using local contraction.

    Each vertex merges into the lowest-hash vertex among itself and its neighbours. This shrinks any graph,
    even a long chain, by a constant factor (Lacki et al., 2018), and is repeated until the graph is small.
    """
    leader_expr = f"IF(xxhash64(id, {seed}) < xxhash64(neighbour, {seed}), id, neighbour) AS leader"
    leaders = materialize(
        graph.arcs.selectExpr("id", leader_expr)
        .groupBy("id")
        .agg(
            expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader"),
            count("*").alias("degree"),
        )
    )
    leader_edges = graph.with_ends(leaders.drop("degree"), graph.edges.select("a", "b"))
    contracted = Graph(
        leader_edges.select(*canonical_edge_columns("leader_a", "leader_b"))
        .filter("a <> b")
        .distinct()
    )
    if is_small_graph(contracted):
        leader_labels = _compute_small_graph_components(contracted).selectExpr(
            "id AS leader", "component AS cluster"
        )
    else:
        leader_labels = _contract_components(contracted, seed + 1).selectExpr(
            "id AS leader", "cluster"
        )
    labels = graph.join_vertices(leaders, materialize(leader_labels), "leader", "left")
    return labels.selectExpr("id", "coalesce(cluster, leader) AS cluster", "degree")


def fits_in_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within both the broadcast size and the task limit."""
    return row_count <= min(_SMALL_GRAPH_EDGES, TASK_EDGES.of(spark))


def is_small_graph(graph: Graph) -> bool:
    """Return whether the whole graph is within both the broadcast size and the task limit."""
    return fits_in_one_task(graph.spark, graph.edge_count)


def _compute_small_graph_components(graph: Graph) -> DataFrame:
    """Single-task version of :func:`_compute_components_with_sizes` for a graph already known to be small."""

    def label_components(edges: pa.Table) -> Iterator[Columns]:
        ids, (a, b) = encode_ids(edges["a"], edges["b"])
        labels = label_connected_components(len(ids), a, b)
        sizes = {
            "size": np.bincount(labels)[labels],
            "edges": np.bincount(labels[a])[labels],
        }
        yield {"id": ids, "component": ids.take(labels), **sizes}

    schema = "id {id}, component {id}, size bigint, edges bigint"
    return map_partitions(
        graph.edges.select("a", "b").coalesce(1), label_components, schema
    )


class Components:
    """A graph's connected components, each classified as bounded or oversized.

    ``vertices`` holds ``(id, component, size, edges)``; the last two are the component's vertex and edge counts.
    """

    def __init__(self, graph: Graph):
        self.graph = graph
        self.task_edges = TASK_EDGES.of(graph.spark)
        self.is_bounded = f"edges <= {self.task_edges}"
        self.vertices, stats = materialize_with_stats(
            _compute_components_with_sizes(graph),
            oversized=f"count_if(NOT {self.is_bounded})",
            work=f"coalesce(sum(IF({self.is_bounded}, double(edges), 0)), 0)",
        )
        self.vertex_count: int = stats["count"]
        self.any_oversized: bool = stats["oversized"] > 0
        # Total edges visited by searching from every vertex of the bounded components.
        self.search_work: float = stats["work"]

    @property
    def labels(self) -> DataFrame:
        """The component of each vertex, as ``(id, component)``."""
        return self.vertices.select("id", "component")

    def label_edges(
        self, edges: DataFrame | None = None, where: str = "true"
    ) -> DataFrame:
        """Add ``component`` to ``edges`` (the graph's by default), keeping components that match ``where``."""
        labels = self.vertices.filter(where).selectExpr("id AS a", "component")
        return self.graph.join_vertices(
            self.graph.edges if edges is None else edges, labels, "a"
        )

    def oversized_edges(self, edges: DataFrame | None = None) -> DataFrame:
        """Return :meth:`label_edges` for the components that do not fit in one task."""
        return self.label_edges(edges, f"NOT {self.is_bounded}")

    @cached_property
    def oversized_graph(self) -> Graph:
        """The subgraph of components that do not fit in one task."""
        return Graph(self.oversized_edges().drop("component"))

    def centres(self) -> DataFrame:
        """Return ``(id)``: the highest-degree vertex of each component. Starting there keeps a search shallow."""
        vertices = self.labels.join(self.graph.degrees, "id").groupBy("component")
        return vertices.agg(expr("max(struct(degree, id)).id AS id")).select("id")

    def edges_of(self, component_ids: DataFrame) -> DataFrame:
        """Return the edges of the components listed in the ``component`` column of ``component_ids``."""
        edges = self.label_edges()
        matched_edges = auto_salted_join(
            edges, component_ids, ["component"], "left_semi", self.graph.edge_count
        )
        return matched_edges.drop("component")

    def map_bounded(
        self,
        func: Callable[[Block, pa.Array, pa.Table], Columns],
        schema: str,
        edges: DataFrame | None = None,
        where: str = "true",
        min_tasks: int = 1,
    ) -> DataFrame:
        """Partition the bounded components matching ``where`` into tasks and run ``func(block, ids, edges)``.

        Set ``min_tasks`` to increase parallelism when ``func`` costs more than the edge count suggests.
        """

        def process_partition(table: pa.Table) -> Iterator[Columns]:
            ids, (a, b) = encode_ids(table["a"], table["b"])
            yield func(Block(len(ids), a, b), ids, table)

        parallelism = self.graph.spark.sparkContext.defaultParallelism
        num_tasks = max(
            parallelism, min_tasks, math.ceil(self.graph.edge_count / self.task_edges)
        )
        partitioned = self.label_edges(
            edges, f"{self.is_bounded} AND {where}"
        ).repartition(num_tasks, "component")
        return map_partitions(partitioned.drop("component"), process_partition, schema)
