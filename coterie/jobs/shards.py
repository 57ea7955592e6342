"""Sharded graph storage, updated incrementally when links are added or the shard count changes.

Each shard is a ``shard=<number>`` partition of the vertex and edge tables, and can be read independently.
Each edge is stored as ``(a, b, shard_a, shard_b)`` in the shards of both its endpoints.
"""

from pyspark.sql import DataFrame

from coterie.jobs.loading import overwrite_table
from coterie.operators.graph import Graph, links_to_edges
from coterie.operators.sharding import assign_balanced_shards, rebalance_shards
from coterie.scratch import materialize
from coterie.sources.paths import validate_output_paths

_VERTEX_SCHEMA = "id string, shard int"
_EDGE_SCHEMA = "a string, b string, shard_a int, shard_b int, shard int"


def partition_and_write_shards(
    graph: Graph, num_shards: int, vertex_path: str, edge_path: str
) -> DataFrame:
    """Write a graph as balanced shards with a small edge cut, and return the ``(id, shard)`` table."""
    validate_output_paths(graph.spark, [vertex_path, edge_path])
    return write_assigned_shards(
        graph, assign_balanced_shards(graph, num_shards), vertex_path, edge_path
    )


def write_assigned_shards(
    graph: Graph, assignments: DataFrame, vertex_path: str, edge_path: str
) -> DataFrame:
    """Write a graph partitioned by the given ``(id, shard)`` assignments. Both tables are overwritten."""
    validate_output_paths(graph.spark, [vertex_path, edge_path])
    overwrite_table(
        _assign_edges_to_shards(graph, assignments).hint("rebalance", "shard"),
        edge_path,
        "shard",
    )
    return overwrite_table(assignments.hint("rebalance", "shard"), vertex_path, "shard")


def update_shards(
    links: DataFrame, num_shards: int, vertex_path: str, edge_path: str
) -> DataFrame:
    """Add ``(src, dst)`` links to the stored graph and rebalance to ``num_shards``, moving the fewest vertices.

    Returns ``(id, old_shard, shard)``, with a null ``old_shard`` for new vertices. Only changed shards are written,
    so a rerun writes nothing. Vertices are written last, so a run interrupted before then can be safely retried.
    """
    spark = links.sparkSession
    validate_output_paths(spark, [vertex_path, edge_path])
    old_assignments = materialize(
        spark.read.schema(_VERTEX_SCHEMA).parquet(vertex_path)
    )
    old_edges = spark.read.schema(_EDGE_SCHEMA).parquet(edge_path)
    graph = Graph(old_edges.select("a", "b").union(links_to_edges(links)).distinct())
    assignments = rebalance_shards(graph, old_assignments, num_shards)
    _overwrite_changed_shards(
        materialize(_assign_edges_to_shards(graph, assignments)), old_edges, edge_path
    )
    _overwrite_changed_shards(assignments, old_assignments, vertex_path)
    return old_assignments.withColumnRenamed("shard", "old_shard").join(
        assignments, "id", "right"
    )


def _assign_edges_to_shards(graph: Graph, assignments: DataFrame) -> DataFrame:
    return graph.with_ends(assignments).selectExpr(
        "a",
        "b",
        "shard_a",
        "shard_b",
        "explode(array_distinct(array(shard_a, shard_b))) AS shard",
    )


def _overwrite_changed_shards(
    new_df: DataFrame, existing_df: DataFrame, path: str
) -> None:
    """Overwrite shards where ``new_df`` differs from ``existing_df``, committing once all are written."""

    def collect_shard_ids(df: DataFrame) -> set[int]:
        return {row.shard for row in df.select("shard").distinct().collect()}

    changed = collect_shard_ids(
        new_df.unionByName(existing_df)
        .groupBy(existing_df.columns)
        .count()
        .filter("count = 1")
    )
    emptied = changed - collect_shard_ids(new_df)
    if changed - emptied:
        writer = (
            new_df.filter(new_df["shard"].isin(changed))
            .hint("rebalance", "shard")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", "shard"
        )
    for shard in emptied:
        new_df.drop("shard").limit(0).write.parquet(
            f"{path}/shard={shard}", "overwrite"
        )
