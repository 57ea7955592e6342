"""Long-running jobs that checkpoint to a directory so that an interrupted run can be resumed.

Each run directory is tied to one graph: the first run saves it, and later runs reuse that copy. A
checkpoint is complete only once its write has committed; incomplete checkpoints are recomputed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from coterie.operators.betweenness import aggregate_edge_betweenness
from coterie.operators.components import Components
from coterie.operators.graph import Graph
from coterie.operators.propagation import (
    DEFAULT_ROUNDS,
    compute_first_round_labels,
    compute_next_round_labels,
)
from coterie.operators.search import ShortestPathSearch
from coterie.operators.tallies import sum_by_key
from coterie.sources.paths import list_committed_folders


def _load_or_build_graph(
    spark: SparkSession, run_path: str, build_edges: Callable[[], DataFrame]
) -> Graph:
    if "edges" not in list_committed_folders(spark, run_path):
        build_edges().select("a", "b").write.mode("overwrite").parquet(
            f"{run_path}/edges"
        )
    return Graph(spark.read.parquet(f"{run_path}/edges"))


def resume_label_propagation(
    spark: SparkSession,
    run_path: str,
    build_edges: Callable[[], DataFrame],
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Resume label propagation from the latest checkpoint and return ``(id, label)`` after ``rounds``.

    Each round is checkpointed by number. ``build_edges`` is called only if the graph has not been saved.
    """
    graph = _load_or_build_graph(spark, run_path, build_edges)
    reader = spark.read.schema(compute_first_round_labels(graph).schema)
    committed = list_committed_folders(spark, run_path)
    last_round = max(
        (n for n in range(1, rounds + 1) if f"round-{n}" in committed), default=0
    )
    for round_num in range(last_round + 1, rounds + 1):
        if round_num == 1:
            labels = compute_first_round_labels(graph)
        else:
            labels = compute_next_round_labels(
                graph, reader.parquet(f"{run_path}/round-{round_num - 1}")
            )
        labels.write.mode("overwrite").parquet(f"{run_path}/round-{round_num}")
    return reader.parquet(f"{run_path}/round-{rounds}")


def resume_betweenness(
    spark: SparkSession,
    run_path: str,
    build_edges: Callable[[], DataFrame],
    batches: int,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Compute betweenness in ``batches`` of root vertices, processing at most ``stop_after`` batches per run.

    Roots are hash-partitioned by id, so each is counted exactly once regardless of where a run stops. Once
    all batches are complete, writes ``(a, b, betweenness)`` to the ``betweenness`` subdirectory and returns
    it. Otherwise returns None.
    """
    if batches < 1:
        raise ValueError(f"the roots need at least one batch, not {batches}")
    committed = list_committed_folders(spark, run_path)
    batch_names = [f"roots-{batch_id}-of-{batches}" for batch_id in range(batches)]
    pending_batches = [
        batch_id for batch_id, name in enumerate(batch_names) if name not in committed
    ]
    if pending_batches[:stop_after]:
        components = Components(_load_or_build_graph(spark, run_path, build_edges))
        for batch_id in pending_batches[:stop_after]:
            roots = components.labels.filter(
                pmod(F.hash("id"), lit(batches)) == batch_id
            )
            contributions = (
                ShortestPathSearch(components, roots.select("id"))
                .shares()
                .drop("squares")
            )
            partial_sums = sum_by_key([contributions], ["child", "parent"])
            partial_sums.write.mode("overwrite").parquet(
                f"{run_path}/{batch_names[batch_id]}"
            )
    if pending_batches[:stop_after] != pending_batches:
        return None
    scores = aggregate_edge_betweenness(
        spark.read.parquet(*[f"{run_path}/{name}" for name in batch_names])
    )
    if "betweenness" not in committed:
        scores.write.mode("overwrite").parquet(f"{run_path}/betweenness")
    return spark.read.schema(scores.schema).parquet(f"{run_path}/betweenness")
