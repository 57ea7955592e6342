"""Local community detection by greedy seed expansion (after Clauset, 2005).

The ``leakage`` (conductance) of a vertex set is its cut size divided by its members' total degree. Each
community starts as a single seed and repeatedly adds the neighbour that minimises leakage, breaking ties by
smallest id, until leakage stops decreasing. Only the members and their neighbours are examined.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from coterie.kernels.blocks import Block
from coterie.kernels.groups import grow_community
from coterie.operators.components import Columns, Components
from coterie.operators.graph import Graph, edges_to_arcs, filter_valid_links
from coterie.operators.search import ShortestPathSearch
from coterie.operators.skew import hot_keys, salted_join, auto_salted_join
from coterie.operators.tallies import union_all
from coterie.scratch import (
    IterationScratch,
    materialize,
    materialize_with_stats,
    new_scratch_path,
)

_SEEDS_PER_BATCH = 1_024


def find_local_communities(graph: Graph) -> DataFrame:
    """Return every vertex's community as ``(seed, id, step, leakage)``, where ``step`` is the insertion order."""

    def grow_in_block(
        block: Block, seeds: np.ndarray, ids: pa.Array
    ) -> Iterator[Columns]:
        neighbours = [
            arcs.tolist() for arcs in np.split(block.target, block.first_arc[1:])
        ]
        for batch in np.split(
            seeds, range(_SEEDS_PER_BATCH, len(seeds), _SEEDS_PER_BATCH)
        ):
            members, leakages = zip(
                *(grow_community(neighbours, seed) for seed in batch.tolist())
            )
            sizes = list(map(len, members))
            yield {
                "seed": ids.take(np.repeat(batch, sizes)),
                "id": ids.take(np.concatenate(members)),
                "step": np.concatenate(list(map(np.arange, sizes))),
                "leakage": np.repeat(leakages, sizes),
            }

    components = Components(graph)
    communities = ShortestPathSearch(components).blocks.run(
        grow_in_block, "seed {id}, id {id}, step bigint, leakage double"
    )
    if not components.any_oversized:
        return communities
    oversized_graph = components.oversized_graph
    degrees = materialize(oversized_graph.degrees)

    def get_neighbours(members: DataFrame) -> DataFrame:
        return oversized_graph.join_vertices(
            oversized_graph.messages(members).drop("neighbour"), degrees, "id"
        )

    return communities.unionByName(_grow_by_joins(degrees, get_neighbours))


def find_user_community(links: DataFrame, user: str) -> DataFrame:
    """Compute the :func:`find_local_communities` rows for one ``user`` directly from ``(src, dst)`` links.

    No graph is built. A vertex's links are fetched and cached when it first becomes adjacent to a member, so a
    step that discovers no new vertices does not scan ``links``. Returns no rows for a user without links.
    """
    spark, path = links.sparkSession, new_scratch_path(links.sparkSession, "fetched")
    arcs = edges_to_arcs(filter_valid_links(links).selectExpr("src AS a", "dst AS b"))
    cached_arcs, hubs = arcs.limit(0), hot_keys(arcs, ["id"])

    def with_degree(df: DataFrame) -> DataFrame:
        nonlocal cached_arcs
        new_ids, stats = materialize_with_stats(
            df.select("id").join(cached_arcs.select("id").distinct(), "id", "left_anti")
        )
        if stats["count"]:
            salted_join(
                arcs, new_ids, ["id"], hubs, "left_semi"
            ).distinct().write.parquet(path, "append")
            cached_arcs = spark.read.schema(arcs.schema).parquet(path)
        return df.join(cached_arcs.groupBy("id").agg(count("*").alias("degree")), "id")

    def get_neighbours(member: DataFrame) -> DataFrame:
        return with_degree(
            cached_arcs.join(broadcast(member), "id").selectExpr(
                "seed", "neighbour AS id"
            )
        )

    return _grow_by_joins(
        with_degree(spark.range(1).select(lit(user).alias("id"))), get_neighbours
    )


def _grow_by_joins(
    seeds: DataFrame, get_neighbours: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Expand all ``seeds`` (``id, degree``), adding one member to each active community per iteration.

    ``get_neighbours`` maps ``(seed, id)`` rows to the ``(seed, id, degree)`` rows of their neighbours. It is
    called only on each seed's latest member; candidates from earlier iterations are retained.
    """
    spark, seen = seeds.sparkSession, []
    path = new_scratch_path(spark, "members")
    iterations = IterationScratch(spark)
    initial_columns = [
        "id AS seed",
        "id",
        "0L AS step",
        "degree AS cut",
        "degree AS volume",
    ]
    added, added_stats = materialize_with_stats(seeds.selectExpr(*initial_columns))
    added.write.parquet(path)
    while added_stats["count"]:
        with iterations.next():
            added_ids = added.select("seed", "id")
            updates = [
                added_ids.withColumn("joined", lit(True)),
                get_neighbours(added_ids).withColumn("links", lit(1)),
            ]
            aggs = map(
                expr,
                [
                    "max(degree) AS degree",
                    "sum(links) AS links",
                    "any(joined) AS joined",
                ],
            )
            discovered, stats = materialize_with_stats(
                union_all([*updates, *seen]).groupBy("seed", "id").agg(*aggs)
            )
            state = added.selectExpr(
                "seed", "step", "cut AS old_cut", "volume AS old_volume"
            )
            seen = [
                materialize(
                    auto_salted_join(
                        discovered, state, ["seed"], at_most=stats["count"]
                    )
                )
            ]
            added, added_stats = materialize_with_stats(
                _select_best_candidates(seen[0].filter("joined IS NULL"))
            )
        added.write.mode("append").parquet(path)
    members = spark.read.schema(added.schema).parquet(path)
    leakages = members.groupBy("seed").agg(expr("min(cut / volume) AS leakage"))
    return members.join(leakages, "seed").select("seed", "id", "step", "leakage")


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the candidate that most reduces each seed's leakage, given its ``degree`` and ``links`` to members."""
    candidates = candidates.selectExpr(
        "*", "old_cut + degree - 2 * links AS cut", "old_volume + degree AS volume"
    )
    improving = candidates.filter(
        f"{_fixed_point_ratio_sql('cut', 'volume')} < {_fixed_point_ratio_sql('old_cut', 'old_volume')}"
    )
    min_by_leakage = expr(
        f"min(struct({_fixed_point_ratio_sql('cut', 'volume')}, id, cut, volume)) AS best"
    )
    best = improving.groupBy("seed", "step").agg(min_by_leakage)
    return best.selectExpr(
        "seed", "best.id", "step + 1 AS step", "best.cut", "best.volume"
    )


def _fixed_point_ratio_sql(cut: str, volume: str) -> str:
    """Return SQL for ``cut / volume`` in 62-bit fixed point, which orders ratios exactly for volumes up to 2^31."""
    return f"array(({cut} << 31) div {volume}, ((({cut} << 31) % {volume}) << 31) div {volume})"
