"""Soft community detection directly on user-item pairs, using latent Dirichlet allocation (LDA).

Each topic ("taste") is a distribution over items, and each user is a mixture of topics. Every iteration
recomputes a pair's topic responsibilities from all other pairs of its user and of its item (collapsed
variational inference; Asuncion et al., 2009).

The pairs are partitioned once into blocks of bounded size, where their responsibilities stay cached. An
iteration shuffles only the counts of users and items that span several blocks. Users in the same community
are co-located to keep that shuffle small; the partitioning does not affect the fitted model.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from coterie.kernels.mixtures import (
    answered,
    at_home,
    update_responsibilities,
    reported,
    slots_of,
    init_pair_state,
)
from coterie.operators.blockwise import Blocks, Held
from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.operators.propagation import propagate_labels
from coterie.operators.skew import auto_salted_join
from coterie.scratch import run_in_scratch_scope, materialize, materialize_with_stats
from coterie.settings import POPULAR_ITEM_ROWS, TASK_EDGES

# Dirichlet priors (pseudocounts per topic), which prevent overconfidence for users or items with few pairs.
USER_SMOOTHING = 0.05
ITEM_SMOOTHING = 0.01

# Approximate cost of a pair and its responsibilities, in edges, for sizing tasks.
_PAIR_WEIGHT = 4

# Rounds of label propagation used to co-locate users in the same community.
_PARTITIONING_ROUNDS = 13


class TasteModel:
    """An LDA model with ``tastes`` topics, fitted in ``iterations`` passes over the user-item pairs."""

    def __init__(self, memberships: Memberships, tastes: int, iterations: int):
        if tastes < 1:
            raise ValueError(f"the model needs at least one taste, not {tastes}")
        spark = memberships.rows.sparkSession
        self._names = [f"t{topic}" for topic in range(tastes)]
        blocks = self._blocks = Blocks.for_rows(
            spark, _PAIR_WEIGHT * memberships.frequent.row_count
        )
        self._slots = run_in_scratch_scope(
            spark, lambda: _slots(_assign_blocks(memberships, blocks.count), tastes)
        )
        self._item_count = self._homes("item").count()
        replicas = self._slots.filter("home IS NOT NULL").select(
            "block", "slot", "home", "home_slot"
        )
        replicas = self._dealt(replicas)
        pairs = self._first_parts()
        self._count(pairs)
        for _ in range(iterations):
            previous_pairs = pairs
            pairs = self._next_parts(pairs, replicas)
            self._count(pairs)
            previous_pairs.release()
        schema = ", ".join(
            ["block bigint", "slot bigint", *[f"{name} double" for name in self._names]]
        )
        counts = blocks.table(
            at_home, pairs, self._reports(pairs, replicas), replicas, schema=schema
        )
        self._counts = materialize(counts)
        pairs.release()

    def _dealt(self, df: DataFrame) -> Held:
        """Partition ``df`` by the block id in its first column."""
        return self._blocks.deal(
            df, lambda columns: (columns[0], columns[1:]), len(df.columns) - 1
        )

    def _first_parts(self) -> Held:
        rows = self._slots.selectExpr("block", "slot", "explode(items)", "first")
        num_topics = len(self._names)
        return self._blocks.keep(
            lambda _, pairs: init_pair_state(pairs, num_topics), self._dealt(rows)
        )

    def _next_parts(self, pairs: Held, replicas: Held) -> Held:
        partial_counts = self._reports(pairs, replicas)
        params = (self._totals, (USER_SMOOTHING, ITEM_SMOOTHING))
        responses = self._blocks.send(
            answered, pairs, partial_counts, width=1 + len(self._names)
        )
        return self._blocks.keep(
            lambda _, *inputs: update_responsibilities(*inputs, *params),
            pairs,
            partial_counts,
            responses,
        )

    def _reports(self, pairs: Held, replicas: Held) -> Held:
        return self._blocks.send(reported, pairs, replicas, width=3 + len(self._names))

    def _count(self, pairs: Held) -> None:
        sums = self._blocks.total(
            lambda _, state: state["parts"].sum(axis=1, dtype=np.float64), pairs
        )
        self._totals = sums + ITEM_SMOOTHING * self._item_count

    def _homes(self, side: str) -> DataFrame:
        return self._slots.filter(f"home IS NULL AND {side}_id IS NOT NULL")

    def _side(self, side: str) -> DataFrame:
        counts = self._homes(side).join(self._counts, ["block", "slot"])
        return counts.selectExpr(
            f"{side}_id", *[f"{name} AS {name}_{side}" for name in self._names]
        )

    def _total(self, name: str) -> str:
        return f"{float(self._totals[self._names.index(name)]) or 1}D"

    @property
    def users(self) -> DataFrame:
        """``(user_id, mixture)``: each user's topic weights, which sum to 1."""
        smoothed = [f"({name}_user + {USER_SMOOTHING}D)" for name in self._names]
        counts = self._side("user").withColumn("total", expr(" + ".join(smoothed)))
        weights = ", ".join(f"{count} / total" for count in smoothed)
        return counts.selectExpr("user_id", f"array({weights}) AS mixture")

    @property
    def items(self) -> DataFrame:
        """``(item_id, chances)``: each item's probability under each topic."""
        probabilities = [
            f"({name}_item + {ITEM_SMOOTHING}D) / {self._total(name)}"
            for name in self._names
        ]
        return self._side("item").selectExpr(
            "item_id", f"array({', '.join(probabilities)}) AS chances"
        )


def _assign_blocks(memberships: Memberships, num_blocks: int) -> DataFrame:
    """Return ``(block, user_id, item_id)`` for every row. Only heavy users span multiple blocks."""
    rows = memberships.rows.select("user_id", "item_id")
    if num_blocks == 1:
        return rows.selectExpr("0L AS block", "*")
    heavy_users = memberships.frequent.heavy_users
    regular_rows = memberships.without_heavy_users(rows)
    clusters = _cluster_users(
        memberships.with_popularity(regular_rows).filter("code IS NULL")
    )
    assigned = regular_rows.join(
        clusters, _hash_vertex_id("user_id") == col("id"), "left"
    )
    assigned = assigned.selectExpr(
        "coalesce(circle, xxhash64(user_id)) AS circle", *rows.columns
    )
    if heavy_users is not None:
        heavy_rows = rows.join(broadcast(heavy_users), "user_id", "left_semi")
        assigned = assigned.union(heavy_rows.select(xxhash64("item_id"), *rows.columns))
    return assigned.selectExpr(f"pmod(circle, {num_blocks}) AS block", *rows.columns)


def _hash_vertex_id(column: str) -> Column:
    """Hash an id to a 31-bit integer. Collisions are harmless: they only put two ids in the same block."""
    return pmod(xxhash64(column), lit(2**31))


def _cluster_users(df: DataFrame) -> DataFrame:
    """Return ``(id, circle)``: the communities of user vertices, split into chunks of a quarter of a block."""
    spark = df.sparkSession
    edges = df.select(
        _hash_vertex_id("user_id").alias("a"),
        (_hash_vertex_id("item_id") + 2**31).alias("b"),
    )
    edges = (
        edges.repartition("a")
        .distinct()
        .selectExpr("*", "count(*) OVER (PARTITION BY a) AS pairs")
    )
    # Exclude users with very many items: like popular items, they would merge all communities.
    graph = Graph(edges.filter(col("pairs") <= POPULAR_ITEM_ROWS.of(spark)))
    users = graph.edges.selectExpr("a AS id", "pairs").distinct()
    users, stats = materialize_with_stats(
        users.join(propagate_labels(graph, _PARTITIONING_ROUNDS), "id")
    )
    num_chunks = expr(
        f"ceil(sum(pairs) * {4 * _PAIR_WEIGHT} / {TASK_EDGES.of(spark)}) AS pieces"
    )
    users = auto_salted_join(
        users, users.groupBy("label").agg(num_chunks), ["label"], at_most=stats["count"]
    )
    return users.selectExpr("id", "xxhash64(label, id % pieces) AS circle")


def _slots(assigned: DataFrame, num_topics: int) -> DataFrame:
    """Assign slots to each block's users and items. ``home`` is null in the block with most of their pairs.

    Similar users tend to have the same MinHash, and therefore the same initial topic (``first``).
    """
    types = dict(assigned.dtypes)
    schema = (
        f"user_id {types['user_id']}, pairs bigint, lowest bigint, items array<int>,"
        f" item_id {types['item_id']}, block bigint, slot bigint"
    )
    hashed = assigned.repartition("block").withColumn("hashed", xxhash64("item_id"))
    entity_window = "OVER (PARTITION BY user_id, item_id)"
    slots = (
        hashed.groupBy("block")
        .applyInArrow(slots_of, schema)
        .selectExpr(
            "*",
            f"max(struct(pairs, block, slot)) {entity_window} AS most",
            f"pmod(min(lowest) {entity_window}, {num_topics}) AS first",
        )
    )
    return slots.selectExpr(
        "* EXCEPT (pairs, lowest, most)",
        "nullif(most.block, block) AS home",
        "IF(most.block = block, NULL, most.slot) AS home_slot",
    )
