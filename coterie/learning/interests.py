"""Predict a user attribute from linked users and users with businesses in common.

Known labels propagate over both relationship types (a weighted-vote relational classifier, Macskassy and
Provost, 2007). Votes are down-weighted by the number of users they reach, which limits the influence of hubs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.operators.numbering import IdMapping, encode_graph
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import materialize

# An explicit link is stronger evidence than a shared business.
LINK_WEIGHT = 2.0

# Pseudocount added to each business's customer count, to down-weight those with only one or two.
BUSINESS_SMOOTHING = 3


def predict_labels(
    known: DataFrame,
    wanted: DataFrame,
    graph: Graph,
    memberships: Memberships,
    hops: int = 2,
) -> DataFrame:
    """Return ``(id, predicted)`` for the ids in ``wanted``, using the ``(id, label)`` rows in ``known``.

    Users that no known label reaches fall back to the most frequent label, or null if ``known`` is empty.
    """
    known = materialize(known.select("id", "label"))
    id_mapping = IdMapping(
        union_all(
            [graph.arcs.select("id"), memberships.rows.selectExpr("user_id AS id")]
        ).distinct()
    )
    encoded = memberships.numbered(
        id_mapping, IdMapping(memberships.rows.select("item_id").distinct())
    )
    target_ids = materialize(
        id_mapping.table.join(wanted, "id", "left_semi").selectExpr("number AS id")
    )
    votes = _propagate_votes(
        id_mapping.numbered(known, "id"),
        target_ids,
        encode_graph(graph, id_mapping)[0],
        encoded,
        hops,
    )

    most_frequent = (
        known.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    predictions = votes.groupBy("id").agg(
        expr("min(struct(-float(vote), label)).label AS label")
    )
    predictions = id_mapping.named(predictions, "id", at_most=1)
    fallback = lit(most_frequent.label if most_frequent else None)
    return wanted.join(predictions, "id", "left").select(
        "id", coalesce("label", fallback).alias("predicted")
    )


def _propagate_votes(
    known: DataFrame,
    target_ids: DataFrame,
    graph: Graph,
    memberships: Memberships,
    hops: int,
) -> DataFrame:
    """Return ``(id, label, vote)`` after ``hops`` propagation steps, the last restricted to ``target_ids``."""
    known = materialize(known.withColumn("belief", lit(1.0)))
    degrees = materialize(graph.degrees)
    customer_counts = materialize(memberships.items)

    def compute_votes(
        beliefs: DataFrame, arcs: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        neighbour_votes = beliefs.join(degrees, "id").selectExpr(
            "id AS neighbour", "label", f"{LINK_WEIGHT} * belief / sqrt(degree) AS vote"
        )
        pair_beliefs = memberships.join_users(
            memberships.pairs, beliefs.withColumnRenamed("id", "user_id")
        )
        item_votes = pair_beliefs.groupBy("item_id", "label").agg(
            F.sum("belief").alias("belief")
        )
        item_votes = item_votes.join(customer_counts, "item_id").selectExpr(
            "item_id", "label", f"belief / (users + {BUSINESS_SMOOTHING}) AS vote"
        )
        link_votes = graph.join_vertices(arcs, neighbour_votes, "neighbour").select(
            "id", "label", "vote"
        )
        business_votes = memberships.join_items(pairs, item_votes)
        return sum_by_key(
            [link_votes, business_votes.selectExpr("user_id AS id", "label", "vote")],
            ["id", "label"],
        )

    beliefs = known
    for _ in range(hops - 1):
        belief_expr = "vote / (1 + sum(vote) OVER (PARTITION BY id)) AS belief"
        inferred = compute_votes(beliefs, graph.arcs, memberships.pairs).selectExpr(
            "id", "label", belief_expr
        )
        beliefs = materialize(known.union(inferred))
    arcs = graph.join_vertices(graph.arcs, target_ids, "id", "left_semi")
    pairs = memberships.join_users(
        memberships.pairs, target_ids.toDF("user_id"), "left_semi"
    )
    return compute_votes(beliefs, arcs, pairs)
