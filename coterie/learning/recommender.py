"""Item-based top-N recommendation (Deshpande and Karypis, 2004).

The model stores each item's neighbours: the items that most often co-occur with it. Candidates are
generated from a user's existing items, so users are never scored against the whole catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from coterie.operators.memberships import Memberships
from coterie.operators.numbering import IdMapping
from coterie.operators.ordering import top_k_per_group
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.similarity import find_nearest_users
from coterie.operators.tastes import get_top_unseen_items
from coterie.scratch import materialize, materialize_with_stats

# Pseudocount added to each item's user count, to shrink the estimates for rare items.
SMOOTHING = 5


def _get_top_candidates(
    memberships: Memberships, users: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unseen items per user, from the first ``depth`` neighbours of each of their items.

    A neighbour is scored by the probability that a user of the source item also has it. Each neighbour list
    is joined to its users as a single row and only exploded afterwards.
    """
    model = neighbours.groupBy(col("user_id").alias("item_id"))
    model = model.agg(
        expr("sort_array(collect_list((place, other_id, shared))) AS entries")
    )
    model = memberships.items.join(model, "item_id", "left")
    model = materialize(
        model.selectExpr("item_id", "users", "entries.other_id", "entries.shared")
    )
    user_items = memberships.join_items(
        memberships.join_users(memberships.pairs, users), model
    )
    slice_exprs = [
        f"coalesce(slice({name}, 1, int(depth)), array()) AS {name}"
        for name in ("other_id", "shared")
    ]
    user_items = user_items.selectExpr("user_id", "item_id", "users", *slice_exprs)
    # One shuffle by user serves both aggregation and ranking, unless a user has too many lists for one task.
    user_items = (
        user_items.repartition("user_id")
        if memberships.frequent.heavy_users is None
        else user_items
    )
    seen_marker = "array(named_struct('other_id', item_id, 'shared', 0L))"
    candidates = user_items.selectExpr(
        "user_id",
        "users",
        f"inline(concat({seen_marker}, arrays_zip(other_id, shared)))",
    )
    candidates = candidates.groupBy("user_id", col("other_id").alias("item_id")).agg(
        expr(f"double(float(sum(shared / (users + {SMOOTHING})))) AS score"),
        expr("min(shared) > 0 AS is_new"),
    )
    return materialize(_rank_candidates(candidates.filter("is_new").drop("is_new"), k))


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, "user_id", [desc("score"), "item_id"], k)


def recommend(
    memberships: Memberships,
    k: int,
    min_items: int,
    num_neighbours: int = 20,
    min_common_users: int = 2,
) -> DataFrame:
    """Return ``(user_id, place, item_id, score)``: ``k`` unseen items per user with at least ``min_items`` items.

    Two items are neighbours if they share at least ``min_common_users`` users. Candidates come from the top
    ``num_neighbours`` of each item, and from further down the lists if that yields too few. The most popular
    items are used as a fallback, with negative scores, only once the neighbours are exhausted.
    """
    user_mapping, item_mapping = (
        IdMapping(memberships.rows.select(key).distinct())
        for key in ("user_id", "item_id")
    )
    recs = _compute_recommendations(
        memberships.numbered(user_mapping, item_mapping),
        k,
        min_items,
        num_neighbours,
        min_common_users,
    )
    recs = item_mapping.named(materialize(recs), "item_id", at_most=user_mapping.count)
    return user_mapping.named(recs, "user_id", at_most=k)


def _compute_recommendations(
    memberships: Memberships,
    k: int,
    min_items: int,
    num_neighbours: int,
    min_common_users: int,
) -> DataFrame:
    transposed = Memberships(
        memberships.pairs.selectExpr("item_id AS user_id", "user_id AS item_id")
    )
    neighbours = materialize(
        find_nearest_users(transposed, min_common_users, num_neighbours)
    )
    active_users = materialize(memberships.users.filter(col("items") >= min_items))
    recs = _get_top_candidates(
        memberships,
        active_users.withColumn("depth", lit(num_neighbours)),
        neighbours,
        k,
    )

    # A neighbour list as long as the user's item count plus k contains at least k unseen items.
    underfilled_users = active_users.join(
        recs.filter(col("place") == k), "user_id", "left_anti"
    )
    underfilled_users, user_stats = materialize_with_stats(
        underfilled_users.selectExpr("user_id", f"items + {k} AS depth"),
        depth="max(depth)",
    )
    if not user_stats["count"]:
        return recs.select("user_id", "place", "item_id", "score")
    retry_users = underfilled_users.filter(col("depth") > num_neighbours)
    retry_items = memberships.join_users(
        memberships.pairs, retry_users, "left_semi"
    ).selectExpr("item_id AS user_id")
    truncated_items = neighbours.filter(col("place") == num_neighbours).join(
        retry_items, "user_id", "left_semi"
    )
    truncated_items, item_stats = materialize_with_stats(
        truncated_items.select("user_id")
    )
    if item_stats["count"]:
        pairs = find_overlap_pairs(
            transposed, min_common_users, involving=truncated_items
        )
        entries = pairs.selectExpr(
            "stack(2, a, b, b, a) AS (user_id, other_id)", "shared"
        )
        entries = transposed.join_users(entries, truncated_items, "left_semi")
        entries = top_k_per_group(
            entries, "user_id", [desc("shared"), "other_id"], user_stats["depth"]
        )
        extended_neighbours = neighbours.unionByName(
            entries.filter(col("place") > num_neighbours)
        )
        retry_recs = _get_top_candidates(
            memberships, retry_users, extended_neighbours, k
        )
        recs = recs.join(retry_users, "user_id", "left_anti").unionByName(retry_recs)

    popular_items = memberships.items.selectExpr("item_id", "-1 / users AS score")
    merged = recs.unionByName(
        get_top_unseen_items(
            memberships, underfilled_users.select("user_id"), popular_items, "score", k
        )
    )
    merged = merged.groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    return _rank_candidates(merged, k).select("user_id", "place", "item_id", "score")
