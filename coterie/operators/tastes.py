"""Community preferences: top items, category lift and item recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from coterie.operators.memberships import Memberships
from coterie.operators.ordering import with_running_totals, top_k_per_group
from coterie.operators.partition import Partition
from coterie.operators.skew import auto_salted_join
from coterie.scratch import materialize_with_stats

# Ranked lists are joined to users in pages of this many items.
_PAGE_SIZE = 32


def _count_members_per_item(
    partition: Partition, memberships: Memberships
) -> DataFrame:
    """Return ``(label, item_id, members)``, counting the members of each community who have each item."""
    labelled_memberships = memberships.join_users(
        memberships.pairs, partition.labels.toDF("user_id", "label")
    )
    return labelled_memberships.groupBy("label", "item_id").agg(
        count("*").alias("members")
    )


def get_top_items(partition: Partition, memberships: Memberships, k: int) -> DataFrame:
    """Return ``(label, place, item_id, members, coverage)`` for each community's top ``k`` items by member count."""
    sort_order = [desc("members"), "item_id"]
    top_items = top_k_per_group(
        _count_members_per_item(partition, memberships), "label", sort_order, k
    )
    return top_items.join(partition.sizes, "label").selectExpr(
        "label", "place", "item_id", "members", "members / size AS coverage"
    )


def compute_category_lift(
    partition: Partition, memberships: Memberships, catalogue: DataFrame
) -> DataFrame:
    """Return ``(label, category, memberships, share, lift)`` for an ``(item_id, categories)`` catalogue.

    ``share`` is the fraction of the community's memberships in the category, and ``lift`` is its ratio
    to the same share over all vertices.
    """
    item_counts, item_stats = materialize_with_stats(
        _count_members_per_item(partition, memberships),
        total="coalesce(sum(members), 0)",
    )
    item_categories = memberships.join_items(item_counts, catalogue).selectExpr(
        "label", "members", "explode(array_distinct(categories)) AS category"
    )
    category_counts, category_stats = materialize_with_stats(
        item_categories.filter("category <> ''")
        .groupBy("label", "category")
        .agg(F.sum("members").alias("memberships"))
    )
    category_totals = category_counts.groupBy("category").agg(
        F.sum("memberships").alias("in_category")
    )
    community_totals = item_counts.groupBy("label").agg(
        F.sum("members").alias("in_community")
    )
    category_counts = auto_salted_join(
        category_counts, category_totals, ["category"], at_most=category_stats["count"]
    )
    return partition.join_communities(category_counts, community_totals).selectExpr(
        "label",
        "category",
        "memberships",
        "memberships / in_community AS share",
        f"memberships / in_community / (in_category / {item_stats['total']}) AS lift",
    )


def recommend_community_items(
    partition: Partition, memberships: Memberships, k: int, min_members: int
) -> DataFrame:
    """Return ``(user_id, place, item_id, members)`` for each user's top ``k`` unseen items in their community."""
    candidate_items = _count_members_per_item(partition, memberships).filter(
        col("members") >= min_members
    )
    users = partition.labels.toDF("user_id", "label")
    return get_top_unseen_items(
        memberships, users, candidate_items, "members", k, by=["label"]
    )


def get_top_unseen_items(
    memberships: Memberships,
    users: DataFrame,
    scored_items: DataFrame,
    score_column: str,
    k: int,
    by: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Return ``(user_id, place, item_id, <score_column>)`` for the top ``k`` items each user does not have.

    ``by`` lists the join keys between ``users`` and ``scored_items``; if empty, one global ranking is used.
    A user with n items only needs the top n + k candidates, which avoids joining users to the full ranking.
    """
    ranked_items = with_running_totals(
        scored_items, [desc(score_column), "item_id"], {"rank": lit(1)}, by
    )
    user_pages, stats = materialize_with_stats(
        users.join(memberships.users, "user_id").selectExpr(
            "user_id",
            *by,
            f"items + {k} AS needed",
            f"explode(sequence(0L, (items + {k}) div {_PAGE_SIZE})) AS page",
        )
    )
    paged_items = ranked_items.withColumn("page", expr(f"rank div {_PAGE_SIZE}"))
    candidates = auto_salted_join(
        user_pages, paged_items, [*by, "page"], at_most=stats["count"]
    ).filter("rank <= needed")
    unseen_items = candidates.join(
        memberships.pairs, ["user_id", "item_id"], "left_anti"
    )
    return top_k_per_group(unseen_items, "user_id", ["rank"], k).select(
        "user_id", "place", "item_id", score_column
    )
