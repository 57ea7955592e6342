"""User similarity: the similarity graph, Jaccard similarity, nearest neighbours and shared items."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, size, sort_array

from coterie.operators.graph import Graph, rename_for_endpoint
from coterie.operators.memberships import Memberships
from coterie.operators.ordering import top_k_per_group
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.skew import hot_keys, salted_join
from coterie.operators.tallies import sum_by_key
from coterie.scratch import materialize, materialize_with_stats


def build_similarity_graph(memberships: Memberships, threshold: int) -> Graph:
    """Build the graph linking users who share at least ``threshold`` items, excluding isolated users."""
    return Graph(find_overlap_pairs(memberships, threshold).select("a", "b"))


def compute_min_overlap(jaccard: float, min_items: int) -> int:
    """Return the minimum overlap that two users with at least ``min_items`` items need to reach ``jaccard``."""
    if not 0 < jaccard <= 1:
        raise ValueError(f"a Jaccard bound must lie in (0, 1], not {jaccard!r}")
    return max(1, math.ceil(round(2 * min_items * jaccard / (1 + jaccard), 9)))


def find_jaccard_pairs(
    memberships: Memberships, min_jaccard: float, min_items: int = 1
) -> DataFrame:
    """Return ``(a, b, shared, jaccard)`` for user pairs with a similarity of at least ``min_jaccard``.

    Both users must have at least ``min_items`` items.
    """
    threshold = compute_min_overlap(min_jaccard, min_items)
    pairs = find_overlap_pairs(memberships, threshold, min_jaccard=min_jaccard)
    return pairs.filter(f"least(size_a, size_b) >= {min_items}").selectExpr(
        "a", "b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
    )


def find_nearest_users(memberships: Memberships, threshold: int, k: int) -> DataFrame:
    """Return ``(user_id, place, other_id, shared)`` for each user's top ``k`` neighbours by shared items.

    Ties go to the smaller id. Among users with identical popular items, only the first ``k + 1`` can
    therefore rank on those items alone. The rest are paired with each other only if they also share
    a rare item.
    """
    redundant_users = _find_redundant_users(memberships, threshold, k + 1)
    if redundant_users is None:
        pairs = find_overlap_pairs(memberships, threshold)
    else:
        retained_users = materialize(
            memberships.users.join(redundant_users, "user_id", "left_anti")
        )
        rare_memberships = memberships.with_popularity(
            memberships.restricted(redundant_users).pairs
        ).filter("code IS NULL")
        rare_item_pairs = materialize(
            find_overlap_pairs(
                Memberships(rare_memberships.select("user_id", "item_id")), 1
            )
        )
        redundant_user_pairs = count_shared_items(memberships, rare_item_pairs).filter(
            col("shared") >= threshold
        )
        pairs = (
            find_overlap_pairs(memberships, threshold, involving=retained_users)
            .select(*redundant_user_pairs.columns)
            .union(redundant_user_pairs)
        )
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (user_id, other_id)", "shared"
    )
    nearest = top_k_per_group(
        directed_pairs, "user_id", [desc("shared"), "other_id"], k
    )
    return nearest.select("user_id", "place", "other_id", "shared")


def _find_redundant_users(
    memberships: Memberships, threshold: int, keep_per_group: int
) -> DataFrame | None:
    """Group users by their set of popular items and return those beyond the ``keep_per_group`` smallest ids.

    Only users with at least ``threshold`` popular items are considered. Returns None if there are no
    redundant users, or if the groups produce no more pairs than there are input rows, since pruning
    costs several passes over all rows.
    """
    if memberships.frequent.popular_count < threshold:
        return None
    rows = memberships.with_popularity(
        memberships.without_heavy_users(memberships.rows)
    )
    codes = sort_array(collect_set("code")).alias("codes")
    users = rows.filter("code IS NOT NULL").groupBy("user_id").agg(codes)
    users = materialize(users.filter(size("codes") >= threshold))
    pair_count = (
        users.groupBy("codes")
        .count()
        .selectExpr("sum(count * (count - 1D) / 2)")
        .first()[0]
    )
    if (pair_count or 0) <= memberships.frequent.row_count:
        return None
    retained_users = top_k_per_group(users, "codes", ["user_id"], keep_per_group)
    redundant_users, stats = materialize_with_stats(
        users.join(retained_users, "user_id", "left_anti").select("user_id")
    )
    return redundant_users if stats["count"] else None


def find_shared_items(memberships: Memberships, pairs: DataFrame) -> DataFrame:
    """Expand ``pairs`` (``a, b, size_a, size_b``) to one row per ``item_id`` that both users have.

    Candidates come from the user with fewer items, which avoids replicating a heavy user's items.
    Any extra membership column ``x`` is returned as ``x_smaller`` and ``x_larger``.
    """
    oriented_pairs = pairs.selectExpr(
        "*",
        "IF(size_a <= size_b, a, b) AS smaller",
        "IF(size_a <= size_b, b, a) AS larger",
    )
    smaller_user_items, larger_user_items = (
        rename_for_endpoint(memberships.pairs, endpoint, "user_id").withColumnRenamed(
            f"item_id_{endpoint}", "item_id"
        )
        for endpoint in ("smaller", "larger")
    )
    candidates = memberships.join_users(
        smaller_user_items, oriented_pairs, on="smaller"
    )
    # Each (user, item) key has one row per paired user with that item, so only hot items can cause skew.
    join_keys = ["larger", "item_id"]
    skewed_keys = (
        None
        if memberships.frequent.hot_items is None
        else hot_keys(candidates, join_keys)
    )
    return salted_join(candidates, larger_user_items, join_keys, skewed_keys).drop(
        "smaller", "larger"
    )


def count_shared_items(memberships: Memberships, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, shared)`` for the given ``(a, b)`` pairs, including those with no shared items."""
    memberships = memberships.restricted(
        pairs.selectExpr("explode(array(a, b)) AS user_id")
    )
    user_sizes = memberships.users.withColumnRenamed("items", "size")
    sized_pairs = pairs.select("a", "b")
    for endpoint in ("a", "b"):
        sized_pairs = memberships.join_users(
            sized_pairs,
            rename_for_endpoint(user_sizes, endpoint, "user_id"),
            on=endpoint,
        )
    shared_items = find_shared_items(memberships, sized_pairs).selectExpr(
        "a", "b", "1L AS shared"
    )
    return sum_by_key([pairs.select("a", "b"), shared_items], ["a", "b"])


def find_timestamped_similar_pairs(
    memberships: Memberships, threshold: int, involving: DataFrame | None = None
) -> DataFrame:
    """Return ``(a, b, shared, similar_since)`` for the pairs from :func:`find_overlap_pairs`.

    ``similar_since`` is when the pair reached ``threshold`` shared items. The memberships must have a
    ``since`` column; an item counts as shared from the later of the two users' timestamps.
    """
    pairs = find_overlap_pairs(memberships, threshold, involving=involving, timed=True)
    # Missing timestamps are treated as the earliest.
    threshold_time_expr = (
        f"get(sort_array(times), int({threshold - 1} - (shared - size(times))))"
    )
    return pairs.selectExpr(
        "a", "b", "shared", f"{threshold_time_expr} AS similar_since"
    )
