"""Find groups of users who share the same items by mining closed frequent itemsets from memberships.

The algorithm is prefix-preserving closure extension (Uno, Kiyomi and Arimura, 2004). Items are encoded in
ascending order of frequency. A *branch* holds the users who have every item in its ``path``, whose last item is
the *pivot*. Their common items form the branch's closed itemset, unless one of them precedes the pivot, in which
case another branch finds that itemset. Each later item then starts a new branch. Every group is therefore
found exactly once, under its rarest item, without comparing users pairwise.

A branch that fits in one task is mined to completion there. A larger one, such as the branch of a few popular
items, has its closure computed and is split into sub-branches using joins.
"""

import math
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from coterie.kernels.groups import mine_closed_itemsets
from coterie.operators.memberships import Memberships
from coterie.operators.numbering import build_surrogate_key_fn
from coterie.operators.ordering import top_k_per_group, with_row_number
from coterie.operators.skew import (
    salted_join_by_count,
    hot_keys,
    apply_bloom_filter,
    auto_salted_join,
    with_shard_counts,
)
from coterie.operators.tallies import union_all
from coterie.scratch import materialize, materialize_with_stats
from coterie.settings import LIST_ITEMS, TASK_EDGES

# Small branches are mined in buckets of roughly this many item list entries.
_ENTRIES_PER_BUCKET = 200_000

# Per-user columns carried through every branch.
_USER_COLUMNS = ["is_heavy", "is_involved", "user_id"]


def find_lockstep_groups(
    memberships: Memberships,
    min_users: int,
    min_items: int,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Return ``(members, items)`` as sorted arrays: each closed itemset and all the users who have it.

    Includes every group with at least ``min_users`` users and ``min_items`` items. Groups may overlap.
    If ``involving`` (``user_id``) is given, only those users' groups are returned and other branches are pruned.
    """
    if min(min_users, min_items) < 1:
        raise ValueError("a group has at least one user and one item")
    return _mine_groups(
        memberships,
        min_users,
        min_items,
        LIST_ITEMS.of(memberships.rows.sparkSession),
        involving,
    )


def with_formation_times(
    groups: DataFrame, memberships: Memberships, min_users: int
) -> DataFrame:
    """Add ``group_id`` (a hash of the items) and the ``formed_at`` and ``grown_at`` times to ``groups``.

    The ``since`` column of ``memberships`` records when a user acquired an item. A member joins on acquiring the
    last of the group's items. ``formed_at`` is when ``min_users`` members had joined, and ``grown_at`` when all had.
    """
    keyed_groups = materialize(
        groups.withColumn("group", monotonically_increasing_id())
    )
    join_times = materialize(_get_member_join_times(keyed_groups, memberships.rows))
    earliest_joins = top_k_per_group(
        join_times, "group", ["since"], min_users
    ).withColumnRenamed("since", "founded")
    times = union_all([earliest_joins, join_times]).groupBy("group")
    times = times.agg(
        F.max("founded").alias("formed_at"), F.max("since").alias("grown_at")
    )
    group_id = sha2(to_json("items"), 256).alias("group_id")
    return keyed_groups.join(times, "group").select(
        group_id, *groups.columns, "formed_at", "grown_at"
    )


def _get_member_join_times(groups: DataFrame, user_items: DataFrame) -> DataFrame:
    """Return ``(group, since)`` per member. A group's items are shuffled as an array and exploded afterwards."""
    to_key = build_surrogate_key_fn(user_items.select("item_id"))
    members = groups.withColumn("items", transform("items", to_key))
    members = members.selectExpr("group", "explode(members) AS user_id", "items")
    df = union_all(
        [
            members,
            user_items.select(
                "user_id", array(to_key(col("item_id"))).alias("items"), "since"
            ),
        ]
    )
    partition_keys = ["user_id"]
    if (hot_users := hot_keys(df, partition_keys)) is not None:
        shard_sql = "pmod(xxhash64(item), _shards)"
        partition_keys = ["user_id", "shard"]
        shards = expr(f"explode(array_distinct(transform(items, item -> {shard_sql})))")
        df = with_shard_counts(df, hot_users).withColumn("shard", shards)
        df = df.withColumn("items", expr(f"filter(items, item -> {shard_sql} = shard)"))
    df = df.repartition(*partition_keys).selectExpr(
        *partition_keys, "group", "since", "explode(items) AS item"
    )
    df = df.withColumn(
        "since", F.max("since").over(Window.partitionBy(*partition_keys, "item"))
    )
    by_member = df.filter(col("group").isNotNull()).groupBy("group", "user_id")
    return by_member.agg(F.max("since").alias("since")).drop("user_id")


def _mine_groups(
    memberships: Memberships,
    min_users: int,
    min_items: int,
    max_list_items: int,
    involving: DataFrame | None,
) -> DataFrame:
    """Mine the groups, treating users with more than ``max_list_items`` items as *heavy*.

    A heavy user's item list is too long to replicate to the branch of each of its items. In groups with a
    light user, only the light users' items matter. Groups of only heavy users are mined with users and items
    transposed, since each item's list of heavy users is short.
    """
    # Duplicate rows inflate an item's frequency, which only affects the search order.
    frequent_items = (
        memberships.rows.groupBy("item_id").count().filter(col("count") >= min_users)
    )
    item_codes = with_row_number(
        materialize(frequent_items), ["count", "item_id"], "code"
    ).drop("count")
    list_shards = materialize(_encode_item_lists(memberships, item_codes))
    users = (
        list_shards.groupBy("user_id")
        .agg(F.sum(size("codes")).alias("items"))
        .filter(f"items >= {min_items}")
    )
    users = users.selectExpr("user_id", f"items > {max_list_items} AS is_heavy")
    if involving is None:
        users = users.withColumn("is_involved", lit(True))
    else:
        involved_users = involving.selectExpr(
            "user_id", "true AS is_involved"
        ).distinct()
        users = users.join(involved_users, "user_id", "left").fillna(False)
    users, stats = materialize_with_stats(
        users, heavy="count_if(is_heavy)", sought="any(is_heavy AND is_involved)"
    )
    list_shards = memberships.join_users(list_shards, users)

    merged_items = sort_array(flatten(collect_list("codes"))).alias("items")
    item_lists = (
        list_shards.filter("NOT is_heavy").groupBy(*_USER_COLUMNS).agg(merged_items)
    )
    branches = _expand_branches(
        materialize(item_lists).selectExpr("*", "array() AS closed", "0 AS pivot"),
        min_items,
    )
    if stats["heavy"]:
        heavy_user_items = materialize(
            list_shards.filter("is_heavy").selectExpr(
                *_USER_COLUMNS, "explode(codes) AS code"
            )
        )
        branches = branches.unionByName(
            materialize(_project_heavy_users(heavy_user_items, branches))
        )
    groups = materialize(_search(branches, min_users, min_items))
    if stats["heavy"] >= min_users and stats["sought"]:
        transposed = Memberships(
            heavy_user_items.selectExpr("user_id AS item_id", "code AS user_id")
        )
        heavy_groups = _mine_groups(
            transposed, min_items, min_users, 2 * max_list_items, None
        ).toDF("closed", "members")
        heavy_groups = (
            heavy_groups
            if involving is None
            else _filter_groups_by_members(heavy_groups, involving)
        )
        groups = groups.unionByName(heavy_groups.join(groups, "closed", "left_anti"))
    return _decode_item_ids(groups, item_codes)


def _encode_item_lists(memberships: Memberships, item_codes: DataFrame) -> DataFrame:
    """Return each user's distinct item codes as ``(user_id, codes)``, sharding lists too large for one task."""
    df = memberships.join_items(
        memberships.rows.select("user_id", "item_id"), item_codes
    )
    df = with_shard_counts(df, memberships.frequent.heavy_users)
    df = df.selectExpr("user_id", "code", "pmod(xxhash64(code), _shards) AS shard")
    by_shard = df.repartition("user_id", "shard").groupBy("user_id", "shard")
    return by_shard.agg(collect_set("code").alias("codes")).drop("shard")


def _filter_groups_by_members(groups: DataFrame, users: DataFrame) -> DataFrame:
    groups, stats = materialize_with_stats(
        groups.withColumn("group", monotonically_increasing_id())
    )
    members = groups.selectExpr("group", "explode(members) AS user_id")
    members = auto_salted_join(members, users, ["user_id"], "left_semi", stats["count"])
    return groups.join(members.select("group").distinct(), "group").drop("group")


def _collect_sorted_list(column: str, alias: str) -> Column:
    return sort_array(collect_list(column)).alias(alias)


def _expand_branches(item_lists: DataFrame, min_items: int) -> DataFrame:
    """Replicate each list to every branch where it can still reach ``min_items``: ``(path, <user columns>, items)``."""
    prefix_length = f"size(items) - greatest({min_items - 1} - size(closed), 0)"
    pivots_sql = f"explode(filter(slice(items, 1, greatest({prefix_length}, 0)), code -> code > pivot)) AS code"
    branches = item_lists.selectExpr("*", pivots_sql)
    return branches.selectExpr(
        "concat(closed, array(code)) AS path", *_USER_COLUMNS, "items"
    )


def _project_heavy_users(
    heavy_user_items: DataFrame, light_branches: DataFrame
) -> DataFrame:
    """Build the top-level branch rows of heavy users, keeping only items that light users in the branch have."""
    heavy_branches = heavy_user_items.selectExpr("array(code) AS path", *_USER_COLUMNS)
    shared_branches = apply_bloom_filter(
        light_branches, "path", heavy_branches.select("path")
    )
    branch_items = materialize(
        shared_branches.selectExpr("path", "explode(items) AS code").distinct()
    )
    candidates = materialize(auto_salted_join(branch_items, heavy_branches, ["path"]))
    matched = auto_salted_join(
        candidates, heavy_user_items, ["user_id", "code"], "left_semi"
    )
    return matched.groupBy("path", *_USER_COLUMNS).agg(
        _collect_sorted_list("code", "items")
    )


def _search(branches: DataFrame, min_users: int, min_items: int) -> DataFrame:
    """Mine ``branches`` and their descendants for ``(closed, members)`` groups with a light and an involved user."""
    is_large = f"entries > {TASK_EDGES.of(branches.sparkSession)}"
    groups = []
    while True:
        sizes = branches.groupBy("path").agg(
            count("*").alias("users"),
            F.sum(size("items")).alias("entries"),
            expr("any(NOT is_heavy) AND any(is_involved) AS is_sought"),
        )
        sizes, stats = materialize_with_stats(
            sizes.filter(f"users >= {min_users} AND is_sought"),
            large=f"count_if({is_large})",
            entries=f"coalesce(sum(IF({is_large}, 0, entries)), 0)",
        )
        sized_branches = salted_join_by_count(branches, sizes, ["path"], "users")
        small_branches = sized_branches.filter(f"NOT {is_large}")
        groups.append(
            _search_in_tasks(small_branches, stats["entries"], min_users, min_items)
        )
        if not stats["large"]:
            return union_all(groups).select(
                *(sort_array(name).alias(name) for name in ("closed", "members"))
            )
        members, item_lists = _compute_closures_by_joins(
            materialize(sized_branches.filter(is_large)), min_users
        )
        members = members.filter(size("closed") >= min_items).groupBy("closed")
        groups.append(members.agg(collect_list("user_id").alias("members")))
        branches = _expand_branches(materialize(item_lists), min_items)


def _compute_closures_by_joins(
    branches: DataFrame, min_users: int
) -> tuple[DataFrame, DataFrame]:
    """Run one search step, returning the members with their ``closed`` itemset and the item lists left to expand."""
    entries = branches.selectExpr(
        "path", "users", *_USER_COLUMNS, "explode(items) AS code"
    )
    support = materialize(
        entries.groupBy("path", "users", "code").count().filter(f"count >= {min_users}")
    )
    common_items = (
        support.filter("count = users")
        .groupBy("path", "users")
        .agg(_collect_sorted_list("code", "common"))
    )
    closures = common_items.selectExpr(
        "path", "users", "array_union(path, common) AS closed", "common[0] AS pivot"
    )
    closures = materialize(closures.filter("pivot = element_at(path, -1)"))
    extensions = auto_salted_join(
        support.filter("count < users"), closures, ["path", "users"]
    ).drop("users")
    item_lists = salted_join_by_count(
        entries, materialize(extensions), ["path", "code"], "count"
    )
    item_lists = item_lists.groupBy("closed", "pivot", *_USER_COLUMNS).agg(
        _collect_sorted_list("code", "items")
    )
    return (
        salted_join_by_count(
            branches.select("path", "user_id"), closures, ["path"], "users"
        ),
        item_lists,
    )


def _search_in_tasks(
    branches: DataFrame, entry_count: int, min_users: int, min_items: int
) -> DataFrame:
    def mine_bucket(bucket: pa.Table) -> pa.Table:
        columns = (
            bucket[name].to_pylist() for name in ("path", *_USER_COLUMNS, "items")
        )
        groups = [
            {"closed": itemset, "members": members}
            for path, branch in groupby(
                sorted(zip(*columns), key=itemgetter(0, 1)), itemgetter(0)
            )
            for itemset, members in mine_closed_itemsets(
                path, [row[1:] for row in branch], min_users, min_items
            )
        ]
        fields = {
            "closed": pa.list_(pa.int64()),
            "members": pa.list_(bucket["user_id"].type),
        }
        return pa.Table.from_pylist(groups, pa.schema(fields))

    parallelism = branches.sparkSession.sparkContext.defaultParallelism
    bucket_count = max(math.ceil(entry_count / _ENTRIES_PER_BUCKET), 4 * parallelism)
    bucketed = branches.selectExpr(
        "path", *_USER_COLUMNS, "items", f"pmod(xxhash64(path), {bucket_count}) AS pack"
    )
    schema = f"closed array<bigint>, members array<{branches.schema['user_id'].dataType.simpleString()}>"
    return (
        bucketed.repartition(bucket_count // 4, "pack")
        .groupBy("pack")
        .applyInArrow(mine_bucket, schema)
    )


def _decode_item_ids(groups: DataFrame, item_codes: DataFrame) -> DataFrame:
    groups, stats = materialize_with_stats(
        groups.withColumn("group", monotonically_increasing_id())
    )
    group_items = groups.selectExpr("group", "explode(closed) AS code")
    decoded = auto_salted_join(
        group_items, item_codes, ["code"], at_most=stats["count"]
    ).groupBy("group")
    return groups.join(
        decoded.agg(_collect_sorted_list("item_id", "items")), "group"
    ).select("members", "items")
