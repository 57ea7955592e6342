"""Approximate membership and overlap statistics, for when exact computation is too expensive.

All randomness comes from hashes of the ids, so results are deterministic across reruns and task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, least, lit

from coterie.functions.ids import uniform
from coterie.operators.memberships import (
    Memberships,
    select_user_item_pairs,
    filter_valid_rows,
)
from coterie.operators.ordering import top_k_per_group
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.skew import tiled_self_join
from coterie.scratch import materialize, materialize_with_stats

# An estimate is accepted when this many standard errors are within the error tolerance.
NUM_STANDARD_ERRORS = 4

# A user's sketch is exact up to this many items; beyond that, the Jaccard error is about 0.03.
SKETCH_SIZE = 256

# Worst-case false negative rate of the sketch join for pairs at or above the high-recall Jaccard threshold.
_MISS_RATE = 0.02

# An item's level is 0 if it is rare, otherwise the log of its frequency in this base, rounded up. The level and
# a hash of this width are packed into one positive integer, which sorts and compares much faster than a struct.
_LEVEL_STEP = 1.2
_HASH_BITS = 55


def profile_memberships(visits: DataFrame) -> DataFrame:
    """Return one summary row ``(memberships, users, businesses, p50, p90, p99)``.

    The counts are HyperLogLog estimates with an error of about 1%. The quantiles of businesses per
    user are approximated over all users, with a rank error of 0.0001.
    """
    approx_distinct = (
        "hll_sketch_estimate(hll_sketch_agg(xxhash64({}), 14)) AS {}".format
    )
    counts = (
        filter_valid_rows(visits)
        .selectExpr(
            approx_distinct("user_id, business_id", "memberships"),
            approx_distinct("user_id", "users"),
            approx_distinct("business_id", "businesses"),
        )
        .first()
    )
    items_per_user = (
        select_user_item_pairs(visits).distinct().groupBy("user_id").count()
    )
    return items_per_user.selectExpr(
        "percentile_approx(count, array(0.5, 0.9, 0.99)) AS p"
    ).selectExpr(
        *[f"{value}L AS {name}" for name, value in counts.asDict().items()],
        *[f"p[{i}] AS {name}" for i, name in enumerate(("p50", "p90", "p99"))],
    )


def estimate_edge_counts(
    memberships: Memberships,
    min_threshold: int,
    max_threshold: int,
    relative_error: float,
    initial_sample_size: int = 10_000,
) -> DataFrame:
    """Return ``(threshold, edges)``: the edge count at each threshold, estimated within ``relative_error``.

    Samples about ``initial_sample_size`` users in proportion to their row counts and weights their degrees by
    inverse probability (Horvitz and Thompson, 1952). High-variance thresholds are retried with a larger sample.
    """
    users = memberships.rows.groupBy("user_id").agg(count("*").alias("rows"))
    users, stats = materialize_with_stats(
        users.filter(col("rows") >= min_threshold), total="sum(rows)"
    )
    sampling_rate = initial_sample_size / (stats["total"] or 1)
    estimates: list[int] = []
    while (next_threshold := min_threshold + len(estimates)) <= max_threshold:
        sampled_users = users.withColumn(
            "chance", least(col("rows") * sampling_rate, lit(1.0))
        )
        sampled_users = sampled_users.filter(uniform("user_id", 2) < col("chance"))
        sample_estimates = _estimate_from_sampled_degrees(
            memberships.around(sampled_users),
            sampled_users,
            next_threshold,
            max_threshold,
        )
        for threshold in range(next_threshold, max_threshold + 1):
            edge_count, variance = sample_estimates.get(threshold, (0.0, math.inf))
            if (
                threshold * sampling_rate < 1
                and NUM_STANDARD_ERRORS * math.sqrt(variance)
                > relative_error * edge_count
            ):
                break
            estimates.append(round(edge_count))
        sampling_rate *= 8
    literals = ", ".join(f"{value}L" for value in accumulate(estimates, min))
    thresholds = users.sparkSession.range(
        min_threshold, max_threshold + 1, numPartitions=1
    )
    return thresholds.selectExpr(
        "int(id) AS threshold", f"array({literals})[id - {min_threshold}] AS edges"
    )


def _estimate_from_sampled_degrees(
    memberships: Memberships,
    sampled_users: DataFrame,
    min_threshold: int,
    max_threshold: int,
) -> dict[int, tuple[float, float]]:
    """Return the estimated edge count and its variance for each threshold at which a sampled user has an edge."""
    endpoints = find_overlap_pairs(
        memberships, min_threshold, involving=sampled_users
    ).selectExpr(
        "explode(array(a, b)) AS user_id",
        f"int(least(shared, {max_threshold})) AS shared",
    )
    threshold_col = expr(f"explode(sequence({min_threshold}, shared)) AS threshold")
    degrees = (
        endpoints.select("user_id", threshold_col)
        .groupBy("user_id", "threshold")
        .count()
    )
    estimates = (
        degrees.join(sampled_users, "user_id")
        .groupBy("threshold")
        .agg(
            expr("sum(count / chance / 2)"),
            expr("sum(pow(count / chance / 2, 2) * (1 - chance))"),
        )
    )
    return {
        threshold: (edge_count, variance)
        for threshold, edge_count, variance in estimates.collect()
    }


def estimate_jaccard_pairs(
    memberships: Memberships,
    min_jaccard: float,
    high_recall_jaccard: float,
    min_items: int,
) -> DataFrame:
    """Return ``(a, b, estimate)`` for users with ``min_items`` or more items and estimated Jaccard >= ``min_jaccard``.

    Each user is reduced to a bottom-k MinHash sketch (Broder, 1997). Two users at ``high_recall_jaccard`` share
    an item in their *prefixes* (their rarest items), so a popular item is not a join key unless popular items
    alone can reach that similarity. Only the smallest prefix hashes are joined, enough for about 98% recall
    on those pairs. Sketches are compared in that join, so a pair is shuffled only once it is known to be similar.
    """
    if not 0 < min_jaccard <= high_recall_jaccard <= 1:
        raise ValueError("the bounds must satisfy 0 < min_jaccard <= sure_jaccard <= 1")
    # A matching user of equal size lacks at most 1 / (1 + high_recall_jaccard) of the prefix.
    key_count = math.ceil(-math.log(_MISS_RATE, 1 + high_recall_jaccard))
    sorted_by_level = f"sort_array(transform(sketch, item -> (item & 255) << {_HASH_BITS} | item >> 8))"
    prefix = f"slice({sorted_by_level}, 1, size - int(ceil({high_recall_jaccard} * size)) + 1)"
    sorted_by_hash = f"sort_array(transform({prefix}, item -> item % {2**_HASH_BITS} << 8 | item >> {_HASH_BITS}))"
    sketches = _build_sketches(memberships, min_items).selectExpr(
        "*",
        "aggregate(sketch, 0L, (bits, item) -> bits | 1L << int(item >> 8 & 63)) AS signature",
        f"IF(size < {SKETCH_SIZE}, {2**63 - 1}, array_max(sketch)) AS cutoff",
        f"slice({sorted_by_hash}, 1, {key_count}) AS keys",
    )
    slack_expr = "size - bit_count(signature) AS slack"
    keyed_sketches = materialize(sketches).selectExpr(
        "* EXCEPT (keys)", slack_expr, "explode(keys) AS key"
    )
    keyed_sketches = keyed_sketches.withColumn(
        "rows", expr(f"pow({_LEVEL_STEP}D, key & 255)")
    )

    # Sketches below capacity hold all their items, so the union size follows from the intersection size.
    max_size = "greatest(x.size, y.size)"
    is_exact = f"{max_size} < {SKETCH_SIZE}"
    max_intersection = (
        "(bit_count(x.signature & y.signature) + least(x.slack, y.slack))"
    )
    min_union = f"IF({is_exact}, x.size + y.size - {max_intersection}, {max_size})"
    candidates = tiled_self_join(keyed_sketches, "key", "user_id", "rows").filter(
        f"{max_intersection} / {min_union} >= {min_jaccard}D AND x.user_id < y.user_id"
    )
    # The explode blocks predicate pushdown into the join, where the intersection would run before the cheap filter.
    overlaps = candidates.selectExpr(
        "*", "explode(array(size(array_intersect(x.sketch, y.sketch)))) shared"
    )
    union_below_cutoff = "array_position(sort_array(array_union(x.sketch, y.sketch)), least(x.cutoff, y.cutoff))"
    jaccard_expr = f"shared / IF({is_exact}, x.size + y.size - shared, {union_below_cutoff}) AS estimate"
    pairs = overlaps.selectExpr("x.user_id AS a", "y.user_id AS b", jaccard_expr)
    return pairs.filter(col("estimate") >= min_jaccard).distinct()


def _build_sketches(memberships: Memberships, min_items: int) -> DataFrame:
    """Return ``(user_id, size, sketch)``. Each sketch element packs an item's hash with its level in the low byte."""
    if min_items > SKETCH_SIZE:
        raise ValueError(
            f"a sketch cannot tell whether a user has more than {SKETCH_SIZE} items"
        )
    level_expr = f"ceil(log({_LEVEL_STEP}D, coalesce(frequency, 1)))"
    item_expr = f"xxhash64(item_id) >>> {64 - _HASH_BITS} << 8 | {level_expr} AS item"
    hashed = memberships.with_popularity(memberships.rows).selectExpr(
        "user_id", item_expr
    )
    rows = memberships.without_heavy_users(hashed)
    if (heavy_users := memberships.frequent.heavy_users) is not None:
        heavy_user_rows = hashed.join(
            broadcast(heavy_users), "user_id", "left_semi"
        ).distinct()
        rows = rows.unionByName(
            top_k_per_group(heavy_user_rows, "user_id", ["item"], SKETCH_SIZE).drop(
                "place"
            )
        )
    sketch_expr = f"slice(sort_array(collect_set(item)), 1, {SKETCH_SIZE}) AS sketch"
    sketches = rows.repartition("user_id").groupBy("user_id").agg(expr(sketch_expr))
    return sketches.selectExpr("user_id", "size(sketch) AS size", "sketch").filter(
        col("size") >= min_items
    )
