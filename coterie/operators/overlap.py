"""Exact set-overlap join: find the pairs of users who share at least a given number of items.

A plain self-join on item would generate every pair of a popular item's users. Two lossless
filters avoid that:

* Prefix filter (Chaudhuri, Ganti and Kaushik, 2006): each user's most popular items, up to one fewer
  than the required overlap, are withheld from the join. A qualifying pair still matches on its rarest
  common item, which cannot be withheld for either user. Withheld items are counted afterwards.
* Bitmap filter: each user has a bit signature of their items. A bit set for only one of two users
  implies an unshared item, which prunes most candidate pairs before they are shuffled.

The join takes three shuffles: by user, by item and by pair. A user's full item set is never collected
into one row, so the roles of users and items can be swapped.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from coterie.functions.ids import canonical_edge_columns
from coterie.operators.memberships import Memberships
from coterie.operators.skew import auto_salted_join, tiled_self_join
from coterie.operators.tallies import union_all
from coterie.scratch import materialize, materialize_with_stats

# Comparing longer signatures costs more than it saves.
_MAX_SIGNATURE_WORDS = 8

# For users with many items, a Jaccard bound allows withholding more than the threshold does, up to this limit.
_MAX_WITHHELD = 32


def validate_threshold(threshold: int) -> int:
    """Require a positive integer threshold, so that users with no shared items never count as similar."""
    if isinstance(threshold, bool) or not isinstance(threshold, int) or threshold < 1:
        raise ValueError(
            f"the threshold must be a whole number of at least 1, not {threshold!r}"
        )
    return threshold


def find_overlap_pairs(
    memberships: Memberships,
    threshold: int,
    *,
    min_jaccard: float = 0.0,
    involving: DataFrame | None = None,
    timed: bool = False,
) -> DataFrame:
    """Return ``(a, b, shared, size_a, size_b)`` for all users ``a < b`` sharing ``threshold`` or more items.

    ``min_jaccard`` also requires a minimum Jaccard similarity. ``involving``, a DataFrame of distinct
    ``user_id`` values, limits the computation to pairs with at least one of those users. ``timed``
    adds a ``times`` array with the later of the two users' ``since`` values for each shared item;
    an element may be missing where both are null.
    """
    return _OverlapJoin(
        memberships, validate_threshold(threshold), min_jaccard, involving, timed
    ).pairs()


class _OverlapJoin:
    """Overlap join over *entries*: distinct user-item pairs enriched with the following columns.

    ``code``         an integer code for the item, if it is popular
    ``is_withheld``  whether the entry is excluded from the self-join on item
    ``withheld``     the codes of all the user's withheld entries
    ``overflow``     whether the user may have a popular item that is not withheld
    ``size``         the user's item count
    ``word0``, ...   the user's bit signature
    ``slack``        the user's item count minus the number of set signature bits
    ``wanted``       true for the users in ``involving``, otherwise null
    ``held_since``   in a timed join, the ``since`` value of each item in ``withheld``
    """

    def __init__(
        self,
        memberships: Memberships,
        threshold: int,
        min_jaccard: float,
        involving: DataFrame | None,
        timed: bool = False,
    ):
        self.memberships = memberships
        self.involving = involving
        self.timed = timed
        self.threshold = threshold
        self.min_jaccard = min_jaccard
        self.frequent = memberships.frequent
        # Use enough bits to keep false positives rare for typical users who share a single item.
        num_words = min(
            math.ceil(4 * self.frequent.typical_size**2 / threshold / 64),
            _MAX_SIGNATURE_WORDS,
        )
        self.signature = {
            f"word{i}": f"bit_or(IF(pmod(hashed >> 6, {num_words}) = {i}, shiftleft(1L, hashed & 63), 0))"
            for i in range(num_words)
        }

    def pairs(self) -> DataFrame:
        entries = self._entries()
        has_overflow = False
        is_selective = False
        can_overflow = (
            self.frequent.popular_count >= self.threshold
            or self.frequent.heavy_users is not None
        )
        if can_overflow or self.involving is not None:
            entries, stats = materialize_with_stats(
                entries,
                overflow="bool_or(code IS NOT NULL AND NOT is_withheld)",
                wanted="count(1)" if self.involving is None else "count(wanted)",
            )
            has_overflow = stats["overflow"]
            is_selective = 2 * stats["wanted"] < stats["count"]
        # Shuffling the requested users' entries separately pays off if there are few of them, or if a
        # popular item could generate many pairs of other users.
        one_sided = self.involving is not None and (is_selective or has_overflow)
        pairs = self._count_meetings(entries, tiled=has_overflow, one_sided=one_sided)
        meets_threshold = self._is_enough("shared", "size_a + size_b")
        if has_overflow:
            candidates = pairs.filter(
                f"IF(overflow, at_most >= {self.threshold}, {meets_threshold})"
            )
            pairs = _add_one_sided_withheld_counts(candidates, entries, self.timed)
        time_columns = ["times"] if self.timed else []
        return pairs.filter(meets_threshold).select(
            "a", "b", "shared", "size_a", "size_b", *time_columns
        )

    def _is_enough(self, overlap: str, size_sum: str) -> str:
        condition = f"{overlap} >= {self.threshold}"
        if not self.min_jaccard:
            return condition
        return f"{condition} AND ({overlap}) / ({size_sum} - ({overlap})) >= {self.min_jaccard}D"

    def _entries(self) -> DataFrame:
        df = self.memberships.rows.select(
            "user_id", "item_id", *(["since"] if self.timed else [])
        )
        entries = self._ordinary_entries(self.memberships.without_heavy_users(df))
        if self.frequent.heavy_users is not None:
            heavy_user_rows = df.join(
                broadcast(self.frequent.heavy_users), "user_id", "left_semi"
            )
            entries = union_all([entries, self._heavy_entries(heavy_user_rows)])
        slack_expr = " - ".join(
            ["size", *[f"bit_count({word})" for word in self.signature]]
        )
        return entries.withColumn("slack", F.expr(slack_expr)).drop("hashed")

    def _ordinary_entries(self, df: DataFrame) -> DataFrame:
        """Build entries for non-heavy users. Deduplication and all window functions share one shuffle by user."""
        pairs = self.memberships.with_popularity(df).repartition("user_id").distinct()
        rank_window = "PARTITION BY user_id ORDER BY frequency DESC, code"
        full_window = (
            f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        size_expr = f"count(*) OVER ({full_window})"
        min_overlap = f"greatest({self.threshold}, least({self.min_jaccard}D * {size_expr} - 1e-9, {_MAX_WITHHELD}))"
        entries = pairs.withColumn("hashed", F.hash("item_id")).selectExpr(
            "*",
            f"{size_expr} AS size",
            *[
                f"{expr} OVER ({full_window}) AS {word}"
                for word, expr in self.signature.items()
            ],
            f"count(code) OVER ({full_window}) >= {min_overlap} AS overflow",
            f"code IS NOT NULL AND row_number() OVER ({rank_window}) < {min_overlap} AS is_withheld",
        )
        withheld_expr = "collect_list(IF(is_withheld, {}, NULL)) OVER (PARTITION BY user_id) AS withheld"
        withheld_expr = withheld_expr.format(
            "struct(code, since)" if self.timed else "code"
        )
        entries = entries.filter(f"size >= {self.threshold}").selectExpr(
            "*", withheld_expr
        )
        if self.timed:
            fields = {
                "withheld": col("withheld.code"),
                "held_since": col("withheld.since"),
            }
            entries = entries.withColumns(fields)
        return self._with_wanted(entries)

    def _heavy_entries(self, df: DataFrame) -> DataFrame:
        """Build entries for heavy users without partitioning by user. They are few enough to skip prefix filtering."""
        pairs = df.distinct().withColumn("hashed", F.hash("item_id"))
        signature_aggs = [
            F.expr(f"{expr} AS {word}") for word, expr in self.signature.items()
        ]
        profiles = self._with_wanted(
            pairs.groupBy("user_id").agg(count("*").alias("size"), *signature_aggs)
        )
        entries = self.memberships.with_popularity(pairs).join(
            broadcast(profiles), "user_id"
        )
        return entries.selectExpr(
            "*", "true AS overflow", "false AS is_withheld", "array() AS withheld"
        )

    def _with_wanted(self, df: DataFrame) -> DataFrame:
        if self.involving is None:
            return df
        return df.join(
            self.involving.selectExpr("user_id", "true AS wanted"), "user_id", "left"
        )

    def _count_meetings(
        self, entries: DataFrame, tiled: bool, one_sided: bool
    ) -> DataFrame:
        """Count each pair's shared items withheld for both users or neither; exact unless either has ``overflow``."""
        candidates = tiled_self_join(
            entries.filter("NOT is_withheld"),
            key="item_id",
            member="user_id",
            key_rows="frequency" if tiled else None,
            left_only="wanted" if one_sided else None,
        )
        pair_filter = "x.user_id < y.user_id"
        if self.involving is not None:
            pair_filter += (
                " OR y.wanted IS NULL" if one_sided else " AND (x.wanted OR y.wanted)"
            )
        common_bits = " + ".join(
            f"bit_count(x.{word} & y.{word})" for word in self.signature
        )
        bitmap_filter = self._is_enough(
            f"least(x.slack, y.slack) + {common_bits}", "x.size + y.size"
        )
        withheld_overlap = """IF(size(x.withheld) = 0 OR size(y.withheld) = 0,
                              0, size(array_intersect(x.withheld, y.withheld)))"""
        return (
            candidates.filter(pair_filter)
            .filter(bitmap_filter)
            .groupBy(*canonical_edge_columns("x.user_id", "y.user_id"))
            .agg(
                F.expr(f"count(*) + max({withheld_overlap}) AS shared"),
                F.expr("max(IF(x.user_id < y.user_id, x.size, y.size)) AS size_a"),
                F.expr("max(IF(x.user_id < y.user_id, y.size, x.size)) AS size_b"),
                F.expr(
                    "count(*) + max(greatest(size(x.withheld), size(y.withheld))) AS at_most"
                ),
                F.expr("bool_or(x.overflow OR y.overflow) AS overflow"),
                *([_collect_shared_item_times()] if self.timed else []),
            )
        )


def _collect_shared_item_times() -> Column:
    """Build the ``times`` aggregate over the shared items withheld for both users or neither."""
    since_exprs = (
        f"element_at({side}.held_since, int(array_position({side}.withheld, held)))"
        for side in "xy"
    )
    withheld_times = f"transform(array_intersect(x.withheld, y.withheld), held -> greatest({', '.join(since_exprs)}))"
    return F.expr(
        f"concat(collect_list(greatest(x.since, y.since)), first({withheld_times})) AS times"
    )


def _add_one_sided_withheld_counts(
    pairs: DataFrame, entries: DataFrame, timed: bool
) -> DataFrame:
    """For pairs with ``overflow``, add the shared items that were withheld for only one of the two users."""
    pair_columns = ["a", "b", "size_a", "size_b"]
    pairs, stats = materialize_with_stats(pairs)
    directed_pairs = pairs.filter("overflow").selectExpr(
        *pair_columns, "stack(2, a, b, b, a) AS (user_id, other)"
    )
    time_columns, other_time_columns = (
        (["since"], ["since AS other_since"]) if timed else ([], [])
    )
    withheld = entries.filter("is_withheld").select("user_id", "code", *time_columns)
    prefix_entries = entries.filter("code IS NOT NULL AND NOT is_withheld").selectExpr(
        "user_id other", "code", *other_time_columns
    )
    probes = materialize(
        auto_salted_join(directed_pairs, withheld, ["user_id"], at_most=stats["count"])
    )
    matches = auto_salted_join(
        probes,
        prefix_entries,
        ["other", "code"],
        "inner" if timed else "left_semi",
        stats["count"],
    )
    matches = matches.selectExpr("*", "1L AS shared")
    aggs = [F.expr("sum(shared) AS shared")]
    if timed:
        matches = matches.selectExpr(
            "*", "array(greatest(since, other_since)) AS times"
        )
        aggs.append(F.expr("flatten(collect_list(times)) AS times"))
    corrected_pairs = (
        union_all([pairs.filter("overflow"), matches]).groupBy(*pair_columns).agg(*aggs)
    )
    return (
        pairs.filter("NOT overflow")
        .select(*corrected_pairs.columns)
        .union(corrected_pairs)
    )
