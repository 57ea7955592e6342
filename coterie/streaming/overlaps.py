"""Persistent inverted index of memberships, used to find candidate similar users for each micro-batch.

The index uses prefix filtering: each user is indexed under all their items except up to ``threshold - 1``
popular ones, which are withheld. Any user who meets the overlap threshold still matches on at least one item.
A hot item's posting list therefore holds only its earliest users and those with at least ``threshold`` items
that are as popular. Users with too few items are not indexed. Popularity is evaluated when a user last
changed; results do not depend on which items were withheld.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from coterie.operators.memberships import MAX_BROADCAST_ITEMS, Memberships
from coterie.operators.numbering import build_surrogate_key_fn
from coterie.operators.overlap import validate_threshold
from coterie.operators.skew import hot_keys, auto_salted_join
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import materialize, materialize_with_stats
from coterie.settings import POPULAR_ITEM_ROWS
from coterie.sources.store import key_slice
from coterie.streaming.sink import create_state_table

_PAIR_KEYS = ["user_id", "item_id"]
_ENTRY_SCHEMA = "user_id string, item_id string, since timestamp"


class OverlapIndex:
    """Index of a stream's ``(user_id, item_id, since)`` entries, stored in four tables under ``path``.

    Callers that only compare items can set ``short_items`` to get surrogate keys instead of item ids.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: int, short_items: bool = False
    ):
        self.threshold = validate_threshold(threshold)
        self._short_items = short_items
        self._entries = create_state_table(
            spark, f"{path}/entries", _ENTRY_SCHEMA, _PAIR_KEYS
        )
        self._postings = create_state_table(
            spark, f"{path}/postings", _ENTRY_SCHEMA, _PAIR_KEYS[::-1]
        )
        self._withheld = create_state_table(
            spark, f"{path}/withheld", _ENTRY_SCHEMA, _PAIR_KEYS
        )
        self._items = create_state_table(
            spark, f"{path}/items", "item_id string, users bigint", ["item_id"]
        )

    def add(
        self, batch_df: DataFrame, version: int
    ) -> tuple[Memberships, DataFrame | None] | None:
        """Upsert the entries in ``batch_df`` that are new or have an earlier ``since``. Duplicates are allowed.

        Returns the entries needed to compute the changed users' overlaps, and the changed users (None if
        no other users are involved). Returns None instead of a tuple if no overlap can have changed.
        """
        user_entries = self._compared(batch_df, version)
        user_entries, stats = materialize_with_stats(
            user_entries, news="count_if(is_news)", changed="count_if(is_changed)"
        )
        if not stats["news"]:
            return None
        self._entries.merge(
            user_entries.filter("is_news"),
            version=version,
            count=stats["news"],
            sliced=True,
        )

        deltas = user_entries.selectExpr(
            "item_id", "bigint(NOT is_old) AS gained", "bigint(is_changed) AS sought"
        )
        deltas = materialize(sum_by_key([deltas], ["item_id"]))
        items = deltas.join(
            self._items.near(deltas.select("item_id"), version), "item_id", "left"
        )
        items = items.withColumn("users", expr("coalesce(users, 0) + gained"))
        items, item_stats = materialize_with_stats(items, grown="count_if(gained > 0)")
        self._items.merge(
            items.filter("gained > 0"), version=version, count=item_stats["grown"]
        )
        if not stats["changed"]:
            return None

        user_entries = user_entries.filter("is_changed")
        items = items.filter("sought > 0")
        self._post(self._with_withheld(user_entries, items), version)
        changed_users = materialize(user_entries.select("user_id").distinct())
        candidate_dfs = self._partners(items, changed_users, version)
        entries = union_all([user_entries, *candidate_dfs]).select(*_PAIR_KEYS, "since")
        if self._short_items:
            to_surrogate_key = build_surrogate_key_fn(
                union_all([items, *candidate_dfs]).select("item_id")
            )
            entries = entries.withColumn("item_id", to_surrogate_key(col("item_id")))
        return Memberships(entries), changed_users if candidate_dfs else None

    def _compared(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return new or updated entries, plus all other entries of users whose overlaps may have changed.

        A single shuffle by user deduplicates the batch, compares it with stored state and flags the users.
        Users that are hot keys are aggregated separately to avoid skew.
        """
        lookup_keys = batch_df.select("user_id")
        # Entries are never deleted, and the minimum stored timestamp is always the most recent version.
        stored = self._entries.near(lookup_keys, version, outdated=True)
        stored = stored.selectExpr(*_PAIR_KEYS, "since", "true AS is_old")
        withheld = self._withheld.near(lookup_keys, version).selectExpr(
            *_PAIR_KEYS, "true AS was_withheld"
        )
        combined = union_all([batch_df.select(*_PAIR_KEYS, "since"), stored, withheld])
        entry_aggs = [
            expr("min(since) AS since"),
            expr("count(is_old) > 0 AS is_old"),
            expr(
                "count(is_old) = 0 OR NOT min(since) <=> min(IF(is_old, since, NULL)) AS is_news"
            ),
            expr("count(was_withheld) > 0 AS was_withheld"),
        ]

        def build_user_flags(window_clause: str = "") -> list[str]:
            return [
                f"max(is_news) {window_clause} AND count(*) {window_clause} >= {self.threshold} AS is_changed",
                f"sum(int(is_old)) {window_clause} >= {self.threshold} AS was_indexed",
            ]

        hot_users = hot_keys(combined, ["user_id"])
        entries = (
            combined
            if hot_users is None
            else combined.join(broadcast(hot_users), "user_id", "left_anti")
        )
        entries = (
            entries.withColumn("slice", key_slice("user_id"))
            .repartition("slice")
            .groupBy("slice", *_PAIR_KEYS)
        )
        entries = (
            entries.agg(*entry_aggs)
            .selectExpr("*", *build_user_flags("OVER (PARTITION BY slice, user_id)"))
            .drop("slice")
        )
        if hot_users is not None:
            skewed = (
                combined.join(broadcast(hot_users), "user_id", "left_semi")
                .groupBy(*_PAIR_KEYS)
                .agg(*entry_aggs)
            )
            user_flags = skewed.groupBy("user_id").agg(*map(expr, build_user_flags()))
            entries = entries.unionByName(skewed.join(broadcast(user_flags), "user_id"))
        return entries.filter("is_news OR is_changed")

    def _with_withheld(self, entries: DataFrame, items: DataFrame) -> DataFrame:
        """Recompute the ``is_withheld`` flag of each entry. Only entries for popular items are shuffled."""
        popular = items.filter(
            col("users") > POPULAR_ITEM_ROWS.of(entries.sparkSession)
        )
        popular, stats = materialize_with_stats(popular.select("item_id", "users"))
        if not stats["count"]:
            return entries.withColumn("is_withheld", lit(False))
        if stats["count"] <= MAX_BROADCAST_ITEMS:
            entries = entries.join(broadcast(popular), "item_id", "left")
        else:
            entries = materialize(
                auto_salted_join(entries, popular, ["item_id"], "left")
            )
        rank_expr = (
            "row_number() OVER (PARTITION BY user_id ORDER BY users DESC, item_id)"
        )
        ranked = entries.filter("users IS NOT NULL").selectExpr(
            "*", f"{rank_expr} < {self.threshold} AS is_withheld"
        )
        return union_all(
            [
                entries.filter("users IS NULL").selectExpr("*", "false is_withheld"),
                materialize(ranked),
            ]
        )

    def _post(self, entries: DataFrame, version: int) -> None:
        """Merge changed rows into the withheld and postings tables."""
        for table, new_condition, old_condition in (
            (self._withheld, "is_withheld", "was_withheld"),
            (
                self._postings,
                "NOT is_withheld",
                "is_old AND was_indexed AND NOT was_withheld",
            ),
        ):
            changes = entries.filter(
                f"({new_condition}) <> ({old_condition}) OR ({new_condition}) AND is_news"
            )
            if count := changes.count():
                table.merge(
                    changes.filter(new_condition),
                    changes.filter(f"NOT ({new_condition})"),
                    version,
                    count,
                )

    def _partners(
        self, items: DataFrame, users: DataFrame, version: int
    ) -> list[DataFrame]:
        """Return a superset of other users' postings for ``items``, and all of those users' withheld entries."""
        postings = self._postings.near(items[["item_id"]], version)
        max_rows = self._postings.row_bound(version)
        matches, stats = materialize_with_stats(
            auto_salted_join(postings, users, ["user_id"], "left_anti", max_rows)
        )
        return (
            [matches, materialize(self._withheld.lookup(matches[["user_id"]], version))]
            if stats["count"]
            else []
        )
