"""The user-item membership relation from which every similarity graph is built."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    sort_array,
)

from coterie.functions.ids import is_non_empty
from coterie.operators.numbering import IdMapping
from coterie.operators.skew import (
    estimate_frequencies,
    salted_join,
    compute_shard_counts,
)
from coterie.scratch import materialize, materialize_with_stats
from coterie.settings import HOT_KEY_ROWS, POPULAR_ITEM_ROWS

# Users with more rows than this are excluded from the typical size estimate.
_TYPICAL_USER_ROWS = 128

# Pre-filtering to the items of a subset of users pays off if those users hold at most this fraction of the rows.
_SMALL_USER_FRACTION = 0.05

# Up to this many popular items are broadcast; above that, a salted shuffle join is used.
MAX_BROADCAST_ITEMS = 200_000


def filter_valid_rows(
    df: DataFrame, user: str = "user_id", item: str = "business_id"
) -> DataFrame:
    """Drop rows where the user or item id is null or an empty string."""
    dtypes = dict(df.dtypes)
    conditions = [
        is_non_empty(c) if dtypes[c] == "string" else col(c).isNotNull()
        for c in (user, item)
    ]
    return df.filter(conditions[0] & conditions[1])


def select_user_item_pairs(
    df: DataFrame, user: str = "user_id", item: str = "business_id"
) -> DataFrame:
    """Select two columns as ``(user_id, item_id)``, dropping invalid rows but keeping duplicates."""
    return (
        filter_valid_rows(df, user, item).select(user, item).toDF("user_id", "item_id")
    )


def select_timestamped_pairs(visits: DataFrame, time_col: Column) -> DataFrame:
    """Return valid ``visits`` as ``(user_id, item_id, since)``, with ``time_col`` as ``since``. Keeps duplicates."""
    return filter_valid_rows(visits).select(
        "user_id", col("business_id").alias("item_id"), time_col.alias("since")
    )


def get_first_seen(visits: DataFrame, time_col: Column) -> DataFrame:
    """Return ``(user_id, item_id, since)`` with the earliest ``time_col`` for each user-business pair."""
    return (
        select_timestamped_pairs(visits, time_col)
        .groupBy("user_id", "item_id")
        .agg(F.min("since").alias("since"))
    )


@dataclass(frozen=True)
class FrequentKeys:
    """Key frequency statistics for a membership relation, estimated in one sampling pass."""

    # (item_id, frequency, code) for the high-frequency items, and the number of such items.
    popular_items: DataFrame
    popular_count: int
    # Bounded lists of the skewed keys with too many rows for one task, or None.
    hot_items: DataFrame | None
    heavy_users: DataFrame | None
    # Estimated row count, and the row-weighted mean of rows per user (the mean excludes outliers).
    row_count: int
    typical_size: float


def _find_frequent_keys(rows: DataFrame) -> FrequentKeys:
    hot_threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    popular_threshold = min(hot_threshold, POPULAR_ITEM_ROWS.of(rows.sparkSession))
    is_user = "item_id IS NULL"
    is_item = "user_id IS NULL"
    is_typical_user = f"{is_user} AND frequency <= {_TYPICAL_USER_ROWS}"
    frequencies = estimate_frequencies(
        rows, [["user_id"], ["item_id"]], popular_threshold
    )
    frequencies, stats = materialize_with_stats(
        frequencies.withColumn("code", monotonically_increasing_id()),
        popular=f"count_if({is_item} AND frequency > {popular_threshold})",
        hot=f"count_if({is_item} AND frequency > {hot_threshold})",
        heavy=f"count_if({is_user} AND frequency > {hot_threshold})",
        rows=f"sum(IF({is_user}, frequency, 0))",
        # Given one sampled row, the user's other sampled rows are an unbiased sample of their remaining rows.
        others=f"sum(IF({is_typical_user}, frequency * (sampled - 1D), 0))",
        sampled=f"sum(IF({is_typical_user}, sampled, 0))",
    )
    return FrequentKeys(
        popular_items=frequencies.filter(
            f"{is_item} AND frequency > {popular_threshold}"
        ).drop("user_id", "sampled"),
        popular_count=stats["popular"],
        hot_items=(
            compute_shard_counts(frequencies.filter(is_item), ["item_id"])
            if stats["hot"]
            else None
        ),
        heavy_users=(
            compute_shard_counts(frequencies.filter(is_user), ["user_id"])
            if stats["heavy"]
            else None
        ),
        row_count=stats["rows"] or 0,
        typical_size=1 + stats["others"] / stats["sampled"] if stats["sampled"] else 1,
    )


class Memberships:
    """Distinct ``(user_id, item_id)`` pairs. Additional columns are preserved.

    ``rows`` may hold the same pairs with duplicates, if that is cheaper to read than ``pairs``.
    ``frequent_keys`` may be reused from a superset of this relation.
    """

    def __init__(
        self,
        pairs: DataFrame,
        rows: DataFrame | None = None,
        frequent_keys: FrequentKeys | None = None,
    ):
        self._distinct = pairs
        self._frequent = frequent_keys
        self.rows = pairs if rows is None else rows

    @classmethod
    def from_table(
        cls, df: DataFrame, user: str = "user_id", item: str = "business_id"
    ) -> "Memberships":
        """Build memberships from two columns of ``df``, dropping duplicates and missing ids."""
        rows = select_user_item_pairs(df, user, item)
        return cls(rows.distinct(), rows)

    @cached_property
    def pairs(self) -> DataFrame:
        """The distinct pairs. The first access materializes them and replaces ``rows`` with the result."""
        self.rows = self._distinct = materialize(self._distinct)
        return self.rows

    @property
    def users(self) -> DataFrame:
        """The item count per user, as ``(user_id, items)``."""
        return self.pairs.groupBy("user_id").agg(count("*").alias("items"))

    @property
    def items(self) -> DataFrame:
        """The user count per item, as ``(item_id, users)``."""
        return self.pairs.groupBy("item_id").agg(count("*").alias("users"))

    def item_sets(self) -> DataFrame:
        """Return ``(user_id, items)`` with each user's items as a sorted array, for export."""
        return self.rows.groupBy("user_id").agg(
            sort_array(collect_set("item_id")).alias("items")
        )

    def restricted(self, keys: DataFrame, how: str = "left_semi") -> "Memberships":
        """Filter the pairs by a semi or anti join with ``keys``, a single column of user or item ids."""
        keys = materialize(keys.distinct())
        join_fn = self.join_users if keys.columns == ["user_id"] else self.join_items
        return Memberships(
            join_fn(self._distinct, keys, how),
            join_fn(self.rows, keys, how),
            self.frequent,
        )

    def numbered(
        self, user_mapping: IdMapping, item_mapping: IdMapping
    ) -> "Memberships":
        """Encode the user and item ids as integers, dropping any additional columns."""
        rows = self.join_items(
            self.rows.select("user_id", "item_id"),
            item_mapping.table.toDF("item_id", "item"),
        )
        rows = self.join_users(
            rows.drop("item_id"), user_mapping.table.toDF("user_id", "member")
        )
        return Memberships(
            rows.selectExpr("member AS user_id", "item AS item_id").distinct()
        )

    def around(self, users: DataFrame) -> "Memberships":
        """Return the pairs needed to compute overlaps for ``users``, pruned to their items if the set is small."""
        if (
            users.count() * self.frequent.typical_size
            > _SMALL_USER_FRACTION * self.frequent.row_count
        ):
            return self
        return self.restricted(
            self.join_users(self.rows, users, "left_semi").select("item_id")
        )

    @property
    def frequent(self) -> FrequentKeys:
        """Key frequency statistics for skew handling, computed once."""
        self._frequent = self._frequent or _find_frequent_keys(self.rows)
        return self._frequent

    def without_heavy_users(self, rows: DataFrame) -> DataFrame:
        """Drop the ``rows`` of users with too many items for one task."""
        heavy_users = self.frequent.heavy_users
        return (
            rows
            if heavy_users is None
            else rows.join(broadcast(heavy_users), "user_id", "left_anti")
        )

    def with_popularity(self, rows: DataFrame) -> DataFrame:
        """Add the ``frequency`` and ``code`` of popular items; both are null for other items."""
        if self.frequent.popular_count <= MAX_BROADCAST_ITEMS:
            return rows.join(broadcast(self.frequent.popular_items), "item_id", "left")
        return self.join_items(rows, self.frequent.popular_items, "left")

    def join_users(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        on: str = "user_id",
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` on a user column, salting the keys of heavy users."""
        return salted_join(rows, lookup, [on], self.frequent.heavy_users, how)

    def join_items(
        self, rows: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` on ``item_id``, salting the keys of hot items."""
        return salted_join(rows, lookup, ["item_id"], self.frequent.hot_items, how)
