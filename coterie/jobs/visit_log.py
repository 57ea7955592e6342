"""The visit log table, maintained from a change data capture (CDC) feed of upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from coterie.scratch import materialize, materialize_with_stats
from coterie.sources.store import KeyedTable
from coterie.sources.tables import SCHEMAS

_VALUE_COLUMNS = ("user_id", "business_id", "visited_at")
_IS_VALID_CHANGE = (
    "visit_id IS NOT NULL AND coalesce(op IN ('upsert', 'delete'), false)"
)
_VISIT_LOG_SCHEMA = (
    "visit_id bigint, user_id string, business_id string, visited_at timestamp,"
    " loaded boolean, change_id bigint, op string"
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` for each ``visit_id``."""
    latest = max_by(struct("change_id", "op", *_VALUE_COLUMNS), "change_id").alias(
        "latest"
    )
    return (
        changes.filter(_IS_VALID_CHANGE)
        .groupBy("visit_id")
        .agg(latest)
        .select("visit_id", "latest.*")
    )


def apply_changes(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``visits`` with ``changes`` applied, without updating the log. Visits are not deduplicated."""
    latest = materialize(get_latest_changes(changes))
    unchanged = visits.join(latest, "visit_id", "left_anti")
    upserts = latest.filter("op = 'upsert'")
    return unchanged.select("visit_id", *_VALUE_COLUMNS).union(
        upserts.select("visit_id", *_VALUE_COLUMNS)
    )


def get_changed_users(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values whose visits may be affected by ``changes``."""
    latest = get_latest_changes(changes)
    old_visits = visits.join(latest, "visit_id", "left_semi")
    return (
        old_visits.select("user_id").union(latest.select("user_id")).dropna().distinct()
    )


class VisitLog:
    """A table with one row per visit, tracking the last ``change_id`` applied to each.

    Deleted visits are retained as tombstones. Duplicate and stale changes therefore have no
    effect, and feeds can be merged in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, f"{path}/visits", _VISIT_LOG_SCHEMA, ["visit_id"]
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            SCHEMAS["visit_changes"] + ", reason string",
            ["change_id"],
        )

    def load(self, visits: DataFrame) -> None:
        """Overwrite the log with ``visits``. Rows that share a ``visit_id`` must be exact duplicates."""
        self.table.replace(
            visits.select("visit_id", *_VALUE_COLUMNS)
            .distinct()
            .selectExpr(
                "*", "true AS loaded", "bigint(NULL) AS change_id", "string(NULL) AS op"
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply the changes that are newer than the stored rows, and quarantine invalid ones."""
        reason = expr("IF(visit_id IS NULL, 'missing_visit_id', 'unknown_op')")
        invalid = (
            changes.filter(f"NOT ({_IS_VALID_CHANGE})")
            .distinct()
            .withColumn("reason", reason)
        )
        _merge_if_non_empty(
            self.quarantine,
            invalid.join(self.quarantine.read(), "change_id", "left_anti"),
        )

        existing_visits = self.table.read().selectExpr(
            "visit_id", "loaded", "change_id AS applied"
        )
        new_changes = get_latest_changes(changes).join(
            existing_visits, "visit_id", "left"
        )
        new_changes = new_changes.filter(
            "applied IS NULL OR change_id > applied"
        ).fillna(False, "loaded")
        _merge_if_non_empty(self.table, new_changes)

    def read(self) -> DataFrame:
        """Return the non-deleted visits with their ``origin``: kept, updated or inserted."""
        origin = "CASE WHEN op IS NULL THEN 'kept' WHEN loaded THEN 'updated' ELSE 'inserted' END"
        active_visits = self.table.read().filter("NOT op <=> 'delete'")
        return active_visits.selectExpr(
            "visit_id", *_VALUE_COLUMNS, f"{origin} AS origin"
        )


def _merge_if_non_empty(table: KeyedTable, df: DataFrame) -> None:
    df, stats = materialize_with_stats(df)
    if stats["count"]:
        table.merge(df)
