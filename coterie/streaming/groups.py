"""Incremental lockstep group detection over a stream of visits.

Users only gain items, so any group containing none of a batch's changed users already existed with the same
members. Each batch therefore searches only for groups involving changed users, among the candidates from the
inverted index. If one of their previous groups is not found again, it has gained a common item and is
superseded by the group with the larger item set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coterie.functions.times import visit_time
from coterie.operators.lockstep import find_lockstep_groups, with_formation_times
from coterie.operators.memberships import select_timestamped_pairs
from coterie.scratch import materialize
from coterie.streaming.overlaps import OverlapIndex
from coterie.streaming.sink import foreach_batch_writer, create_state_table

_GROUP_SCHEMA = "group_id string, members array<string>, items array<string>, formed_at timestamp, grown_at timestamp"


class LockstepStream:
    """Maintains ``(group_id, members, items, formed_at, grown_at)`` from visits that may arrive out of order.

    ``group_id`` is a hash of the items, so it is stable as members are added. Each batch writes only
    the groups it changes, and the result is independent of batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, min_users: int, min_items: int):
        self.path = path
        self.min_users = min_users
        self.min_items = min_items
        self._index = OverlapIndex(spark, f"{path}/index", min_items)
        member_schema = "user_id string, group_id string"
        self._seats = create_state_table(
            spark, f"{path}/seats", member_schema, ["user_id", "group_id"]
        )
        self.table = create_state_table(
            spark, f"{path}/groups", _GROUP_SCHEMA, ["group_id"]
        )

    def writer(self, visits: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of visits."""
        return foreach_batch_writer(visits, self.path, self.apply)

    def apply(self, visits: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        affected = self._index.add(
            select_timestamped_pairs(visits, visit_time()), batch_id
        )
        if not affected:
            return
        memberships, users = affected
        groups = find_lockstep_groups(
            memberships, self.min_users, self.min_items, involving=users
        )
        groups = materialize(with_formation_times(groups, memberships, self.min_users))

        changed_users = memberships.pairs if users is None else users
        previous_groups = self._seats.lookup(changed_users.select("user_id"), batch_id)
        group_ids = materialize(
            previous_groups.select("group_id")
            .union(groups.select("group_id"))
            .distinct()
        )
        diff = self.table.reconcile(
            groups, self.table.lookup(group_ids, batch_id), batch_id
        )
        added, removed = (
            _exclusive_group_members(diff, *sides)
            for sides in (("new", "old"), ("old", "new"))
        )
        self._seats.merge(added, removed, batch_id)


def _exclusive_group_members(diff: DataFrame, side: str, other_side: str) -> DataFrame:
    members_expr = (
        f"array_except({side}.members, coalesce({other_side}.members, array()))"
    )
    return diff.selectExpr(f"explode({members_expr}) AS user_id", "group_id")
