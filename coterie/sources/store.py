"""A keyed Parquet table that supports upserts and deletes.

Each write creates a numbered version directory holding either a full snapshot or a delta, so the
cost of an update is proportional to the rows it changes. A version is committed once Spark writes its
``_SUCCESS`` marker: readers never see a partial write, and a failed write can simply be retried.
Concurrent writers are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from coterie.operators.skew import hot_keys, salted_join, apply_bloom_filter
from coterie.operators.tallies import union_all
from coterie.scratch import materialize, materialize_with_stats
from coterie.sources.paths import list_committed_folders, first_glob_match, locate

# After this many deltas, the next write compacts them to keep reads fast.
CHANGES_PER_SNAPSHOT = 16

# Below this ratio of delta rows to snapshot rows, compact only the deltas and keep the existing snapshot.
_COMPACTION_RATIO = 0.25

# Must be a power of two, like every bucket count.
_NUM_KEY_SLICES = 2_048


class _BucketLayout(NamedTuple):
    """Row and bucket counts of a version, encoded in the name of its only subdirectory."""

    rows: int = 0
    buckets: int = 1


class KeyedTable:
    """A versioned table at ``path`` whose primary key is the non-null ``keys`` columns.

    If ``bucket_rows`` is set, each version is hash-partitioned by the first key column into buckets of about
    that many rows, so the cost of a key lookup is independent of table size.

    If ``expire`` is set, compaction deletes the versions superseded by the previous compaction, provided this
    instance wrote them. Versions from earlier runs are always retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_rows: int | None = None,
        expire: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._bucket_rows = bucket_rows
        self._expire = expire
        self._own = set()
        self._schema = StructType.fromDDL(
            f"{schema}, _deleted boolean, _version bigint"
        )
        self.columns = self._schema.names[:-2]
        self._values = [name for name in self.columns if name not in self.keys]

    def _folders(self, before: int | None = None) -> list[str]:
        folders = list_committed_folders(self.spark, self.path)
        return [name for name in folders if before is None or _number(name) < before]

    def _current(self, before: int | None) -> dict[str, _BucketLayout]:
        """Return the layouts of the latest snapshot and its active deltas, keyed by folder name."""
        folders = _folders_from_latest("snapshot", self._folders(before))
        return {
            name: self._layout(name)
            for name in folders[:1] + _folders_from_latest("folded", folders[1:])
        }

    def _layout(self, name: str) -> _BucketLayout:
        folder = first_glob_match(self.spark, f"{self.path}/{name}/_layout=*")
        return (
            _BucketLayout(*map(int, folder.removeprefix("_layout=").split("x")))
            if folder
            else _BucketLayout()
        )

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(map(_number, self._folders()), default=-1)

    def read(
        self, before: int | None = None, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state ``before`` a version. Later writes do not affect the result.

        ``lookup_keys`` is a single column of first-key values. If given, only their buckets are read.
        """
        versions = list(self._current(before).items())
        return self._merged(self._scans(versions, lookup_keys), len(versions))

    def near(
        self, keys: DataFrame, before: int | None = None, outdated: bool = False
    ) -> DataFrame:
        """Return a superset of :meth:`lookup`, using a Bloom filter to avoid a shuffle on ``keys``.

        With ``outdated``, the result may also include superseded or deleted rows, which saves another shuffle.
        """
        versions = list(self._current(before).items())
        scans = [
            apply_bloom_filter(scan, self.keys[0], keys)
            for scan in self._scans(versions, keys)
        ]
        return (
            union_all(scans).select(*self.columns)
            if outdated
            else self._merged(scans, len(versions))
        )

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` whose first key appears in the single-column ``keys``."""
        versions = list(self._current(before).items())
        keys = keys.toDF(self.keys[0])
        rows = union_all(self._scans(versions, keys))
        skewed_keys = (
            hot_keys(rows, keys.columns, self.row_bound(before))
            if self.keys[1:]
            else None
        )
        if any(layout.buckets > 1 for _, layout in versions):
            rows = apply_bloom_filter(rows, self.keys[0], keys)
        if len(versions) <= 1:
            rows = salted_join(
                rows, keys.distinct(), keys.columns, skewed_keys, "left_semi", self.keys
            )
        else:
            # Join all versions at once so that selecting the latest record can reuse the join's shuffle.
            rows = salted_join(
                rows, keys.distinct(), keys.columns, skewed_keys, "inner", self.keys
            )
            rows = self._latest(
                rows.fillna({"_deleted": False, "_version": -1})
            ).filter("NOT _deleted")
        return rows.select(*dict.fromkeys([self.keys[0], *self.columns]))

    def row_bound(self, before: int | None = None) -> int | None:
        """Return an upper bound on the row count of :meth:`read` without a scan, or None if unbucketed."""
        return (
            sum(layout.rows for layout in self._current(before).values())
            if self._bucket_rows
            else None
        )

    def _scans(
        self, versions: list[tuple[str, _BucketLayout]], lookup_keys: DataFrame | None
    ) -> list[DataFrame]:
        """Return one scan for the snapshot and one for any deltas, pruned to the buckets of ``lookup_keys``."""
        max_buckets = max((layout.buckets for _, layout in versions), default=1)
        bucket_ids, bucket_filter = None, lit(True)
        if lookup_keys is not None and max_buckets > 1:
            bucket_ids = lookup_keys.select(
                collect_set(_bucket(lookup_keys.columns[0], max_buckets))
            ).first()[0]
            bucket_filter = _bucket(self.keys[0], max_buckets).isin(bucket_ids)
        version_groups = [versions[:1], versions[1:]] if versions[1:] else [versions]
        return [
            self._scan(group, bucket_ids).filter(bucket_filter)
            for group in version_groups
        ]

    def _merged(self, scans: list[DataFrame], num_versions: int) -> DataFrame:
        snapshot = scans[0].select(*self.columns)
        changes = scans[-1]
        if num_versions <= 1:
            return snapshot
        unchanged = snapshot.join(changes, self.keys, "left_anti").select(*self.columns)
        latest_changes = changes if num_versions == 2 else self._latest(changes)
        return unchanged.union(
            latest_changes.filter("NOT _deleted").select(*self.columns)
        )

    def _scan(
        self, versions: list[tuple[str, _BucketLayout]], bucket_ids: list[int] | None
    ) -> DataFrame:
        """Scan ``versions``. Bucket counts are powers of two, so ids map to coarser layouts by modulo."""
        paths = []
        for name, layout in versions:
            path = f"{self.path}/{name}"
            if bucket_ids is not None and layout.buckets > 1:
                path += f"/*/_bucket={{{','.join({str(bucket % layout.buckets) for bucket in bucket_ids})}}}"
            if first_glob_match(self.spark, path):
                paths.append(path)
        if paths:
            return self.spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest_record = max_by(
            struct(*self._values, "_deleted", "_version"), "_version"
        ).alias("last")
        return (
            changes.groupBy(*self.keys).agg(latest_record).select(*self.keys, "last.*")
        )

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        count: int | None = None,
        sliced: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``.

        If the rows are cheap to read, pass ``count`` to avoid materializing them just to count them.
        Set ``sliced`` if they are already partitioned by :func:`key_slice` to skip the shuffle as well.
        """
        version = self.latest_version() + 1 if version is None else version
        self._write(rows.select(*self.columns), version, "snapshot", count, sliced)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
        count: int | None = None,
        sliced: bool = False,
    ) -> None:
        """Apply ``upserts`` and remove the keys in ``deletes``. Each key must appear at most once.

        Streaming jobs pass the batch id as ``version``, so a retried batch overwrites its own output.
        ``count`` and ``sliced`` work as in :meth:`replace` and describe both inputs combined.
        """
        version = self.latest_version() + 1 if version is None else version
        changes = upserts.select(*self.columns, lit(False).alias("_deleted"))
        if deletes is not None:
            changes = union_all(
                [changes, deletes.select(*self.keys, lit(True).alias("_deleted"))]
            )
        changes = changes.selectExpr("*", f"{version}L AS _version")
        versions = list(self._current(version).items())
        row_counts = [layout.rows for _, layout in versions]
        if not versions:
            self.replace(upserts, version, count, sliced)
        elif len(versions) <= CHANGES_PER_SNAPSHOT:
            self._write(changes, version, "changes", count, sliced)
        elif sum(row_counts[1:]) < _COMPACTION_RATIO * row_counts[0]:
            self._write(
                self._latest(union_all([self._scan(versions[1:], None), changes])),
                version,
                "folded",
            )
        else:
            changes = materialize(changes)
            unchanged = self.read(version).join(changes, self.keys, "left_anti")
            self.replace(
                union_all([unchanged, changes.filter("NOT _deleted")]), version
            )

    def reconcile(
        self,
        wanted: DataFrame,
        existing: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Sync the ``existing`` rows (by default the whole table) to ``wanted``, writing only the diff.

        Returns the changed keys with ``old`` and ``new`` structs, which are null where the row is
        absent. Skips the write if nothing changed.
        """
        existing = self.read(version) if existing is None else existing
        old, new = (
            rows.select(*self.keys, struct(*self._values).alias(name))
            for name, rows in (("old", existing), ("new", wanted))
        )
        diff, stats = materialize_with_stats(
            old.join(new, self.keys, "full").filter("NOT old <=> new")
        )
        if stats["count"]:
            upserts = diff.filter("new IS NOT NULL").select(*self.keys, "new.*")
            self.merge(upserts, diff.filter("new IS NULL"), version, stats["count"])
        return diff

    def _write(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        count: int | None = None,
        sliced: bool = False,
    ) -> None:
        name = f"{version:010d}-{kind}"
        partition_columns = {}
        if self._bucket_rows:
            if count is None:
                rows, stats = materialize_with_stats(rows)
                count = stats["count"]
            buckets = 1 << (max(count - 1, 0) // self._bucket_rows).bit_length()
            partition_columns = {
                "_layout": lit(f"{count}x{buckets}"),
                "_bucket": _bucket(self.keys[0], buckets),
            }
            rows = rows.withColumns(partition_columns)
            rows = (
                rows.hint("rebalance", "_bucket")
                if buckets > 1 and not sliced
                else rows
            )
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_columns).parquet(f"{self.path}/{name}")
        self._own.add(name)
        if kind != "changes" and self._expire:
            # Retain the versions this write supersedes, for active readers and in case it is retried.
            for expired_name in self._own - {name, *self._current(version)}:
                fs, folder = locate(self.spark, f"{self.path}/{expired_name}")
                fs.delete(folder, True)
                self._own.remove(expired_name)


def key_slice(column: str) -> Column:
    """Return a partitioning expression aligned with the buckets, so that writes produce few files."""
    return _bucket(column, _NUM_KEY_SLICES)


def _bucket(column: str, count: int) -> Column:
    return pmod(xxhash64(column), lit(count))


def _number(folder: str) -> int:
    return int(folder.split("-")[0])


def _folders_from_latest(kind: str, folders: list[str]) -> list[str]:
    return folders[
        max((i for i, name in enumerate(folders) if name.endswith(kind)), default=0) :
    ]
