"""LSM-style sorted runs: Parquet tables with identical bucketing and sort order, for sort-merge joins."""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, inline, struct

from coterie.sources.paths import list_committed_folders, locate


class SortedRun(NamedTuple):
    """Metadata for a run that covers batches ``first`` to ``last`` and has been compacted ``level`` times."""

    first: int
    last: int
    level: int
    name: str


class SortedRunStore:
    """A store of runs in ``folder``, each with the given ``schema`` and ``buckets`` files sorted by ``key``.

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into a single run at the
    next. This keeps the number of runs small and rewrites each row once per level. A run becomes visible only
    once it is fully written, so an interrupted job can resume. Only one job may write to a folder at a time,
    and the number of buckets must not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        buckets: int,
        fanout: int,
    ):
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, not {fanout}")
        self.spark = spark
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.fanout = fanout
        self.folder = locate(spark, folder)[1].toString()
        self.runs: list[SortedRun] = []
        self._tables: dict[SortedRun, DataFrame] = {}
        self._written: set[SortedRun] = set()
        matches = (
            re.fullmatch(r"run-(\d+)-(\d+)-(\d+)-(\d+)-\w+", name)
            for name in list_committed_folders(spark, folder)
        )
        for match in sorted(
            filter(None, matches), key=lambda match: (int(match[1]), -int(match[2]))
        ):
            if int(match[4]) != buckets:
                raise ValueError(
                    f"{folder} holds runs of {match[4]} buckets, not {buckets}"
                )
            if int(match[1]) == self.batches:
                self.runs.append(
                    SortedRun(int(match[1]), int(match[2]), int(match[3]), match[0])
                )

    @property
    def batches(self) -> int:
        """The number of batches added so far."""
        return self.runs[-1].last + 1 if self.runs else 0

    def read(self, run: SortedRun) -> DataFrame:
        """Read a run as a bucketed table, so that joins on the key do not shuffle it."""
        if run not in self._tables:
            table = f"coterie_run_{uuid.uuid4().hex}"
            key_cols = ", ".join(self.key)
            path = f"{self.folder}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table} ({self.schema}) USING parquet"
                f" CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
            self._tables[run] = self.spark.table(table)
            # The table is external, so dropping it removes the catalog entry but leaves the files readable.
            self.spark.sql(f"DROP TABLE {table}")
        return self._tables[run]

    def rows(self, runs: Sequence[SortedRun] | None = None) -> DataFrame:
        """Read the rows of the given ``runs``, or of all runs by default."""
        # Use one unbucketed scan: Spark 4.1 wrongly treats a union of bucketed scans as partitioned by key.
        paths = [f"{self.folder}/{run.name}" for run in runs or self.runs]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge_anti_join(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in any run. ``df`` is shuffled and sorted only once."""
        df = df.repartition(self.buckets, *self.key)
        for run in self.runs:
            df = df.join(
                self.read(run).select(*self.key).hint("merge"),
                list(self.key),
                "left_anti",
            )
        return df

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the entries from all runs whose key appears in ``df``, without shuffling any run."""
        joined = df.select(*self.key).repartition(self.buckets, *self.key).distinct()
        for run_idx, run in enumerate(self.runs):
            entries = self.read(run).select(
                *self.key, struct("*").alias(f"entry_{run_idx}")
            )
            joined = joined.join(entries.hint("merge"), list(self.key), "left")
        return joined.select(
            inline(array_compact(array(*joined.columns[len(self.key) :])))
        )

    def add(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``df`` as the next batch and compact full levels. ``combine`` must return one row per key."""
        self.runs.append(self._write(df, combine, self.batches, self.batches, level=0))
        while (
            len(self.runs) >= self.fanout
            and self.runs[-self.fanout].level == self.runs[-1].level
        ):
            inputs = self.runs[-self.fanout :]
            merged = self._write(
                self.rows(inputs),
                combine,
                inputs[0].first,
                inputs[-1].last,
                inputs[0].level + 1,
            )
            self.runs[-self.fanout :] = [merged]
            # Superseded runs written by an earlier job are ignored from now on, but not deleted.
            for run in self._written.intersection(inputs):
                fs, path = locate(self.spark, f"{self.folder}/{run.name}")
                fs.delete(path, True)

    def _write(
        self, df: DataFrame, combine: Callable, first: int, last: int, level: int
    ) -> SortedRun:
        attempt_id = uuid.uuid4().hex
        run = SortedRun(
            first,
            last,
            level,
            f"run-{first:06d}-{last:06d}-{level}-{self.buckets}-{attempt_id}",
        )
        writer = combine(df.repartition(self.buckets, *self.key)).write.format(
            "parquet"
        )
        writer = writer.bucketBy(self.buckets, *self.key).sortBy(*self.key)
        writer.saveAsTable(
            f"coterie_run_{attempt_id}", path=f"{self.folder}/{run.name}"
        )
        self.spark.sql(f"DROP TABLE coterie_run_{attempt_id}")
        self._written.add(run)
        return run
