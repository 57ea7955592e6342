"""Manage intermediate tables in the cluster's shared checkpoint directory.

Iterative operators truncate their lineage by writing a Parquet table and reading it back. The
table survives executor loss and gives Spark accurate size statistics for broadcast decisions.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from coterie.sources.paths import locate

# Directory for new tables: set by the thread's innermost scope, with a per-process default.
_scratch_folder: ContextVar[str] = ContextVar(
    "scratch_folder", default=f"coterie-{uuid.uuid4().hex}"
)

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_PARQUET_WRITE_OPTIONS = {
    # Spark uses file size to decide whether to broadcast, so keep it close to the in-memory size.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="coterie-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this process's scratch directory."""
    return f"{_get_scratch_root(spark)}/{_scratch_folder.get()}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate lineage."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"))


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. The tables must no longer be in use."""
    for table in tables:
        fs, table_dir = locate(table.sparkSession, _written.pop(table))
        fs.delete(table_dir, True)


def materialize_with_stats(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the table with its ``count`` and the given SQL ``aggregates``."""
    table = materialize(rows)
    agg_exprs = [
        f"{sql} AS `{name}`"
        for name, sql in {"count": "count(1)", **aggregates}.items()
    ]
    return table, table.selectExpr(*agg_exprs).collect()[0].asDict()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set the Spark config ``key`` to ``value``, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each query in the block, unless the session config overrides this.

    Spark otherwise keeps them until a later garbage collection, so large shuffles accumulate on disk.
    """
    return default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


class Workspace:
    """Context manager that directs scratch tables written in its block to a new directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"{_scratch_folder.get()}/{uuid.uuid4().hex}"

    def __enter__(self) -> "Workspace":
        self._outer = _scratch_folder.set(self._name)
        return self

    def __exit__(self, *exc_info) -> None:
        _scratch_folder.reset(self._outer)

    def clear(self) -> None:
        """Delete the workspace directory. Its tables must no longer be in use."""
        fs, workspace_dir = locate(
            self._spark, f"{_get_scratch_root(self._spark)}/{self._name}"
        )
        fs.delete(workspace_dir, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the block and delete it on exit.

    Write or collect the results inside the block: afterwards they can no longer be computed.
    """
    with Workspace(spark) as workspace:
        try:
            yield
        finally:
            workspace.clear()


def run_in_scratch_scope(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``work`` and delete its intermediate tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write(work(), path)


class IterationScratch:
    """Scratch space for loops in which each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._spark, self._previous = spark, None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration in a new workspace, then delete the previous iteration's tables."""
        with Workspace(self._spark) as workspace:
            yield
        if self._previous:
            self._previous.clear()
        self._previous = workspace
