"""Sinks shared by all streaming jobs: a checkpoint and keyed tables versioned by batch id.

On restart, Spark replays the unfinished batch with the same id. Each batch reads the table versions
before its id and writes under that id, so no row is lost or double-counted. There are no watermarks,
because late data is always counted. State therefore grows without bound and is kept in RocksDB.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from coterie.scratch import scratch_scope
from coterie.settings import BUCKET_ROWS
from coterie.sources.store import KeyedTable

# Keep state on disk instead of the heap, and upload only each batch's changes when checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Enough for the keys of a batch of about a thousand rows.
_SMALL_BROADCAST_BYTES = 64 * 1024


@contextmanager
def small_broadcasts(*sessions: SparkSession) -> Iterator[None]:
    """Temporarily lower the auto-broadcast join threshold of ``sessions``.

    Spark's threshold applies per join. A batch runs about a hundred joins, which together would send its rows
    through the driver dozens of times. Sessions that already have a lower threshold are left unchanged.
    """
    with ExitStack() as stack:
        for spark in sessions:
            if spark._jconf.autoBroadcastJoinThreshold() > _SMALL_BROADCAST_BYTES:
                if (
                    original_threshold := spark.conf.get(_BROADCAST_THRESHOLD_KEY, None)
                ) is None:
                    stack.callback(spark.conf.unset, _BROADCAST_THRESHOLD_KEY)
                else:
                    stack.callback(
                        spark.conf.set, _BROADCAST_THRESHOLD_KEY, original_threshold
                    )
                spark.conf.set(_BROADCAST_THRESHOLD_KEY, _SMALL_BROADCAST_BYTES)
        yield


def create_state_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> KeyedTable:
    """Create a bucketed table for streaming state that expires its outdated versions."""
    return KeyedTable(spark, path, schema, keys, BUCKET_ROWS.of(spark), expire=True)


def foreach_batch_writer(
    updates: DataFrame, path: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch of changed rows to ``batch_fn``. The caller sets the trigger."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{path}/checkpoint")


def upsert_writer(updates: DataFrame, path: str, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the changed rows of a streaming aggregate into ``table``.

    Spark reads the state store provider from the session, so RocksDB is set there unless one is configured.
    """
    conf = updates.sparkSession.conf
    for key, value in _STATE_STORE_SETTINGS.items():
        conf.set(key, conf.get(key, value))
    return foreach_batch_writer(
        updates,
        path,
        lambda batch_df, batch_id: table.merge(batch_df, version=batch_id),
    )
