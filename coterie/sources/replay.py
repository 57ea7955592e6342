"""Backfill a streaming job by replaying a stored table as batches of files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.streaming import DataStreamWriter

from coterie.scratch import new_scratch_path


def replay_as_stream(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    batch_filters: Sequence[Column] = (),
) -> None:
    """Stream all rows of ``df`` through the writer returned by ``build_writer``.

    Each row is assigned to the batch of its first match in ``batch_filters``; unmatched rows go in a
    final batch. The query stops after each batch and restarts from its checkpoint for the next,
    like a scheduled streaming job.
    """
    spark = df.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    assigned_batch = coalesce(
        *[when(cond, i) for i, cond in enumerate(batch_filters)],
        lit(len(batch_filters))
    )
    for batch_index in range(len(batch_filters) + 1):
        df.filter(assigned_batch == batch_index).write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(df.schema).parquet(input_dir)
        build_writer(stream).trigger(availableNow=True).start().awaitTermination()
