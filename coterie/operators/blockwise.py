"""Iterative processing that keeps large tables co-partitioned and shuffles only each iteration's messages.

A DataFrame loses its partitioning when it is written or passed through NumPy, so it would be reshuffled in
every iteration. RDDs that share a partitioner can be combined without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coterie.kernels.bundles import MessageBatch, pack_bundles, unpack_bundles
from coterie.settings import TASK_EDGES

# Minimum row count that justifies using a separate core.
_MIN_ROWS = 100_000

# Lower bound on a task's row capacity, regardless of the configured limit.
_MIN_BLOCK_SIZE = 64

# Number of Arrow batches combined before packing messages.
_NUM_BATCHES = 50


class Held(NamedTuple):
    """Block-partitioned data: rows of ``width`` integers, or one cached value per block if ``width`` is None."""

    parts: dict[int, RDD]
    width: int | None

    def union(self, other: "Held") -> "Held":
        """Return the rows of this dataset and ``other`` combined."""
        return Held(self.parts | other.parts, self.width)

    def release(self) -> None:
        """Unpersist the underlying RDDs."""
        for rdd in self.parts.values():
            rdd.unpersist()


class Blocks:
    """A set of ``count`` partitions. Each ``func`` receives a block index and its partition of each input."""

    def __init__(self, spark: SparkSession, count: int):
        self.spark = spark
        self.count = count
        self._tag = 0

    @classmethod
    def for_rows(cls, spark: SparkSession, row_count: int) -> "Blocks":
        """Create enough blocks that each holds roughly ``spark.coterie.taskEdges`` rows or fewer."""
        parallelism = min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS)
        return cls(
            spark,
            max(
                1,
                parallelism,
                math.ceil(row_count / max(TASK_EDGES.of(spark), _MIN_BLOCK_SIZE)),
            ),
        )

    def deal(
        self, df: DataFrame, route: Callable[[np.ndarray], MessageBatch], width: int
    ) -> Held:
        """Shuffle a DataFrame of non-null integers into blocks; ``route`` maps a chunk of rows to messages."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in batched(batches, _NUM_BATCHES):
                columns = [
                    column.to_numpy() for column in pa.Table.from_batches(chunk).columns
                ]
                if bundles := dict(pack_bundles(*route(np.array(columns, np.int64)))):
                    yield pa.record_batch(
                        {"block": list(bundles), "bundle": list(bundles.values())}
                    )

        return self._shuffled(
            df.mapInArrow(pack_batches, "block bigint, bundle binary").rdd, width
        )

    def send(
        self, func: Callable[..., MessageBatch], *inputs: Held, width: int
    ) -> Held:
        """Shuffle the messages returned by ``func`` to their destination blocks."""
        return self._shuffled(
            self._run(func, inputs).flatMap(lambda result: pack_bundles(*result[1])),
            width,
        )

    def keep(self, func: Callable, *inputs: Held) -> Held:
        """Persist the result of ``func`` in each partition. Spark recomputes lost values."""
        tag = self._tag = self._tag + 1
        values = self._run(func, inputs).mapValues(lambda value: (tag, value))
        return Held({tag: values.persist(StorageLevel.MEMORY_AND_DISK)}, None)

    def total(self, func: Callable[..., np.ndarray], *inputs: Held) -> np.ndarray:
        """Sum the small arrays returned by ``func`` element-wise across all blocks."""
        return self._run(func, inputs).values().reduce(np.add)

    def table(
        self, func: Callable[..., Sequence[np.ndarray]], *inputs: Held, schema: str
    ) -> DataFrame:
        """Build a DataFrame from the ``bigint`` and ``double`` columns returned by ``func``."""
        fields = StructType.fromDDL(schema)
        dtypes = {
            field.name: "f8" if field.dataType.typeName() == "double" else "i8"
            for field in fields
        }

        def serialize_columns(columns: Sequence[np.ndarray]) -> list[bytes]:
            return [
                np.asarray(column, dtype).tobytes()
                for column, dtype in zip(columns, dtypes.values())
            ]

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                columns = {
                    name: np.frombuffer(block[name], dtype)
                    for name, dtype in dtypes.items()
                }
                yield from pa.table(columns).to_batches(_MIN_ROWS)

        binary_schema = ", ".join(f"{name} binary" for name in dtypes)
        blocks = self.spark.createDataFrame(
            self._run(func, inputs).values().map(serialize_columns), binary_schema
        )
        return blocks.mapInArrow(deserialize_batches, fields)

    def _shuffled(self, bundles: RDD, width: int) -> Held:
        tag = self._tag = self._tag + 1
        return Held(
            {
                tag: bundles.mapValues(lambda bundle: (tag, bundle)).partitionBy(
                    self.count
                )
            },
            width,
        )

    def _run(self, func: Callable, inputs: Sequence[Held]) -> RDD:
        input_specs = [(list(dataset.parts), dataset.width) for dataset in inputs]

        def process_partition(block: int, records: Iterator[tuple]) -> Iterator[tuple]:
            values_by_tag = defaultdict(list)
            for _, (tag, value) in records:
                values_by_tag[tag].append(value)
            args = [
                ([value for tag in tags for value in values_by_tag[tag]], width)
                for tags, width in input_specs
            ]
            yield block, func(
                block,
                *[
                    unpack_bundles(values, width) if width else values[0]
                    for values, width in args
                ],
            )

        combined = self.spark.sparkContext.union(
            list(
                {
                    tag: rdd for dataset in inputs for tag, rdd in dataset.parts.items()
                }.values()
            )
        )
        if combined.getNumPartitions() != self.count:
            raise ValueError("all inputs must be held by the same blocks")
        return combined.mapPartitionsWithIndex(
            process_partition, preservesPartitioning=True
        )
