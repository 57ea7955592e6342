"""Search many small in-memory indexes, each built from one shard of a reference table."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coterie.operators.tallies import sum_by_key
from coterie.scratch import materialize

_MAX_BROADCAST_SHARDS = 1_000


def search_shards[Index](
    references: DataFrame,
    probes: DataFrame,
    build: Callable[[pa.Table], Index],
    search: Callable[[Index, pa.Table], dict],
    schema: str,
    *,
    broadcast_size: int,
    slice_size: int,
) -> DataFrame:
    """Run all ``probes`` against their shard's index: ``search(build(references), probes)``.

    Both tables have an int ``shard`` and a ``size`` per row; the caller must bound the references per
    shard. ``search`` must accept any subset of a shard's probes and return the columns of ``schema``.

    The indexes of the hottest shards are broadcast, up to a total reference size of ``broadcast_size``,
    so their probes are processed without a shuffle. Probes for the remaining shards are salted into
    slices of about ``slice_size``, and the shard is replicated to each slice. This keeps broadcast
    and task sizes bounded regardless of input size or skew.
    """
    sizes = [
        references.selectExpr("shard", "size AS held"),
        probes.selectExpr("shard", "size AS asked"),
    ]
    shard_loads = materialize(
        sum_by_key(sizes, ["shard"]).where("held > 0 AND asked > 0")
    )
    hot_shards = _select_hot_shards(shard_loads, broadcast_size)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_slice(shard_refs: pa.Table, shard_probes: pa.Table) -> pa.Table:
        if not (shard_refs.num_rows and shard_probes.num_rows):
            return arrow_schema.empty_table()
        return pa.table(search(build(shard_refs), shard_probes), arrow_schema)

    slice_counts = shard_loads.where(f"asked > {slice_size}").selectExpr(
        "shard", f"ceil(asked / {slice_size}) AS slices"
    )
    slice_counts = materialize(slice_counts)
    num_slices = coalesce("slices", lit(1))
    is_hot = col("shard").isin(hot_shards)
    replicated_refs = references.where(~is_hot).join(slice_counts, "shard", "left")
    replicated_refs = replicated_refs.select(
        *references.columns, explode(sequence(lit(0), num_slices - 1)).alias("slice")
    )
    salted_probes = (
        probes.toDF(*probes.columns)
        .where(~is_hot)
        .join(slice_counts.toDF(*slice_counts.columns), "shard", "left")
    )
    salted_probes = salted_probes.select(
        *probes.columns, pmod(xxhash64(*probes.columns), num_slices).alias("slice")
    )
    cogrouped = replicated_refs.groupBy("shard", "slice").cogroup(
        salted_probes.groupBy("shard", "slice")
    )
    results = cogrouped.applyInArrow(search_slice, schema)
    if not hot_shards:
        return results

    def build_serialized_index(shard_refs: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard_refs["shard"][:1],
                "packed": [cloudpickle.dumps(build(shard_refs))],
            }
        )

    serialized_indexes = (
        references.where(is_hot)
        .groupBy("shard")
        .applyInArrow(build_serialized_index, "shard int, packed binary")
    )
    indexes_bc = references.sparkSession.sparkContext.broadcast(
        dict(serialized_indexes.collect())
    )

    def search_hot_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = {}
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                if shard not in indexes:
                    indexes[shard] = cloudpickle.loads(indexes_bc.value[shard])
                shard_probes = pa.Table.from_batches(
                    [batch.filter(pc.equal(batch["shard"], shard))]
                )
                yield pa.record_batch(
                    search(indexes[shard], shard_probes), schema=arrow_schema
                )

    return results.unionByName(
        probes.where(is_hot).mapInArrow(search_hot_shards, schema)
    )


def _select_hot_shards(shard_loads: DataFrame, size_budget: int) -> list[int]:
    """Greedily select the shards with the highest probe-to-reference ratio that fit within ``size_budget``."""
    hot_shards = []
    if size_budget > 0:
        ranked = shard_loads.orderBy(expr("held / asked"), "shard").limit(
            _MAX_BROADCAST_SHARDS
        )
        for shard, shard_size in ranked.select("shard", "held").collect():
            if shard_size <= size_budget:
                hot_shards.append(shard)
                size_budget -= shard_size
    return hot_shards
