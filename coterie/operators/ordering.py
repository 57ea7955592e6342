"""Ranks and running totals that never sort a whole table, or a whole group, in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from coterie.scratch import materialize_with_stats

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_by: str | list[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark keeps only ``k`` rows per group and input partition before it shuffles.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in ``order_by`` order. Only one summary row per partition is collected."""
    partitioned = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    partitioned, stats = materialize_with_stats(
        partitioned, last="coalesce(max(_range), 0)"
    )
    offsets = [1] * (stats["last"] + 1)
    if stats["last"]:
        partition_stats = (
            partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
        )
        next_row_number = 1
        for partition_id, first_serial, row_count in sorted(partition_stats):
            offsets[partition_id] = next_row_number - first_serial
            next_row_number += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned.select(
        *df.columns, expr(f"_serial + {offset_expr}").alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    totals: dict[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum for each of ``totals``, within the groups defined by ``by``.

    Rows are range-partitioned, so a large group spans many partitions. Each partition is summed independently,
    then offset by the group's total from preceding partitions. ``order_by`` must have no ties.
    """
    value_columns = {
        f"_{name}": col(c) if isinstance(c, str) else c for name, c in totals.items()
    }
    partitioned = df.repartitionByRange(*by, *order_by).withColumns(
        {**value_columns, "_range": spark_partition_id()}
    )
    partitioned, stats = materialize_with_stats(partitioned, last="max(_range)")
    window = Window.partitionBy("_range", *by).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {name: F.sum(f"_{name}").over(window) for name in totals}
    if stats["last"]:
        partitioned = partitioned.join(
            broadcast(_compute_range_offsets(partitioned, by, list(totals))),
            ["_range", *by],
            "left",
        )
        sums = {
            name: sums[name] + coalesce(f"_carried_{name}", lit(0)) for name in totals
        }
    return partitioned.select(
        *df.columns, *[total.alias(name) for name, total in sums.items()]
    )


def _compute_range_offsets(
    partitioned: DataFrame, by: Sequence[str], names: list[str]
) -> DataFrame:
    """Return each group's totals from preceding partitions.

    Only a partition's first group can start in an earlier one, so there is at most one row per partition.
    """
    subtotals = partitioned.groupBy("_range", *by).agg(
        *[F.sum(f"_{name}").alias(f"_{name}") for name in names]
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.sum(f"_{name}").over(preceding_window).alias(f"_carried_{name}")
        for name in names
    ]
    return subtotals.select("_range", *by, *offsets).filter(
        f"_carried_{names[0]} IS NOT NULL"
    )
