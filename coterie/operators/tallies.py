"""Combine metrics from several DataFrames by union and aggregation, avoiding join fan-out and skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Union ``dfs`` and sum each non-key column per key, returning 0 where there are no values."""
    rows = union_all(dfs)
    metric_columns = [name for name in rows.columns if name not in by]
    return rows.groupBy(*by).agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns]
    )
