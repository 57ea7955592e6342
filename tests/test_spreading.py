"""Test that salted joins and range-partitioned totals preserve results while splitting hot keys across tasks."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from coterie.operators.ordering import with_running_totals, with_row_number
from coterie.operators.skew import MIN_SHARDS, hot_keys, auto_salted_join
from coterie.settings import HOT_KEY_ROWS
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_rows_equal,
    overridden,
    collect_rows,
)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 3,000 rows, half with key 0, with broadcast joins and partition coalescing disabled."""
    with overridden(
        spark,
        NO_COALESCE_SETTINGS
        | {HOT_KEY_ROWS: 30, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield spark.range(3_000).selectExpr("IF(id % 2 = 0, 0, id % 400) AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 400, 3).selectExpr(
        "id AS key", "explode(array('x', 'y')) AS value"
    )
    assert_rows_equal(
        auto_salted_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    assert_rows_equal(hot_keys(skewed, ["key"]), [(0, 50 * MIN_SHARDS)])
    joined_df = auto_salted_join(skewed, spark.range(400).toDF("key"), ["key"])
    partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 750


def test_row_numbers_are_consecutive_across_partitions(skewed):
    expected = sorted(collect_rows(skewed), key=lambda row: (row[0], -row[1]))
    assert_rows_equal(
        with_row_number(skewed, ["key", desc("id")]),
        [(*row, n) for n, row in enumerate(expected, 1)],
    )


def test_running_totals_accumulate_across_partitions(skewed):
    result_df = with_running_totals(skewed.select("id"), ["id"], {"total": "id"})
    assert_rows_equal(result_df, enumerate(accumulate(range(3_000))))


def test_running_totals_reset_per_group(skewed):
    totals, expected = Counter(), []
    for key, value in sorted(collect_rows(skewed), reverse=True):
        totals[key] += value
        expected.append((key, value, totals[key]))
    assert_rows_equal(
        with_running_totals(skewed, [desc("id")], {"total": "id"}, by=["key"]), expected
    )
