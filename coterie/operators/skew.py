"""Joins that keep tasks balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from coterie.scratch import materialize_with_stats
from coterie.settings import HOT_KEY_ROWS

# Caps the size of the broadcast hot key table. Any key beyond the cap has under 0.001% of the rows
# and is left to adaptive query execution.
MAX_HOT_KEYS = 100_000
MIN_SHARDS = 16
MAX_SHARDS = 4_096

# Expected number of sampled rows for a key at the threshold when estimating frequencies.
_SAMPLES_PER_KEY = 64

# A tiled self-join splits a hot key's rows into stripes and joins each pair of stripes separately.
STRIPE_ROWS = 1_024
MAX_STRIPES = 128

# Maximum size of a broadcast Bloom filter, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**17


def estimate_frequencies(
    rows: DataFrame, groupings: Sequence[Sequence[str]], threshold: int
) -> DataFrame:
    """Return the keys of each grouping with their ``sampled`` row count and estimated ``frequency``.

    Estimates are reliable for keys with at least ``threshold`` rows. Sampling is sufficient because
    they only affect how work is partitioned, never the results.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_KEY / threshold)
    keys = [key for grouping in groupings for key in grouping]
    groups = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupingSets(groupings, *keys)
    )
    return groups.agg(
        F.count("*").alias("sampled"),
        expr(f"bigint(count(*) / {sample_fraction}D) AS frequency"),
    )


def compute_shard_counts(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent hot ``keys``, each with a shard count based on its ``frequency``."""
    threshold = HOT_KEY_ROWS.of(frequencies.sparkSession)
    sorted_hot_keys = frequencies.filter(f"frequency > {threshold}").orderBy(
        desc("frequency"), *keys
    )
    shard_count_expr = f"int(least(ceil({MIN_SHARDS} * frequency / {threshold}), {MAX_SHARDS})) AS _shards"
    return sorted_hot_keys.limit(MAX_HOT_KEYS).selectExpr(*keys, shard_count_expr)


def hot_keys(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame | None:
    """Return the keys of ``rows`` that are too frequent for one task, or None if there are none.

    ``at_most`` is a known upper bound on the rows per key. Sampling is skipped if it does not exceed
    the hot key threshold.
    """
    threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    if at_most is not None and at_most <= threshold:
        return None
    hot, stats = materialize_with_stats(
        compute_shard_counts(estimate_frequencies(rows, [keys], threshold), keys)
    )
    return hot if stats["count"] else None


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting each ``hot`` key and replicating its lookup rows to every shard.

    ``hot`` comes from :func:`hot_keys`, for the join keys ``on`` or a prefix of them. ``how`` is inner, left,
    left_semi or left_anti. Rows are assigned to shards by a hash of ``salt_columns`` (default: all columns).
    """
    on = list(on)
    if hot is None:
        return rows.join(lookup, on, how)
    keys = on[: len(hot.columns) - 1]
    shards_by_key = broadcast(hot.toDF(*keys, "_shards"))
    shard_count = coalesce("_shards", lit(1))
    salted_rows = rows.join(shards_by_key, keys, "left").select(
        *rows.columns,
        pmod(xxhash64(*salt_columns or rows.columns), shard_count)
        .cast("int")
        .alias("_shard"),
    )
    replicated_lookup = lookup.join(shards_by_key, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), shard_count - 1)).alias("_shard")
    )
    return salted_rows.join(replicated_lookup, [*on, "_shard"], how).drop("_shard")


def auto_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Detect the hot keys of ``rows`` and run a :func:`salted_join`."""
    return salted_join(rows, lookup, on, hot_keys(rows, on, at_most), how)


def salted_join_by_count(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], count: str
) -> DataFrame:
    """Run a :func:`salted_join` using the key frequencies in the ``count`` column of a materialized ``lookup``."""
    hot, stats = materialize_with_stats(
        compute_shard_counts(lookup.select(*on, col(count).alias("frequency")), on)
    )
    return salted_join(rows, lookup, on, hot if stats["count"] else None)


def apply_bloom_filter(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep the ``rows`` whose ``column`` value is in the single column of ``keys``, allowing false positives.

    The keys are hashed into a broadcast bitmap of bounded size, so most non-matching rows are dropped
    without a shuffle.
    """

    def hash_to_word_and_mask(key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key.cast(rows.schema[column].dataType), lit("sieve"))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS)), bit_mask

    word_index, bit_mask = hash_to_word_and_mask(col(keys.columns[0]))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = hash_to_word_and_mask(col(column))
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bloom_filter), is_bit_set, "left_semi")


def with_shard_counts(rows: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Add a ``_shards`` column with the shard count of each row's key, or 1 for keys not in ``hot``."""
    if hot is None:
        return rows.withColumn("_shards", lit(1))
    return rows.join(broadcast(hot), hot.columns[:-1], "left").fillna(1, "_shards")


def with_group_size(rows: DataFrame, key: str, name: str = "size") -> DataFrame:
    """Add the row count per ``key`` to each row, without shuffling a large group into one partition."""
    rows, stats = materialize_with_stats(rows)
    group_sizes = rows.groupBy(key).agg(F.count("*").alias(name))
    return auto_salted_join(rows, group_sizes, [key], at_most=stats["count"]).select(
        *rows.columns, name
    )


def tiled_self_join(
    rows: DataFrame,
    key: str,
    member: str,
    key_rows: str | None,
    left_only: str | None = None,
) -> DataFrame:
    """Self-join ``rows`` on ``key`` with aliases ``x`` and ``y``; ``left_only`` filters the ``x`` side.

    ``key_rows`` names a column with the approximate row count per key, or null for infrequent keys.
    A hot key's rows are hashed into stripes by ``member``, and each pair of stripes is joined in its
    own tile, so no task processes the whole key. Pass None for ``key_rows`` if there are no hot keys.
    """
    join_keys, dedup_condition = [key], "true"
    if key_rows is not None:
        stripe_count_expr = (
            f"int(least(ceil(coalesce({key_rows}, 1) / {STRIPE_ROWS}), {MAX_STRIPES}))"
        )
        rows = rows.selectExpr(
            "*",
            f"pmod(hash({member}), {stripe_count_expr}) AS _own",
            f"explode(sequence(0, {stripe_count_expr} - 1)) AS _other",
        ).withColumn(
            "_tile",
            expr(f"least(_own, _other) * {MAX_STRIPES} + greatest(_own, _other)"),
        )
        join_keys = [key, "_tile"]
        dedup_condition = f"x._own <> y._own OR _tile = x._own * {MAX_STRIPES + 1}"
    left = rows if left_only is None else rows.filter(left_only)
    # Force a sort-merge join. A broadcast join would copy every tile to every task and generate all
    # pairs in the few tasks that scan the input.
    return (
        left.alias("x")
        .join(rows.alias("y").hint("merge"), join_keys)
        .filter(dedup_condition)
    )
