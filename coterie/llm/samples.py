"""Bounded samples for model fitting that are deterministic across reruns and task retries."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(
    df: DataFrame, key_cols: list[Column | str], sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest key hashes, or all rows if there are fewer.

    ``key_cols`` must form a unique key, and ``total_rows`` is the row count of ``df``. A plain limit would
    send ``sample_size`` rows from every partition to one task. Since hashes are uniform, a map-side filter
    first drops all but about ``sample_size`` rows; the margin keeps the probability of an undersized
    sample below one in a billion.
    """
    key_hash = xxhash64(*key_cols)
    expected_rows = sample_size + 7 * math.isqrt(sample_size) + 50
    max_hash = min(-(2**63) + 2**64 * expected_rows // max(total_rows, 1), 2**63 - 1)
    return (
        df.filter(key_hash <= max_hash).orderBy(key_hash, *key_cols).limit(sample_size)
    )
