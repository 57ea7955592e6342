"""Find word pairs at edit distance 1: one inserted, deleted or substituted code point.

Two distinct words are one edit apart if and only if their common prefix and suffix lengths sum to at least
the longer word's length minus one. Each task encodes its words as padded code-point matrices, forward and
reversed, and computes both lengths with dense comparisons between blocks of rows.

Only blocks that can contain a match are compared. Words whose edit position is in ``[low, high)`` are
identical outside that range, so they hash to the same *bucket*. The range is bisected until the bucket is
small. Each pair is emitted only by the bucket whose range contains the first mismatch.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pmod

from coterie.operators.skew import salted_join_by_count
from coterie.operators.tallies import union_all
from coterie.scratch import materialize, materialize_with_stats

# Words per side of a comparison tile, reduced if the tile would exceed _TILE_CELLS.
_BLOCK_WORDS = 48
_TILE_CELLS = 4_000_000

# Approximate number of code points that a task holds in memory at a time.
_SHARD_CODE_POINTS = 500_000

# Buckets with at most this many words are not worth splitting, regardless of word length.
_SMALL_BUCKET_WORDS = 8

_SPLIT_RANGE_SQL = """inline(filter(
    array(struct(low, int((low + high) div 2) AS high), struct(int((low + high) div 2) AS low, high)),
    half -> half.low < half.high))"""
_BUCKET_SQL = (
    "xxhash64(width, low, high, left(word, low), right(word, width - high)) AS bucket"
)


def find_one_edit_pairs(
    counts: DataFrame, max_bucket_code_points: int = 2_048
) -> DataFrame:
    """Return ``(word, other, other_n)`` for every pair of words one edit apart, in both directions.

    ``counts`` contains distinct ``(word, n)`` rows. A bucket larger than ``max_bucket_code_points`` is split
    unless its range is a single position. In that case it contains at most one word per character of the
    alphabet, and all of its words are one edit apart.
    """
    entries = counts.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS width"
    )
    entries = entries.selectExpr("*", "0 AS low", "width AS high")
    leaf_buckets = []
    total_code_points = 0
    needs_split = f"size > {_SMALL_BUCKET_WORDS} AND size * width > {max_bucket_code_points} AND high - low > 1"
    while entries is not None:
        halves = entries.selectExpr("word", "n", "width", _SPLIT_RANGE_SQL).selectExpr(
            "*", _BUCKET_SQL
        )
        has_full_width_word = expr("any(length(word) = width) AS wide")
        bucket_sizes = halves.groupBy("bucket").agg(
            count("*").alias("size"), has_full_width_word
        )
        bucket_sizes = materialize(
            bucket_sizes.filter("size > 1 AND wide").drop("wide")
        )
        candidates, stats = materialize_with_stats(
            salted_join_by_count(halves, bucket_sizes, ["bucket"], "size"),
            crowded=f"count_if({needs_split})",
            points=f"coalesce(sum(IF({needs_split}, 0, width)), 0)",
        )
        leaf_buckets.append(candidates.filter(f"NOT ({needs_split})").drop("size"))
        total_code_points += stats["points"]
        entries = candidates.filter(needs_split) if stats["crowded"] else None
    num_shards = max(
        math.ceil(total_code_points / _SHARD_CODE_POINTS),
        4 * counts.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = union_all(leaf_buckets).groupBy(
        pmod("bucket", lit(num_shards)).alias("shard"), "width"
    )
    return buckets.applyInArrow(
        _compare_within_buckets, "word string, other string, other_n bigint"
    )


def _compare_within_buckets(entries: pa.Table) -> pa.Table:
    """Return the one-edit pairs within each bucket. All ``entries`` must have the same width."""
    entries = entries.sort_by("bucket")
    bucket, low, high = (entries[name].to_numpy() for name in ("bucket", "low", "high"))
    forward, reverse = _build_code_point_matrices(
        entries["word"], entries["width"][0].as_py()
    )
    is_full_width, pairs = forward[:, -1] >= 0, []
    for rows, columns in _iter_block_pairs(bucket, forward.shape[1]):
        prefix_len, suffix_len = (
            (m[rows, None] != m[None, columns]).argmax(axis=2)
            for m in (forward, reverse)
        )
        i, j = np.nonzero(prefix_len + suffix_len >= forward.shape[1] - 1)
        pairs.append(np.stack([i + rows.start, j + columns.start, prefix_len[i, j]]))
    i, j, edit_pos = np.concatenate(pairs, axis=1)
    is_valid = (
        (i < j) & (bucket[i] == bucket[j]) & (is_full_width[i] | is_full_width[j])
    )
    is_valid &= (low[i] <= edit_pos) & (edit_pos < high[i])
    word_idx = np.concatenate([i[is_valid], j[is_valid]])
    other_idx = np.concatenate([j[is_valid], i[is_valid]])
    words, counts = entries["word"], entries["n"]
    return pa.table(
        {
            "word": words.take(word_idx),
            "other": words.take(other_idx),
            "other_n": counts.take(other_idx),
        }
    )


def _build_code_point_matrices(
    words: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code-point matrices with one row per word, right-padded with -1."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<i4")
    mask = np.arange(width) < pc.utf8_length(words).to_numpy()[:, None]
    forward, reverse = np.full((2, *mask.shape), -1, np.int32)
    forward[mask] = code_points
    reverse[::-1][mask[::-1]] = code_points[::-1]
    return forward, reverse


def _iter_block_pairs(
    bucket_ids: np.ndarray, width: int
) -> Iterator[tuple[slice, slice]]:
    """Yield each pair of row blocks that share a bucket, exactly once. ``bucket_ids`` must be sorted."""
    block_size = max(min(_BLOCK_WORDS, math.isqrt(_TILE_CELLS // width)), 1)
    for row_start in range(0, len(bucket_ids), block_size):
        bucket_end = np.searchsorted(
            bucket_ids, bucket_ids[row_start : row_start + block_size][-1], side="right"
        )
        for col_start in range(row_start, bucket_end, block_size):
            yield slice(row_start, row_start + block_size), slice(
                col_start, min(col_start + block_size, bucket_end)
            )
