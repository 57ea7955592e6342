"""Rank the suffixes of byte strings by prefix doubling (Manber and Myers, 1993; Dementiev et al., 2008).

Suffixes with the same first h bytes share a rank, defined here as their minimum position. The pair of
ranks at p and p + h therefore identifies a prefix of 2h bytes. Each round sorts and reranks these pairs and
drops the suffixes that have become unique. Suffixes still tied at the threshold start a repeated substring.

Within a repeated substring, consecutive positions have consecutive ranks, so the rank table is run-length
encoded: the *run* ``(position, length, rank)`` means that ``position + i`` has rank ``rank + i`` for
``0 <= i < length``. Every suffix is ranked, but one shuffled row covers up to ``_TILE_SIZE`` of them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from coterie.llm.minimizers import doubling_steps, find_minimizer_runs
from coterie.llm.words import (
    extract_byte_ranges,
    iter_byte_slices,
    expand_ranges,
    utf8_bytes,
)
from coterie.operators.skew import salted_join_by_count, auto_salted_join
from coterie.scratch import run_in_scratch_scope, materialize, materialize_with_stats

# Runs are split at ranks that are multiples of this value, which bounds how many distinct runs can overlap.
_TILE_SIZE = 256

# Approximate number of runs that a task expands at a time.
_BATCH_ROWS = 2_048

# Distinct segments per minimizer are estimated by sampling. This is the sample size at the skew threshold.
_NUM_SAMPLED_SEGMENTS = 32

_RUNS_TYPE = "array<struct<offset: int, length: int, rank: bigint>>"

# Maps a batch and the (row, offset) of each suffix to small integer codes. Tied suffixes share a code.
RankFunction = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def find_tied_suffixes(
    regions: DataFrame, threshold: int, initial_bytes: int, max_group_size: int
) -> DataFrame:
    """Return ``(region, position, length, rank)`` runs of suffixes whose first ``threshold`` bytes repeat.

    ``regions`` has columns ``(region, bytes)``. A region is identified by the position of its first byte,
    and its last byte is followed by an unused position. The first round compares ``initial_bytes`` bytes
    directly, in groups of at most roughly ``max_group_size`` distinct segments.
    """
    spark = regions.sparkSession
    prefix_len = min(initial_bytes, threshold)
    runs = run_in_scratch_scope(
        spark, lambda: _compute_initial_ranks(regions, prefix_len, max_group_size)
    )
    for step in doubling_steps(prefix_len, threshold):
        if runs.isEmpty():
            break
        runs = run_in_scratch_scope(
            spark, lambda: _refine_ranks_by_doubling(runs, step)
        )
    return runs


def _compute_initial_ranks(
    regions: DataFrame, prefix_len: int, max_group_size: int
) -> DataFrame:
    """Return the runs of suffixes that are tied on their first ``prefix_len`` bytes.

    Consecutive prefixes with the same minimizer are shuffled as one text segment, keyed by that minimizer
    so that equal prefixes are co-located. Segments of a hot minimizer are split into individual prefixes,
    each keyed by its own hash.
    """

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_byte_slices(batch["bytes"])
        ):
            data, offsets = utf8_bytes(batch["bytes"])
            text_idx, start, length, minimizer = find_minimizer_runs(
                data, offsets, -(-prefix_len // 3), prefix_len
            )
            region = batch["region"].to_numpy()[text_idx]
            segment = extract_byte_ranges(
                data, offsets[text_idx] + start, length + prefix_len - 1
            )
            location = {"region": region, "position": region + start, "length": length}
            yield pa.record_batch({**location, "meeting": minimizer, "piece": segment})

    def encode_prefixes(
        batch: pa.RecordBatch, row: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        data, starts = utf8_bytes(batch["piece"])
        prefixes = pa.py_buffer(
            sliding_window_view(data, prefix_len)[starts[row] + offset]
        )
        prefixes = pa.Array.from_buffers(
            pa.binary(prefix_len), len(row), [None, prefixes]
        )
        return prefixes.dictionary_encode().indices.to_numpy()

    schema = "region bigint, position bigint, length int, meeting bigint, piece binary"
    segments = regions.select("region", "bytes").mapInArrow(split_segments, schema)
    modulus = max(max_group_size // _NUM_SAMPLED_SEGMENTS, 1)
    sample = segments.selectExpr("meeting", "xxhash64(piece) AS kind").filter(
        f"pmod(kind, {modulus}) = 0"
    )
    hot_keys, stats = materialize_with_stats(
        sample.distinct()
        .groupBy("meeting")
        .count()
        .filter(f"count * {modulus} > {max_group_size}")
    )
    if stats["count"]:
        flagged = auto_salted_join(segments, hot_keys, ["meeting"], "left")
        segments = flagged.selectExpr(
            "*", "explode(sequence(0, nvl2(count, length - 1, 0))) AS i"
        ).selectExpr(
            "region",
            "position + i AS position",
            "nvl2(count, 1, length) AS length",
            f"nvl2(count, xxhash64(substring(piece, i + 1, {prefix_len})), meeting) AS meeting",
            f"nvl2(count, substring(piece, i + 1, {prefix_len}), piece) AS piece",
        )
    digest = {"low": xxhash64("piece"), "high": xxhash64(lit(1), "piece")}
    return _rerank(segments, ["meeting"], "piece", digest, encode_prefixes)


def _refine_ranks_by_doubling(runs: DataFrame, step: int) -> DataFrame:
    """Return the runs of suffixes that are tied on both their own rank and the rank ``step`` bytes ahead."""

    def pair_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_rank_pairs(batch, step)
            for batch in _rebatch_by_group(batches, ["region"])
        )

    def encode_prefixes(
        batch: pa.RecordBatch, row: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        tile = np.cumsum(_is_group_start(batch, ["tile", "lag"])) - 1
        return (tile * _TILE_SIZE + batch["rank"].to_numpy() % _TILE_SIZE)[row] + offset

    sorted_runs = runs.repartition("region").sortWithinPartitions("position")
    pairs = sorted_runs.mapInArrow(
        pair_ranks,
        "region bigint, position bigint, rank bigint, stop bigint, lag bigint",
    )
    tiles_sql = (
        f"explode(sequence(rank div {_TILE_SIZE}, (stop - 1) div {_TILE_SIZE})) AS tile"
    )
    start_rank_sql = f"greatest(rank, tile * {_TILE_SIZE})"
    pairs = (
        materialize(pairs)
        .selectExpr("*", tiles_sql)
        .selectExpr(
            "region",
            f"position + ({start_rank_sql} - rank) AS position",
            f"int(least(stop, (tile + 1) * {_TILE_SIZE}) - {start_rank_sql}) AS length",
            f"{start_rank_sql} AS rank",
            "tile",
            "lag",
        )
    )
    join_keys = {name: col(name) for name in ("rank", "lag", "length")}
    return _rerank(pairs, ["tile", "lag"], "rank", join_keys, encode_prefixes)


def _build_rank_pairs(runs: pa.RecordBatch, step: int) -> pa.RecordBatch:
    """Pair the ranks of sorted runs with the ranks ``step`` bytes ahead.

    In each output row, rank r in ``[rank, stop)`` is paired with rank ``r + step + lag``.
    """
    region, start, length, rank = (column.to_numpy() for column in runs.columns)
    stop, shift = start + length, rank - start
    is_contiguous = (start[1:] == stop[:-1]) & (shift[1:] == shift[:-1])
    is_first = np.append(True, ~is_contiguous)
    is_last = np.append(~is_contiguous, True)
    region, start, shift, stop = (
        region[is_first],
        start[is_first],
        shift[is_first],
        stop[is_last],
    )

    bounds = np.unique(np.concatenate([start, stop, start - step, stop - step]))
    current, ahead = (
        np.searchsorted(start, bounds[:-1] + offset, side="right") - 1
        for offset in (0, step)
    )
    has_pair = (
        (current >= 0)
        & (bounds[:-1] < stop[current])
        & (bounds[:-1] + step < stop[ahead])
    )
    current = current[has_pair]
    ahead = ahead[has_pair]
    lower = bounds[:-1][has_pair]
    upper = bounds[1:][has_pair]
    ranks = {
        "rank": lower + shift[current],
        "stop": upper + shift[current],
        "lag": shift[ahead] - shift[current],
    }
    return pa.record_batch({"region": region[current], "position": lower, **ranks})


def _rerank(
    df: DataFrame,
    partition_cols: list[str],
    content_col: str,
    join_keys: dict[str, Column],
    rank_fn: RankFunction,
) -> DataFrame:
    """Rerank the ``length`` suffixes of every row and return the runs of tied suffixes.

    Rows containing tied suffixes share the same ``partition_cols``. Rows that also match on ``content_col``
    and length are deduplicated before the sort, and their ranks are joined back on ``join_keys``. This way
    even a passage that makes up a third of the corpus does not overload a single task.
    """

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, partition_cols):
            tied_rows, runs = _find_tied_runs(batch, rank_fn)
            yield batch.select(lookup_cols).take(tied_rows).append_column("runs", runs)

    lookup_cols = [*join_keys, "copies"]
    deduped = df.groupBy(*partition_cols, content_col, "length")
    deduped = deduped.agg(
        count("*").alias("copies"), F.min("position").alias("position")
    )
    deduped = (
        deduped.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .withColumns(join_keys)
    )
    ranked = materialize(
        deduped.mapInArrow(
            rank_partition,
            f"{deduped.select(lookup_cols).schema.toDDL()}, runs {_RUNS_TYPE}",
        )
    )
    locations = df.withColumns(join_keys).select("region", "position", *join_keys)
    joined = salted_join_by_count(
        locations, ranked, list(join_keys), "copies"
    ).selectExpr("region", "position", "inline(runs)")
    return joined.selectExpr(
        "region", "position + offset AS position", "length", "rank"
    )


def _find_tied_runs(
    batch: pa.RecordBatch, rank_fn: RankFunction
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the indices of rows with tied suffixes, and each row's tied ``(offset, length, rank)`` runs."""
    offset, row = expand_ranges(
        np.zeros(len(batch), np.int64), batch["length"].to_numpy()
    )
    codes = rank_fn(batch, row, offset)
    is_tied = (np.bincount(codes, batch["copies"].to_numpy()[row]) > 1)[codes]
    offset = offset[is_tied]
    row = row[is_tied]
    codes = codes[is_tied]
    min_position = np.full(codes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_position, codes, batch["position"].to_numpy()[row] + offset)
    rank = min_position[codes]

    is_contiguous = (np.diff(row, prepend=-1) == 0) & (np.diff(offset, prepend=0) == 1)
    run_starts = np.flatnonzero(~(is_contiguous & (np.diff(rank, prepend=0) == 1)))
    columns = [
        offset[run_starts].astype(np.int32),
        np.diff(run_starts, append=len(row)).astype(np.int32),
        rank[run_starts],
    ]
    tied_rows, list_offsets = np.unique(row[run_starts], return_index=True)
    runs = pa.StructArray.from_arrays(columns, ["offset", "length", "rank"])
    return tied_rows, pa.ListArray.from_arrays(
        np.append(list_offsets, len(run_starts)), runs
    )


def _is_group_start(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    changes = [
        values[1:] != values[:-1]
        for values in (batch[name].to_numpy() for name in columns)
    ]
    return np.append(True, np.any(changes, axis=0))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield small batches without splitting any group. The input must be sorted by ``columns``."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = pa.concat_batches([*pending, batch.slice(start, _BATCH_ROWS)])
            if last_group_start := np.flatnonzero(_is_group_start(rows, columns))[-1]:
                yield rows[:last_group_start]
            pending = [rows[last_group_start:]]
    yield from pending
