"""Remove every long byte string that occurs more than once in a corpus (Lee et al., 2022).

Duplicates appear as tied ranks in the suffix array computed by :mod:`coterie.llm.doubling`. Most suffixes can
be pruned first, because a window is unique if its minimizer is selected nowhere else. This check needs only
one row per run of windows, and only the candidate *regions* around the remaining windows are ranked.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    zip_with,
)

from coterie.llm.documents import (
    DOC_KEY,
    join_findings,
    select_keyed_text,
    text_or_empty,
)
from coterie.llm.doubling import find_tied_suffixes
from coterie.llm.expressions import bind_once
from coterie.llm.minimizers import find_minimizer_runs, window_stops
from coterie.llm.words import (
    extract_byte_ranges,
    iter_byte_slices,
    expand_ranges,
    utf8_bytes,
)
from coterie.scratch import run_in_scratch_scope, materialize, shuffle_cleanup

# Maximum windows per region, so that ranking a very long text is spread across many tasks.
_REGION_WINDOWS = 1 << 15

# Size of the range of byte positions reserved for each task's regions.
_POSITIONS_PER_TASK = 1 << 40

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, **sizes: int
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones within a text. Duplicates are detected on the
    original input and never cross document boundaries.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal removed ``(start, stop)`` byte ranges) and
    ``kept`` (the remaining bytes). ``text`` is replaced by those bytes, with U+FFFD substituted for partially
    removed characters. Texts shorter than ``min_bytes`` are unchanged, and null texts become empty. Duplicate
    rows are not matched against each other; see :mod:`coterie.llm.documents` for this and other edge cases.
    ``sizes`` are passed to :func:`find_repeated_byte_spans`.
    """

    def build_columns(findings: Column) -> dict[str, Column]:
        data = text_or_empty().cast("binary")
        spans = coalesce(findings["removed"], array().cast(_SPANS_TYPE))
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(data))

        def extract_retained_segments(raw: Column) -> Column:
            return zip_with(
                starts, stops, lambda i, j: substring(raw, i + 1, j - i).cast("string")
            )

        retained = array_join(bind_once(data, extract_retained_segments), "").cast(
            "binary"
        )
        n_removed = aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["stop"] - span["start"],
        )
        return {
            "n_bytes": length(data).cast("bigint"),
            "n_removed": n_removed,
            "removed": spans,
            "kept": retained,
        }

    cleaned = join_findings(
        docs,
        find_repeated_byte_spans(docs, min_bytes, **sizes),
        build_columns,
        rare=True,
    )
    return cleaned.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def find_repeated_byte_spans(
    docs: DataFrame, min_bytes: int = 200, *, first_bytes: int = 50, crowd: int = 10_000
) -> DataFrame:
    """Return ``(id, variant, removed)`` with the maximal repeated byte ranges of each document that has any.

    The keyword-only arguments only control how the work is partitioned; see
    :func:`coterie.llm.doubling.find_tied_suffixes`.
    """
    if min(min_bytes, first_bytes, crowd) < 1:
        raise ValueError("min_bytes, first_bytes and crowd must be at least 1")

    def compute_spans() -> DataFrame:
        regions = materialize(
            _find_candidate_regions(select_keyed_text(docs), min_bytes)
        )
        runs = find_tied_suffixes(regions, min_bytes, first_bytes, crowd).join(
            regions.drop("bytes"), "region"
        )
        start_expr = "int(start + position - region)"
        span = expr(
            f"struct({start_expr} AS start, {start_expr} + length + {min_bytes - 1} AS stop)"
        )
        spans = runs.groupBy(*DOC_KEY).agg(
            sort_array(collect_list(span)).alias("spans")
        )
        merged = spans.selectExpr(
            *DOC_KEY,
            "filter(spans, (span, i) -> nvl(get(spans, i - 1).stop < span.start, true)).start AS start",
            "filter(spans, (span, i) -> nvl(get(spans, i + 1).start > span.stop, true)).stop AS stop",
        )
        return merged.select(*DOC_KEY, arrays_zip("start", "stop").alias("removed"))

    with shuffle_cleanup(docs.sparkSession):
        return run_in_scratch_scope(docs.sparkSession, compute_spans)


def _find_unique_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``(id, variant, unique)`` with the runs of windows whose minimizer is selected nowhere else."""

    def compute_minimizer_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_byte_slices(batch["text"])
        ):
            columns = find_minimizer_runs(
                *utf8_bytes(batch["text"]), -(-window_size // 3), window_size
            )._asdict()
            text_idx = columns.pop("text")
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in DOC_KEY} | columns
            )

    run_key = [*DOC_KEY, "start"]
    runs = texts.mapInArrow(
        compute_minimizer_runs,
        "id bigint, variant int, start int, length int, minimizer bigint",
    )
    is_unique = expr(
        " AND ".join(f"min({name}) = max({name})" for name in run_key)
    ).alias("alone")
    runs = runs.groupBy("minimizer").agg(
        is_unique, *[F.min(name).alias(name) for name in [*run_key, "length"]]
    )
    runs = runs.filter("alone").repartition(*DOC_KEY)
    return runs.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "length")).alias("unique")
    )


def _find_candidate_regions(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``(id, variant, start, region, bytes)``, with each candidate window in exactly one region."""

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId() * _POSITIONS_PER_TASK
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_byte_slices(batch["text"])
        ):
            data, offsets = utf8_bytes(batch["text"])
            run_starts, run_lengths = (
                field.to_numpy() for field in batch["unique"].flatten().flatten()
            )
            run_starts = (
                run_starts + offsets[pc.list_parent_indices(batch["unique"]).to_numpy()]
            )
            bounds = np.concatenate(
                [
                    offsets[:-1],
                    run_starts,
                    run_starts + run_lengths,
                    window_stops(offsets, window_size),
                ]
            )
            starts, stops = np.sort(bounds).reshape(-1, 2).T
            split_idx, gap_idx = expand_ranges(
                np.zeros_like(starts), -((starts - stops) // _REGION_WINDOWS)
            )
            starts = starts[gap_idx] + split_idx * _REGION_WINDOWS
            sizes = (
                np.minimum(stops[gap_idx] - starts, _REGION_WINDOWS) + window_size - 1
            )
            text_idx = np.searchsorted(offsets, starts, side="right") - 1
            region_offsets = position + np.append(0, np.cumsum(sizes + 1))
            position = region_offsets[-1]
            position_cols = {
                "start": (starts - offsets[text_idx]).astype(np.int32),
                "region": region_offsets[:-1],
            }
            key_cols = {name: batch[name].take(text_idx) for name in DOC_KEY}
            yield pa.record_batch(
                {
                    **key_cols,
                    **position_cols,
                    "bytes": extract_byte_ranges(data, starts, sizes),
                }
            )

    joined = texts.join(
        _find_unique_windows(texts, window_size), DOC_KEY, "left"
    ).dropDuplicates(DOC_KEY)
    return joined.mapInArrow(
        extract_regions,
        "id bigint, variant int, start int, region bigint, bytes binary",
    )
