"""Remove passages that duplicate earlier text, using one suffix automaton per reference shard.

Matching every document against every shard would be quadratic in the corpus size. Instead, each window
of words is first *routed* to the single shard that contains all its earlier occurrences:

1. A window's *anchor* is its short n-gram with the smallest hash. Identical windows have the same anchor,
   and adjacent windows usually share one, so only about a seventh as many rows are shuffled (winnowing;
   Schleimer et al., 2003). Text whose anchors are unique cannot be a duplicate and skips the later steps.
2. Each remaining anchor is assigned to the shard of its first occurrence, which keeps a copied passage
   together. All occurrences except the last are references, and all except the first are probes.
3. A very frequent anchor is a hot key that would skew its shard. Its text is rerouted with whole windows
   as anchors, so only the first occurrence is needed as a reference.

The automata then confirm duplicates by comparing the actual words.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    lit,
    regexp_replace,
    sort_array,
    trim,
)

from coterie.llm.automaton import SuffixAutomaton, iter_maximal_spans
from coterie.llm.documents import (
    ASCII_WHITESPACE,
    DOC_KEY,
    join_findings,
    select_keyed_text,
    unique_column_name,
    text_or_empty,
)
from coterie.llm.shards import search_shards
from coterie.llm.words import TokenizedTexts, iter_byte_slices
from coterie.operators.skew import salted_join_by_count
from coterie.scratch import discard, materialize, shuffle_cleanup

# Bit flags for a text span's role in its shard. An occurrence may have several roles.
_REFERENCE, _PROBE, _CROWDED = 1, 2, 4

# A passage is a span of a document's text that starts at word index ``offset``.
_PASSAGE_KEY = [*DOC_KEY, "offset"]
_ROUTED_SCHEMA = pa.schema(
    [("id", pa.int64())]
    + [(name, pa.int32()) for name in ("variant", "offset", "role", "shard", "size")]
    + [("text", pa.string())]
)

# Anchors are sharded by sections of this many words, to spread a long document across shards.
_SECTION_WORDS = 2_048

_IS_WHITESPACE = np.isin(np.arange(256), list(ASCII_WHITESPACE.encode()))


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 20, **sizes: int
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` consecutive words that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same document.
    Duplicates are detected on the original input. Words are split on ASCII whitespace and compared exactly.
    Whitespace after a removed span is removed with it, and all other whitespace is preserved.

    Adds ``n_words``, ``n_removed`` and ``removed`` (the removed ``(start, stop)`` word ranges). Texts with
    fewer than ``min_words`` words are unchanged, and null texts become empty. See
    :mod:`coterie.llm.documents` for other edge cases. ``sizes`` are passed to :func:`find_repeated_spans`.
    """
    spans = find_repeated_spans(docs, min_words, **sizes)
    spans = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(array("start", "stop"))).alias("spans")
    )
    schema = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>"
    remove_udf = arrow_udf(_remove_spans, schema)
    tmp_col = unique_column_name(docs, "cut")
    cleaned = join_findings(
        docs,
        spans,
        lambda row: {tmp_col: remove_udf(text_or_empty().cast("binary"), row["spans"])},
    )
    return cleaned.withColumns(
        {field: col(tmp_col)[field] for field in remove_udf.returnType.names}
    ).drop(tmp_col)


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    *,
    shard_words: int = 30_000,
    broadcast_words: int = 250_000,
    slice_words: int = 500_000,
    crowd: int = 16,
) -> DataFrame:
    """Return ``(id, variant, start, stop)`` word ranges that duplicate earlier text. Ranges may overlap.

    The keyword-only arguments only control how the work is partitioned: a shard holds about ``shard_words``
    words, automata totalling ``broadcast_words`` words are broadcast (about 100 MB deserialized), a task
    matches about ``slice_words`` words at a time, and anchors with more than ``crowd`` occurrences are
    rerouted as hot keys.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")

    def match_probes(shard: _ShardIndex, probes: pa.Table) -> dict:
        spans = [
            (*key, offset + start, offset + stop)
            for key, offset, words in _read_passages(probes)
            for start, stop in _merge_intervals(
                iter_maximal_spans(shard.matches(key, offset, words), min_words)
            )
        ]
        return dict(
            zip([*DOC_KEY, "start", "stop"], zip(*spans) if spans else [[]] * 4)
        )

    ngram_roles = f"""IF(copies > {crowd}, {_CROWDED},
        IF(place < last, {_REFERENCE}, 0) + IF(place > first, {_PROBE}, 0))"""
    window_roles = f"IF(place = first, {_REFERENCE}, {_PROBE})"
    ngram_size = math.ceil(0.4 * min_words)
    words_per_anchor = (min_words - ngram_size + 2) / 2
    with shuffle_cleanup(docs.sparkSession):
        full_texts = select_keyed_text(docs).withColumn("offset", lit(0))
        load_expr = (
            f"IF(copies > {crowd}, 0, copies - 1) * {words_per_anchor} / {shard_words}"
        )
        routed, num_shards = _route_passages(
            full_texts, ngram_size, min_words, ngram_roles, load_expr, first_shard=0
        )
        skewed = routed.filter(f"role = {_CROWDED}").select(*_PASSAGE_KEY, "text")
        rerouted, _ = _route_passages(
            skewed, min_words, min_words, window_roles, f"2 / {shard_words}", num_shards
        )
        passages = routed.unionByName(rerouted)
        spans = search_shards(
            passages.filter(f"role = {_REFERENCE}"),
            passages.filter(f"role = {_PROBE}"),
            _ShardIndex,
            match_probes,
            "id bigint, variant int, start int, stop int",
            broadcast_size=broadcast_words,
            slice_size=slice_words,
        )
        spans = materialize(spans)
    discard(routed, rerouted)
    return spans


def _route_passages(
    passages: DataFrame,
    ngram_size: int,
    window_size: int,
    roles_expr: str,
    load_expr: str,
    first_shard: int,
) -> tuple[DataFrame, int]:
    """Extract the text around repeated anchors and assign it to shards numbered from ``first_shard``.

    ``roles_expr`` is the SQL expression for an occurrence's role flags, and ``load_expr`` for the fraction of
    a shard that an anchor's references fill. Returns the routed passages and the number of shards.
    """
    anchors = materialize(_find_anchors(passages, ngram_size, window_size))
    occurrences = anchors.withColumn(
        "place", expr("struct(id, variant, offset + start AS word)")
    )
    repeated = occurrences.groupBy("anchor").agg(
        count("*").alias("copies"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    repeated = materialize(repeated.filter("first < last"))
    num_shards = max(
        1,
        math.ceil(
            repeated.selectExpr(f"coalesce(sum(double({load_expr})), 0)").first()[0]
        ),
    )
    shard_key = f"xxhash64(first.id, first.variant, first.word div {_SECTION_WORDS})"
    span_expr = f"struct({roles_expr} AS roles, int({first_shard} + pmod({shard_key}, {num_shards})) AS shard, start, stop)"
    spans = salted_join_by_count(occurrences, repeated, ["anchor"], "copies").groupBy(
        *_PASSAGE_KEY
    )
    spans = materialize(spans.agg(collect_set(expr(span_expr)).alias("stretches")))
    discard(anchors, repeated)
    schema = (
        "id bigint, variant int, offset int, role int, shard int, size int, text string"
    )
    texts = passages.join(spans, _PASSAGE_KEY).dropDuplicates(_PASSAGE_KEY)
    routed = materialize(texts.mapInArrow(_extract_passages, schema))
    discard(spans)
    return routed, num_shards


def _find_anchors(passages: DataFrame, ngram_size: int, window_size: int) -> DataFrame:
    """Return each ``anchor`` occurrence with the word range ``[start, stop)`` of the windows that select it."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_byte_slices(batch["text"])
        ):
            words = TokenizedTexts(batch["text"])
            starts = words.windows(window_size)
            if not len(starts):
                continue
            hashes = words.gram_hashes(ngram_size)
            anchor_positions = (
                starts + _sliding_argmin(hashes, window_size - ngram_size + 1)[starts]
            )
            first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
            last_windows = np.append(first_windows[1:], len(starts)) - 1
            text_idx = words.text[starts[first_windows]]
            columns = {name: batch[name].take(text_idx) for name in _PASSAGE_KEY}
            columns["anchor"] = hashes[anchor_positions[first_windows]]
            columns["start"] = (starts[first_windows] - words.starts[text_idx]).astype(
                np.int32
            )
            columns["stop"] = (
                starts[last_windows] - words.starts[text_idx] + window_size
            ).astype(np.int32)
            yield pa.record_batch(columns)

    return passages.mapInArrow(
        compute_anchors,
        "id bigint, variant int, offset int, anchor bigint, start int, stop int",
    )


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offset of the first minimum within each sliding window of ``window_size`` values."""
    windows = np.lib.stride_tricks.sliding_window_view(values, window_size)
    return np.concatenate(
        [
            block.argmin(axis=1)
            for block in np.array_split(windows, len(windows) // 8_192 + 1)
        ]
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans by role and shard, and extract them as passages."""
    for batch in (
        batch[chunk] for batch in batches for chunk in iter_byte_slices(batch["text"])
    ):
        text_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
        spans = batch["stretches"].flatten()
        roles, shards, starts, stops = (column.to_numpy() for column in spans.flatten())
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        word_offsets = [_word_offsets(text) for text in texts]
        for role in (_REFERENCE, _PROBE, _CROWDED):
            span_idx = np.flatnonzero(roles & role)
            if not len(span_idx):
                continue
            group = np.zeros_like(shards) if role == _CROWDED else shards
            span_idx = span_idx[
                np.lexsort((starts[span_idx], group[span_idx], text_idx[span_idx]))
            ]
            left, right = span_idx[:-1], span_idx[1:]
            is_boundary = (text_idx[left] != text_idx[right]) | (
                group[left] != group[right]
            )
            is_boundary |= stops[left] < starts[right]
            first = span_idx[np.append(True, is_boundary)]
            last = span_idx[np.append(is_boundary, True)]
            row_idx, start, stop = text_idx[first], starts[first], stops[last]
            passages = [
                texts[r][word_offsets[r][a] : word_offsets[r][b]]
                for r, a, b in zip(row_idx, start, stop)
            ]
            keys = [batch[name].take(row_idx) for name in DOC_KEY]
            offset = batch["offset"].to_numpy()[row_idx] + start
            columns = [
                *keys,
                offset,
                [role] * len(row_idx),
                group[first],
                stop - start,
                passages,
            ]
            yield pa.record_batch(columns, schema=_ROUTED_SCHEMA)


class _ShardIndex:
    """A suffix automaton over a shard's reference passages that tracks their corpus order."""

    def __init__(self, references: pa.Table):
        passages = sorted(_read_passages(references))
        self.keys = [key for key, _, _ in passages]
        self.automaton = SuffixAutomaton()
        for key, offset, words in passages:
            self.automaton.add(words, self._place(key, offset))

    def _place(self, key: tuple, offset: int) -> int:
        """Return a word's sort position relative to the references, even if its document is not indexed."""
        return (
            bisect_left(self.keys, key) + bisect_right(self.keys, key) << 32
        ) + offset

    def matches(self, key: tuple, offset: int, words: list[bytes]) -> list[int]:
        """Return the matching statistics of a passage against the references that precede it."""
        return self.automaton.matching_statistics(words, self._place(key, offset))


def _read_passages(passages: pa.Table) -> Iterator[tuple[tuple, int, list[bytes]]]:
    keys = zip(*(passages[name].to_pylist() for name in DOC_KEY))
    texts = passages["text"].cast(pa.large_binary()).to_pylist()
    return zip(keys, passages["offset"].to_pylist(), map(bytes.split, texts))


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    is_whitespace = _IS_WHITESPACE.take(np.frombuffer(b" " + text, np.uint8))
    return np.append(np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]), len(text))


def _merge_intervals(spans: Iterable[Iterable[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. ``spans`` must be sorted by start."""
    merged = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list | None) -> tuple:
        word_offsets = _word_offsets(text)
        removed = _merge_intervals(text_spans or ())
        bounds = [
            0,
            *(word_offsets[word_idx] for span in removed for word_idx in span),
            len(text),
        ]
        cleaned = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        return (
            cleaned,
            len(word_offsets) - 1,
            sum(stop - start for start, stop in removed),
            removed,
        )

    spans_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed": spans_type,
        }
    )
    return pa.array(
        list(map(remove_from_text, texts.to_pylist(), spans.to_pylist())), result_type
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))
