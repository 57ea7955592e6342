"""Count all frequent phrases in a corpus using Toivonen's algorithm (Toivonen, 1996).

Mining a sample at a lowered threshold yields *candidate* phrases. Their *negative border* consists of the
non-candidates whose subphrases are all candidates, including every non-candidate word. A full pass counts both
sets exactly. If nothing in the border is frequent, nothing beyond it can be. Otherwise these *failures* become
candidates, and another pass counts the additions to the border, until there are no new failures.

The border is never materialized. A phrase is a candidate or in the border if and only if it is a single word or
both of its (n-1)-grams are candidates, which tasks check during the scan. Candidates are broadcast in Bloom
filters of bounded size. False positives cause a few extra phrases to be counted but do not affect the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit

from coterie.llm.documents import text_or_empty
from coterie.llm.words import TokenizedTexts, iter_byte_slices, utf8_bytes, xxh64
from coterie.operators.tallies import union_all
from coterie.scratch import (
    default_setting,
    discard,
    materialize,
    materialize_with_stats,
    shuffle_cleanup,
)

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Byte lookup table that maps delimiters to line feeds and A-Z to lowercase.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(PHRASE_DELIMITERS, b"\n" * len(PHRASE_DELIMITERS)).lower(), np.uint8
)

# A phrase becomes a candidate at this fraction of the count threshold, scaled by the sample rate.
_SAMPLE_THRESHOLD_FACTOR = 0.8

# Tasks read text in batches of about this size, leaving memory for the count aggregation.
_SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bloom filter sizing: phrases per 64-bit cell, and bits that each phrase sets in its cell.
_PHRASES_PER_CELL = 4
_BITS_PER_PHRASE = 4


@dataclass(frozen=True)
class FrequentPhrases:
    """Phrase mining results and the number of full ``passes`` over the corpus."""

    # (lang, phrase, count): every word and phrase that meets the threshold.
    counts: DataFrame
    # (lang, n): total word count for each language whose total meets the threshold.
    totals: DataFrame
    passes: int


def mine_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    *,
    sample_rate: float = 0.25,
    filter_bytes: int = 32 << 20,
) -> FrequentPhrases:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    Texts are split on ``PHRASE_DELIMITERS``, then tokenized on spaces and tabs; A-Z are lowercased. Null text
    is treated as empty and a null language as ``und``. Overlapping occurrences and duplicate rows are counted.
    Other columns are ignored, and empty input yields no phrases.

    The keyword-only arguments affect only cost: the fraction of texts sampled for candidates, and the maximum
    bytes broadcast per pass. At most ``max_words`` full passes are made.
    """
    if min(min_count, max_words) < 1 or not 0 <= sample_rate <= 1:
        raise ValueError(
            "min_count and max_words must be at least 1, and sample_rate must lie in [0, 1]"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    sample = texts.filter(f"pmod(xxhash64(text), {2**32}) < {int(sample_rate * 2**32)}")
    sample_threshold = math.floor(_SAMPLE_THRESHOLD_FACTOR * sample_rate * min_count)

    spark = docs.sparkSession
    with shuffle_cleanup(spark), default_setting(
        spark, _ARROW_BATCH_BYTES_KEY, str(_SLICE_BYTES)
    ):
        # Maximum-length phrases are never subphrases, so they need not be stored as candidates.
        candidates = _count(sample, max_words - 1, filters=None).filter(
            col("count") >= sample_threshold
        )
        filters, pass_results = [
            _build_bloom_filter(candidates, max_words, [], filter_bytes)
        ], []
        while not pass_results or filters[-1].value.any():
            pass_results.append(
                materialize(
                    _count(texts, max_words, filters).filter(col("count") >= min_count)
                )
            )
            filters = [
                *filters,
                _build_bloom_filter(pass_results[-1], max_words, filters, filter_bytes),
            ]
    for filter_bc in filters:
        filter_bc.destroy()
    counts = union_all(pass_results)
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    return FrequentPhrases(counts.filter("phrase <> ''"), totals, len(pass_results))


def _count(
    texts: DataFrame, max_words: int, filters: Sequence[Broadcast] | None
) -> DataFrame:
    """Return ``(lang, phrase, count)`` for phrases that the last of the ``filters`` makes newly eligible.

    If ``filters`` is None, all phrases are counted. The first pass also counts the empty phrase once per word.
    """
    is_first_pass = filters is None or len(filters) == 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _iter_phrase_batches(batches):
            should_count = np.full(len(phrases.language), is_first_pass)
            if is_first_pass:
                yield phrases.word_totals()
            for size, starts, keys in phrases.by_size(max_words):
                yield phrases.counted(starts[should_count[starts]], size)
                if filters is not None and size < max_words:
                    was_candidate = _might_contain(filters[:-1], keys)
                    is_candidate = was_candidate | _might_contain(filters[-1:], keys)
                    should_count = (
                        is_candidate[:-1]
                        & is_candidate[1:]
                        & ~(was_candidate[:-1] & was_candidate[1:])
                    )

    counts = texts.mapInArrow(
        count_partition, "lang string, phrase string, count bigint"
    )
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _build_bloom_filter(
    frequent: DataFrame,
    max_words: int,
    prior_filters: Sequence[Broadcast],
    max_bytes: int,
) -> Broadcast:
    """Broadcast a Bloom filter of the failures: ``frequent`` phrases shorter than ``max_words`` and in no prior filter."""

    def iter_failure_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for phrases in _iter_phrase_batches(batches):
            for size, _, keys in phrases.by_size(max_words - 1):
                phrase_keys = keys[phrases.words.starts[phrases.words.counts == size]]
                yield pa.record_batch(
                    {
                        "key": phrase_keys[
                            ~_might_contain(prior_filters, phrase_keys)
                        ].view(np.int64)
                    }
                )

    def iter_cell_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bits = _bloom_cells_and_masks(
                batch["key"].to_numpy().view(np.uint64), num_cells
            )
            yield pa.record_batch({"cell": cell, "bits": bits.view(np.int64)})

    keys, stats = materialize_with_stats(
        frequent.selectExpr("lang", "phrase AS text").mapInArrow(
            iter_failure_keys, "key bigint"
        )
    )
    num_cells = max(min(stats["count"] // _PHRASES_PER_CELL, max_bytes // 8), 1)
    cells = np.zeros(num_cells, np.int64)
    if stats["count"]:
        cell_masks = (
            keys.mapInArrow(iter_cell_masks, "cell bigint, bits bigint")
            .groupBy("cell")
            .agg(bit_or("bits"))
        )
        cell, bits = (column.to_numpy() for column in cell_masks.toArrow().columns)
        cells[cell] = bits
    discard(keys)
    return frequent.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _bloom_cells_and_masks(
    keys: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each key's Bloom filter cell from its high 32 bits and its bit mask from its low 32 bits."""
    bits = np.zeros_like(keys)
    for i in range(_BITS_PER_PHRASE):
        bits |= 1 << (keys >> 6 * i & 63)
    return ((keys >> 32) * num_cells >> 32).view(np.int64), bits


def _might_contain(filters: Sequence[Broadcast], keys: np.ndarray) -> np.ndarray:
    matches = np.zeros(len(keys), bool)
    for filter_bc in filters:
        cell, bits = _bloom_cells_and_masks(keys, len(filter_bc.value))
        matches |= filter_bc.value[cell] & bits == bits
    return matches


def _iter_phrase_batches(batches: Iterator[pa.RecordBatch]) -> Iterator["_Phrases"]:
    return (
        _Phrases(batch[part])
        for batch in batches
        for part in iter_byte_slices(batch["text"], _SLICE_BYTES)
    )


class _Phrases:
    """A batch of ``(lang, text)`` rows, split into segments and tokenized for phrase hashing and counting."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = utf8_bytes(rows["text"])
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
            _NORMALIZATION_TABLE[data]
        )
        segments = pc.split_pattern(
            pa.StringArray.from_buffers(len(rows), *buffers), "\n"
        )
        self.words = TokenizedTexts(segments.flatten())
        languages = rows["lang"].dictionary_encode()
        self._names = languages.dictionary
        self.language = languages.indices.take(
            pc.list_parent_indices(segments)
        ).to_numpy()[self.words.text]

    def by_size(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each phrase size, its valid start positions, and a (language, phrase) hash per word position."""
        word_hashes = self.words.gram_hashes(1).view(np.uint64)
        keys = xxh64(self._names, seed=1)[self.language]
        for size in range(1, max_words + 1):
            last_word_hashes = word_hashes[size - 1 :]
            keys = keys[: len(last_word_hashes)] * 0x9E3779B97F4A7C15 + last_word_hashes
            yield size, self.words.windows(size), keys

    def word_totals(self) -> pa.RecordBatch:
        counts = np.bincount(self.language, minlength=len(self._names))
        return pa.record_batch(
            {"lang": self._names, "phrase": pa.repeat("", len(counts)), "count": counts}
        )

    def counted(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """Count occurrences of each ``size``-word phrase at the ``starts`` positions, per language."""
        phrase = pc.binary_join_element_wise(
            *(self.words.values.take(starts + n) for n in range(size)), " "
        )
        table = pa.table({"lang": self.language[starts], "phrase": phrase})
        table = table.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        lang, phrase, count = (
            table[name].combine_chunks() for name in ("lang", "phrase", "count_all")
        )
        return pa.record_batch(
            {"lang": self._names.take(lang), "phrase": phrase, "count": count}
        )
