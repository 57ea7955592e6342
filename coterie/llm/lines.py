"""Remove boilerplate lines incrementally using levelled sorted runs of line hashes, without Python UDFs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    replace,
    split,
    when,
)

from coterie.llm.documents import (
    ASCII_WHITESPACE,
    DOC_KEY,
    join_findings,
    select_keyed_text,
    unique_column_name,
    text_or_empty,
)
from coterie.llm.expressions import ascii_lower, array_drop_indices
from coterie.llm.sorted_runs import SortedRunStore
from coterie.operators.skew import salted_join_by_count, auto_salted_join
from coterie.operators.tallies import union_all
from coterie.scratch import discard, materialize, new_scratch_path

# The two halves of a 128-bit hash. Collisions are unlikely even across 10^13 lines.
_HASH_COLUMNS = ["high", "low"]


def compute_line_hashes(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return ``(id, variant, line, high, low)`` for each normalized line of at least ``min_chars`` characters.

    Normalization trims ASCII whitespace and lowercases ASCII letters. Line numbers are zero-based.
    """
    lines = select_keyed_text(docs).select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line", "text")
    )
    stripped = lines.withColumn("text", btrim("text", lit(ASCII_WHITESPACE))).filter(
        length("text") >= min_chars
    )
    normalized = stripped.withColumn("text", ascii_lower(col("text")))
    return normalized.selectExpr(
        *DOC_KEY, "line", "xxhash64(text) AS high", "xxhash64(1, text) AS low"
    )


class LineIndex:
    """Index of each line's document frequency and the document that retains it, persisted in ``folder``.

    The first batch containing a line sets its ``keeper`` to the largest id among that batch's documents with
    the line. Later batches never reassign it, so a keeper never loses its line. Each document must belong
    to exactly one batch.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 3):
        schema = "high bigint, low bigint, documents bigint, keeper bigint"
        self.runs = SortedRunStore(
            spark, folder, schema, _HASH_COLUMNS, buckets, fanout
        )

    def add(self, hashes: DataFrame, batch_id: int) -> None:
        """Index a batch of :func:`compute_line_hashes` rows. Batch ids start at 0, and replays are ignored."""
        if batch_id > self.runs.batches:
            raise ValueError(
                f"batch {self.runs.batches} must be added before batch {batch_id}"
            )
        if batch_id < self.runs.batches:
            return
        doc_count = count_distinct(*DOC_KEY).alias("documents")
        line_stats = materialize(
            hashes.groupBy(*_HASH_COLUMNS).agg(doc_count, F.max("id").alias("keeper"))
        )
        new_lines = self.runs.merge_anti_join(line_stats.drop("documents"))
        self.runs.add(
            union_all([line_stats.drop("keeper"), new_lines]), _merge_index_entries
        )
        discard(line_stats)

    def surplus(self, hashes: DataFrame, min_documents: int = 5) -> DataFrame:
        """Return ``(id, variant, lines)`` listing the frequent lines that another document retains.

        ``hashes`` comes from :func:`compute_line_hashes`. The distinct hashes are merge-joined with each
        sorted run, so only matching index entries are shuffled.
        """
        return _find_duplicate_lines(hashes, self.runs.matching(hashes), min_documents)


def _find_duplicate_lines(
    hashes: DataFrame, entries: DataFrame, min_documents: int
) -> DataFrame:
    frequent = (
        _merge_index_entries(entries)
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    duplicates = auto_salted_join(hashes, materialize(frequent), _HASH_COLUMNS).filter(
        "id <> keeper"
    )
    return duplicates.groupBy(*DOC_KEY).agg(collect_set("line").alias("lines"))


def _merge_index_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per line hash. Only the entry from a line's first batch has a ``keeper``."""
    return entries.groupBy(*_HASH_COLUMNS).agg(
        F.sum("documents").alias("documents"), any_value("keeper", True).alias("keeper")
    )


def drop_lines(
    docs: DataFrame, duplicate_lines: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Remove ``duplicate_lines``, as returned by :meth:`LineIndex.surplus`, from ``text``.

    ``with_counts`` adds ``n_lines``, counted before dropping, and ``n_dropped``.
    """
    text = text_or_empty()
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))

    def build_columns(findings: Column) -> dict[str, Column]:
        cleaned_text = array_join(
            array_drop_indices(split(text, "\n"), findings["lines"]), "\n"
        )
        counts = {
            "n_lines": newline_count.cast("bigint") + 1,
            "n_dropped": coalesce(array_size(findings["lines"]), lit(0)).cast("bigint"),
        }
        return {"text": when(findings.isNull(), text).otherwise(cleaned_text)} | (
            counts if with_counts else {}
        )

    return join_findings(docs, duplicate_lines, build_columns)


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    num_batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents, except from the one with the largest id.

    Lines are split on ``\\n`` and normalized as in :func:`compute_line_hashes`; those shorter than
    ``min_chars`` are never dropped. The document that retains a line retains every occurrence of it. The
    output schema matches :func:`drop_lines`. Null or empty text counts as one empty line; see
    :mod:`coterie.llm.documents` for other edge cases.

    The corpus is loaded into a new :class:`LineIndex` in ``num_batches`` roughly equal batches, in
    descending id order. The number of batches does not affect the result.
    """
    return drop_lines(
        docs,
        _find_corpus_duplicate_lines(docs, min_chars, min_documents, num_batches),
        with_counts,
    )


def strip_boilerplate(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    min_left: float = 0.2,
    num_batches: int = 4,
) -> DataFrame:
    """Apply :func:`dedup_lines` without the count columns, and drop documents with too little text left.

    A document that loses lines is dropped if the fraction of bytes remaining is below ``min_left``. It is
    also dropped if a document with a larger id had identical text, because downstream steps could no longer
    detect the two as duplicates. Unmodified documents are always retained.
    """
    doc_hashes = materialize(
        select_keyed_text(docs).selectExpr(
            *DOC_KEY, "xxhash64(text) AS high", "xxhash64(1, text) AS low"
        )
    )
    hash_stats = doc_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.max("id").alias("last"), count("*").alias("copies")
    )
    duplicate_docs = salted_join_by_count(
        doc_hashes,
        materialize(hash_stats.filter("copies > 1")),
        _HASH_COLUMNS,
        "copies",
    ).filter("id < last")
    duplicate_docs = materialize(duplicate_docs.select(*DOC_KEY).distinct())
    min_bytes_col = unique_column_name(docs, "needed")

    def compute_min_bytes(duplicate: Column) -> dict[str, Column]:
        return {
            min_bytes_col: octet_length(text_or_empty())
            * when(duplicate.isNull(), min_left).otherwise(1)
        }

    duplicate_lines = _find_corpus_duplicate_lines(
        docs, min_chars, min_documents, num_batches
    )
    cleaned = drop_lines(
        join_findings(docs, duplicate_docs, compute_min_bytes, rare=True),
        duplicate_lines,
        with_counts=False,
    )
    return cleaned.filter(octet_length("text") >= col(min_bytes_col)).drop(
        min_bytes_col
    )


def _find_corpus_duplicate_lines(
    docs: DataFrame, min_chars: int, min_documents: int, num_batches: int
) -> DataFrame:
    spark = docs.sparkSession
    hashes = materialize(compute_line_hashes(docs, min_chars))
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = LineIndex(spark, new_scratch_path(spark, "line-runs"), num_buckets)
    quantiles = [batch_id / num_batches for batch_id in range(num_batches)]
    id_bounds = hashes.select(percentile_approx("id", quantiles, 100)).first()[0] or []
    for batch_id, (upper, lower) in enumerate(
        pairwise([None, *sorted(set(id_bounds[1:]), reverse=True), None])
    ):
        batch_hashes = hashes if upper is None else hashes.filter(col("id") <= upper)
        index.add(
            batch_hashes if lower is None else batch_hashes.filter(col("id") > lower),
            batch_id,
        )
    duplicate_lines = materialize(
        _find_duplicate_lines(hashes, index.runs.rows(), min_documents)
    )
    discard(hashes)
    return duplicate_lines
