"""Map rare spelling variants to frequent words at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
)

from coterie.llm.documents import text_or_empty
from coterie.llm.edits import find_one_edit_pairs
from coterie.llm.expressions import ascii_lower
from coterie.operators.skew import auto_salted_join
from coterie.scratch import run_in_scratch_scope, materialize, materialize_with_stats

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letter_pattern`` matches.

    ASCII letters are lowercased. Null texts produce no words, duplicate rows produce duplicate words, and
    other columns are ignored.
    """
    tokens = regexp_extract_all(
        text_or_empty(), lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    words = docs.select("doc_id", explode_outer(tokens).alias("word")).filter(
        "word IS NOT NULL"
    )
    return words.withColumn("word", ascii_lower(col("word")))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    **sizes: int,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word meeting ``min_length`` and ``min_count``.

    ``n`` is the number of rows in ``occurrences`` with that ``word``. ``n_near`` counts its neighbours: words
    that differ by one inserted, deleted or substituted code point. The most frequent neighbour (the smallest
    on ties) is the word's preferred ``form`` if it is at least ``ratio`` times as frequent; otherwise ``form``
    and ``form_n`` are null. ``root`` is found by following forms transitively, and a word without a form is
    its own root.

    There is no maximum word length. Null words and other columns are ignored, and empty input produces empty
    output. ``sizes`` are passed to :func:`coterie.llm.edits.find_one_edit_pairs`.
    """
    if ratio <= 1:
        raise ValueError(
            f"a form must be commoner than its variants, so the ratio cannot be {ratio}"
        )

    def compute_variants() -> DataFrame:
        counts = (
            occurrences.filter(length("word") >= min_length)
            .groupBy("word")
            .count()
            .toDF("word", "n")
        )
        counts = materialize(counts.filter(col("n") >= min_count))
        neighbour_stats = (
            find_one_edit_pairs(counts, **sizes)
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                expr("min(struct(-other_n, other, other_n)) AS best"),
            )
        )
        form = when(col("best.other_n") >= ratio * col("n"), col("best"))
        words = counts.join(neighbour_stats, "word", "left").select(
            "word",
            form["other"].alias("form"),
            coalesce(form["other"], "word").alias("root"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["other_n"].alias("form_n"),
        )
        return _resolve_roots(words)

    return run_in_scratch_scope(occurrences.sparkSession, compute_variants)


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each ``root`` to a word without a form by pointer jumping, doubling the hops on each pass."""
    columns = words.columns
    words, stats = materialize_with_stats(words, moved="count(form)")
    while stats["moved"]:
        next_roots = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        updated = auto_salted_join(
            words.select(*columns), next_roots, ["root"], "left", stats["count"]
        )
        updated = updated.withColumn("root", coalesce("further", "root"))
        words, stats = materialize_with_stats(updated, moved="count(further)")
    return words.select(*columns)
