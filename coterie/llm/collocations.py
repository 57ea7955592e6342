"""Collocations: frequent phrases whose parts seldom occur without each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, size, split

from coterie.llm.phrases import FrequentPhrases
from coterie.operators.ordering import with_running_totals
from coterie.operators.skew import auto_salted_join
from coterie.scratch import materialize, materialize_with_stats

MAX_SCORE = 1_000_000

# Wide enough for any count, and narrow enough that a squared count times MAX_SCORE stays exact.
_COUNT_TYPE = "decimal(16, 0)"


def score_collocations(
    frequent_phrases: FrequentPhrases, subsumed_percent: int = 50
) -> DataFrame:
    """Return ``(lang, phrase, a, l, r, score)`` for frequent phrases of two or more words.

    ``a`` is the phrase count. Each split at a word boundary gives parts with counts ``l`` and ``r``, and
    scores exactly ``floor(MAX_SCORE * a * a / (l * r))``. The lowest-scoring split is used, leftmost on ties.

    A phrase is dropped as subsumed if a longer frequent phrase contains it and has at least
    ``subsumed_percent`` percent of its count, even if the longer phrase is also dropped.
    """
    phrases = frequent_phrases.counts.selectExpr("lang", "phrase", "count AS a").filter(
        "contains(phrase, ' ')"
    )
    phrases, stats = materialize_with_stats(
        phrases.withColumn("words", size(split("phrase", " ")))
    )

    # Checking one-word extensions is enough, since longer extensions cannot be more frequent.
    subphrases = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    extensions = phrases.selectExpr("lang", f"{subphrases} AS phrase", "a").groupBy(
        "lang", "phrase"
    )
    candidates = phrases.join(
        extensions.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    candidates = candidates.filter(
        f"longer IS NULL OR 100 * longer < {subsumed_percent} * a"
    )

    splits = candidates.selectExpr(
        "lang", "phrase", "a", "words", "explode(sequence(1, words - 1)) AS k"
    )
    for side, index_expr in (("l", "k"), ("r", "k - words")):
        splits = materialize(
            splits.withColumn(
                "part", expr(f"substring_index(phrase, ' ', {index_expr})")
            )
        )
        part_counts = frequent_phrases.counts.toDF("lang", "part", side)
        splits = auto_salted_join(
            splits, part_counts, ["lang", "part"], at_most=stats["count"]
        )
    a, left, right = (f"CAST({name} AS {_COUNT_TYPE})" for name in "alr")
    min_split_expr = f"min(struct({a} * {a} * {MAX_SCORE} div ({left} * {right}) AS score, k, l, r)) AS cut"
    scored = splits.groupBy("lang", "phrase", "a").agg(expr(min_split_expr))
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def get_top_collocations(
    frequent_phrases: FrequentPhrases, top: int, subsumed_percent: int = 50
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the ``top`` collocations per language.

    Results of :func:`score_collocations` are ranked by descending score, then descending count, then
    UTF-8 byte order. ``n`` is the language's total word count.
    """
    scored = materialize(score_collocations(frequent_phrases, subsumed_percent))
    ranked = with_running_totals(
        scored, [desc("score"), desc("a"), "phrase"], {"rank": lit(1)}, ["lang"]
    )
    top_ranked = ranked.filter(col("rank") <= top).join(frequent_phrases.totals, "lang")
    return top_ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
