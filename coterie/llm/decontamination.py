"""Find and remove benchmark text in a training corpus, using only native Spark expressions.

The benchmark's word windows (n-grams) are broadcast as a hash table. Each task hashes its documents'
windows locally, probes the table, and verifies each match word by word. Only matches are shuffled.

Each exploded word row references its document's full word array. This avoids copying only while the lookup
stays within one codegen stage, so ``spark.sql.codegen.wholeStage`` must stay enabled for very long texts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from coterie.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_findings,
    select_keyed_text,
    unique_column_name,
    text_or_empty,
)
from coterie.llm.expressions import ascii_lower, indices, array_drop_indices
from coterie.operators.skew import auto_salted_join
from coterie.operators.tallies import union_all
from coterie.scratch import materialize, materialize_with_stats

# Words are runs of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Overhead per array element in a broadcast row, excluding the string bytes.
_ELEMENT_BYTES = 24

# Windows shared by many items (e.g. a common instruction prefix) are broadcast with a digest of the item list.
_IS_COMMON_WINDOW = "size(items) > 16"


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(f"[^{_SEPARATORS}]+"), 0)


class BenchmarkIndex:
    """An n-gram index over benchmark ``items`` (``item_id``, ``text``), with ASCII letters lower-cased.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Items
    without words have no windows, and items with a null id still match but are not listed. Each broadcast
    is limited to about ``broadcast_bytes``; larger indexes are processed in multiple passes.

    A document word is a *hit* if any matching window covers it. Null and duplicate documents are
    handled as described in :mod:`coterie.llm.documents`, so a null text has no words.
    """

    def __init__(
        self, items: DataFrame, window_words: int = 10, broadcast_bytes: int = 64 << 20
    ):
        if window_words < 1:
            raise ValueError(f"window_words must be at least 1, not {window_words}")
        items = items.select(
            col("item_id").cast("string"), _tokenize(text_or_empty()).alias("words")
        )
        starts = explode(
            expr(f"sequence(1, greatest(size(words) - {window_words - 1}, 1))")
        )
        windows = items.filter("size(words) > 0").withColumn("start", starts)
        windows = windows.groupBy(
            F.slice("words", col("start"), window_words).alias("window")
        )
        windows = windows.agg(sort_array(collect_set("item_id")).alias("items"))
        digest = expr(f"IF({_IS_COMMON_WINDOW}, sha2(to_json(items), 256), NULL)")
        windows = materialize(windows.withColumn("list", digest))
        self._windows = windows.withColumn(
            "items", expr("IF(list IS NULL, items, array())")
        )
        size_expr = f"octet_length(concat_ws('', window, items, list)) + {_ELEMENT_BYTES} * size(window || items)"
        total_bytes, num_common = self._windows.selectExpr(
            f"coalesce(sum({size_expr}), 0)", "count(list)"
        ).first()
        self._passes = max(1, math.ceil(total_bytes / broadcast_bytes))
        self._lists = (
            windows.filter("list IS NOT NULL").select("list", "items").distinct()
            if num_common
            else None
        )

    def _hits(self, docs: DataFrame, shard: int) -> DataFrame:
        """Return verified matches for one index ``shard``. Shard 0 also emits one ``head`` row per input row."""
        lookup = self._windows.selectExpr(
            "xxhash64(window) AS hash", "window AS known", "items", "list"
        )
        lookup = lookup.filter(f"pmod(hash, {self._passes}) = {shard}")
        # Probe only the lengths of windows that start with each word, so short items add little cost.
        lengths_by_word = lookup.groupBy(expr("xxhash64(known[0]) AS opener"))
        lengths_by_word = lengths_by_word.agg(
            collect_set(size("known")).alias("lengths")
        )

        df = select_keyed_text(docs).select(
            *DOC_KEY, _tokenize(col("text")).alias("words")
        )
        df = df.selectExpr("*", "posexplode_outer(words) AS (start, word)")
        df = df.join(
            broadcast(lengths_by_word), expr("xxhash64(word) = opener"), "left"
        )
        df = df.selectExpr("*", "posexplode_outer(lengths) AS (attempt, length)")
        df = df.withColumn("window", expr("slice(words, start + 1, length)"))
        # A range predicate keeps the word comparison out of the join key, so it only runs on hash matches.
        join_condition = expr(
            "xxhash64(window) = hash AND window >= known AND window <= known"
        )
        df = df.join(broadcast(lookup), join_condition, "left").selectExpr(
            *DOC_KEY,
            "size(words) AS n_words",
            f"{shard == 0} AND coalesce(start, 0) + coalesce(attempt, 0) = 0 AS head",
            "IF(hash IS NULL, NULL, struct(start, start + size(known) AS stop)) AS hit",
            "items",
            "list",
        )
        return df.filter("head OR hit IS NOT NULL")

    def _findings(self, docs: DataFrame) -> DataFrame:
        """Aggregate matches per document into ``rows``, ``n_words``, ``hit_words`` indices and ``items``.

        Items of common windows are omitted; ``lists`` holds the digests of their item lists instead.
        """
        if self._passes == 1:
            hits = self._hits(docs, 0)
        else:
            hits = union_all(
                [materialize(self._hits(docs, shard)) for shard in range(self._passes)]
            )
        hit_indices = "flatten(transform(collect_set(hit), hit -> sequence(hit.start, hit.stop - 1)))"
        return hits.groupBy(*DOC_KEY).agg(
            count_if("head").alias("rows"),
            F.max("n_words").cast("bigint").alias("n_words"),
            expr(f"sort_array(array_distinct({hit_indices})) AS hit_words"),
            expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
            collect_set("list").alias("lists"),
        )

    def _with_all_items(self, findings: DataFrame) -> DataFrame:
        """Add the items of common windows to ``findings``, once per document instead of once per match."""
        if self._lists is None:
            return findings
        findings, stats = materialize_with_stats(findings)
        item_lists = findings.selectExpr(*DOC_KEY, "explode(lists) AS list")
        item_lists = auto_salted_join(
            item_lists, self._lists, ["list"], at_most=stats["count"]
        ).groupBy(*DOC_KEY)
        df = findings.join(
            item_lists.agg(flatten(collect_list("items")).alias("further")),
            DOC_KEY,
            "left",
        )
        return df.withColumn(
            "items", expr("sort_array(array_union(items, coalesce(further, array())))")
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_words, hit_words, items)`` for every row of ``docs``.

        ``hit_words`` lists the zero-based indices of matched words, and ``items`` the ids of benchmark
        items with a window in the document, sorted as strings.
        """
        df = self._with_all_items(self._findings(docs))
        df = df.withColumn("row", explode(indices(col("rows").cast("int"))))
        return df.select(
            nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
            "n_words",
            "hit_words",
            "items",
        )

    def _contaminated(self, docs: DataFrame, *columns: str) -> DataFrame:
        return materialize(
            self._findings(docs)
            .filter("size(hit_words) > 0")
            .select(*DOC_KEY, *columns)
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents, returning the remaining rows unchanged."""
        flag_col = unique_column_name(docs, "clean")
        flagged = join_findings(
            docs,
            self._contaminated(docs),
            lambda finding: {flag_col: finding.isNull()},
            rare=True,
        )
        return flagged.filter(col(flag_col)).drop(flag_col)

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing separators from ``text``; ``n_hit`` counts the removed words."""
        text = text_or_empty()
        prefix = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
        tokens = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)

        def build_columns(finding: Column) -> dict[str, Column]:
            cleaned_text = concat(
                prefix, array_join(array_drop_indices(tokens, finding["hit_words"]), "")
            )
            return {
                "text": when(finding.isNull(), text).otherwise(cleaned_text),
                "n_hit": coalesce(array_size(finding["hit_words"]), lit(0)).cast(
                    "bigint"
                ),
            }

        return join_findings(
            docs, self._contaminated(docs, "hit_words"), build_columns, rare=True
        )
