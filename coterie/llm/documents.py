"""Document keys for the corpus operators, and helpers to join their findings back to the input rows.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. All operators handle
edge cases the same way:

* A null text is treated as empty, and a null id as the largest id.
* Rows with the same id and text are one document, and each gets that document's result.
* Rows with the same id but different text are separate documents, ordered by text hash.
* Extra columns are passed through. An output column overwrites an existing column of the same name.
* An empty corpus produces an empty result with the usual schema.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from coterie.scratch import materialize_with_stats
from coterie.settings import ConfigLimit

DOC_KEY = ["id", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

# Word separators: space and U+0009 to U+000D.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Approximate limit on findings in a task's hash table. Each array element counts as an extra finding.
HASH_JOIN_FINDINGS_LIMIT = ConfigLimit("spark.coterie.hashedFindings", 1_000_000)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which identify and order documents."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.hash(text_or_empty()).alias("variant")]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only the non-null ``(id, variant, text)`` columns that operators take as input."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    rare: bool = False,
) -> DataFrame:
    """Add ``build_columns(finding)`` to ``docs``, where ``finding`` is the matching ``findings`` row or null.

    ``findings`` must have the ``DOC_KEY`` columns and at most one row per document. Findings that scale with
    the corpus always use a shuffle hash join to avoid sorting the text. The hash table cannot spill, so the
    partition count is derived from the size of the findings. With ``rare``, Spark broadcasts the findings
    if they are small enough and otherwise falls back to a sort-merge join.
    """
    struct_name = unique_column_name(docs, "found")
    finding, (doc_id, variant) = col(struct_name), key_columns()
    join_condition = (doc_id == finding["id"]) & (variant == finding["variant"])
    lookup = (
        findings.select(struct("*").alias(struct_name))
        if rare
        else _prepare_hash_join_lookup(findings, struct_name)
    )
    return (
        docs.join(lookup, join_condition, "left")
        .withColumns(build_columns(finding))
        .drop(struct_name)
    )


def _prepare_hash_join_lookup(findings: DataFrame, struct_name: str) -> DataFrame:
    """Pack ``findings`` into one struct column, with partitions sized to fit a task's hash table."""
    spark = findings.sparkSession
    array_cols = [c for c, dtype in findings.dtypes if dtype.startswith("array")]
    weight_expr = " + ".join(
        ["1L", *(f"coalesce(array_size({column}), 0)" for column in array_cols)]
    )
    findings, stats = materialize_with_stats(
        findings, weight=f"coalesce(sum({weight_expr}), 0)"
    )
    lookup = findings.select(struct("*").alias(struct_name))
    num_partitions = math.ceil(stats["weight"] / HASH_JOIN_FINDINGS_LIMIT.of(spark))
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        lookup = lookup.repartition(
            num_partitions, *(col(struct_name)[key] for key in DOC_KEY)
        )
    return lookup.hint("shuffle_hash")
