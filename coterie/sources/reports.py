"""Text reports for communities (one per line) and betweenness scores (one edge per line).

Each report is a directory of sorted part files. Reading them in file name order yields globally
sorted lines, without collecting the whole report in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, get, size, sort_array

from coterie.functions.formats import format_betweenness_line, format_community_line
from coterie.operators.betweenness import round_score


def format_community_lines(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Group ``id`` values by ``label_col`` into one ``(size, first_member, line)`` row per community."""
    members = labels.groupBy(label_col).agg(
        sort_array(collect_list("id")).alias("members")
    )
    return members.select(
        size("members").cast("bigint").alias("size"),
        get("members", 0).alias("first_member"),
        format_community_line("members").alias("line"),
    )


def community_sort_order() -> list[Column]:
    """Return the community sort keys: size ascending, then first member."""
    return [col("size"), col("first_member")]


def betweenness_sort_order() -> list[Column]:
    """Return the edge sort keys: rounded score descending, then endpoints."""
    return [round_score().desc(), col("a"), col("b")]


def write_community_report(lines: DataFrame, path: str) -> None:
    """Sort and write the output of :func:`format_community_lines`, overwriting any existing report."""
    lines.orderBy(*community_sort_order()).select("line").write.mode("overwrite").text(
        path
    )


def write_betweenness_report(scores: DataFrame, path: str) -> None:
    """Sort and write ``(a, b, betweenness)`` rows, overwriting any existing report."""
    lines = scores.orderBy(*betweenness_sort_order()).select(
        format_betweenness_line("a", "b", "betweenness")
    )
    lines.write.mode("overwrite").text(path)
