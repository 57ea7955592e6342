"""Data quality checks on raw input, to review before running a graph job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from coterie.functions.ids import canonical_edge_columns, is_non_empty
from coterie.operators.graph import filter_valid_links
from coterie.operators.skew import hot_keys, salted_join
from coterie.operators.tallies import sum_by_key
from coterie.scratch import materialize_with_stats
from coterie.sources.exports import classify_lines


def audit_exports(lines: DataFrame) -> DataFrame:
    """Count the lines of each kind per file, given ``(file_name, line_no, line)`` rows.

    A pair counts once as ``accepted``, in the first file that contains it. Its duplicates count as ``repeated``.
    """
    lines = classify_lines(lines)
    file_stats = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        expr("count_if(kind = 'blank') AS blank"),
        expr("count_if(kind = 'header') AS headers"),
        expr("count_if(kind = 'one_field') AS one_field"),
        expr("count_if(kind = 'empty_id') AS empty_id"),
        expr("count_if(kind = 'pair') AS pairs"),
        expr("count_if(kind = 'pair' AND has_extra_fields) AS extra_fields"),
        expr("min(line_no) <=> min(IF(kind = 'header', line_no, NULL)) AS has_header"),
    )
    pairs = lines.filter("kind = 'pair'").groupBy("user_id", "business_id")
    accepted_counts = (
        pairs.agg(F.min("file_name").alias("file_name")).groupBy("file_name").count()
    )
    return file_stats.join(accepted_counts, "file_name", "left").selectExpr(
        "file_name",
        "line_count",
        "blank",
        "headers",
        "one_field",
        "empty_id",
        "pairs - coalesce(count, 0) AS repeated",
        "coalesce(count, 0) AS accepted",
        "extra_fields",
        "has_header",
    )


def audit_links(links: DataFrame, users: DataFrame) -> DataFrame:
    """Count invalid, duplicate, one-way and dangling ``(src, dst)`` rows per ``relationship``.

    ``users`` must contain exactly one row per known ``user_id``.
    """
    has_endpoints = is_non_empty("src") & is_non_empty("dst")
    row_stats = links.groupBy("relationship").agg(
        count("*").alias("link_rows"),
        count_if(~has_endpoints).alias("missing_end"),
        count_if(has_endpoints & expr("src = dst")).alias("self_links"),
    )
    edges, edge_stats = materialize_with_stats(
        filter_valid_links(links)
        .groupBy("relationship", *canonical_edge_columns("src", "dst"))
        .agg(
            count("*").alias("copies"),
            expr("max(int(src < dst)) + max(int(src > dst)) AS ways"),
        )
    )
    skewed_keys = hot_keys(
        edges.selectExpr("explode(array(a, b)) AS id"), ["id"], edge_stats["count"]
    )
    for endpoint in ("a", "b"):
        known_users = users.selectExpr(
            f"user_id AS {endpoint}", f"true AS known_{endpoint}"
        )
        edges = salted_join(edges, known_users, [endpoint], skewed_keys, "left")
    pair_stats = edges.groupBy("relationship").agg(
        F.sum("ways").alias("pairs"),
        expr("sum(copies - ways) AS repeats"),
        expr("count_if(ways = 1) AS one_way"),
        expr("sum(IF(known_a AND known_b, 0, ways)) AS unknown_user"),
    )
    return sum_by_key([row_stats, pair_stats], ["relationship"])
