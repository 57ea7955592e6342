"""Ingestion jobs that build the input tables for the graph jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coterie.operators.memberships import Memberships
from coterie.operators.overlap import validate_threshold
from coterie.operators.similarity import build_similarity_graph
from coterie.sources.exports import (
    MALFORMED_KINDS,
    classify_lines,
    parse_valid_pairs,
    read_exports,
)
from coterie.sources.paths import validate_output_paths

# Value of the ``relationship`` column for all similarity edges.
SIMILAR_RELATIONSHIP = "similar"


def overwrite_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_memberships(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load CSV exports into a table of distinct ``(user_id, business_id)`` pairs, and return it.

    Lines with a missing id are quarantined as ``(file_name, line, reason)``. Both tables are
    overwritten.
    """
    validate_output_paths(spark, [table_path, quarantine_path], [input_path])
    lines = read_exports(spark, input_path)
    malformed = classify_lines(lines).filter(col("kind").isin(*MALFORMED_KINDS))
    overwrite_table(
        malformed.selectExpr("file_name", "line", "kind AS reason"), quarantine_path
    )
    return overwrite_table(
        parse_valid_pairs(lines).select("user_id", "business_id").distinct(), table_path
    )


def build_graph_tables(
    visits: DataFrame, threshold: int, vertex_path: str, edge_path: str
) -> DataFrame:
    """Write the similarity graph as vertex ``(id)`` and edge tables, and return the edge table.

    Edges are written as ``(src, dst, relationship)`` in both directions, as graph libraries expect.
    Both tables are overwritten.
    """
    validate_threshold(threshold)
    validate_output_paths(visits.sparkSession, [vertex_path, edge_path])
    graph = build_similarity_graph(Memberships.from_table(visits), threshold)
    overwrite_table(graph.vertices, vertex_path)
    return overwrite_table(
        graph.arcs.toDF("src", "dst").withColumn(
            "relationship", lit(SIMILAR_RELATIONSHIP)
        ),
        edge_path,
    )
