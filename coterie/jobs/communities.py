"""Batch jobs that read CSV exports of user-business pairs and write text reports.

Each job validates its arguments before reading any data, overwrites existing output, and writes an
empty report for an empty graph. It returns the rows of the last report it writes.
"""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators.divisive import DivisiveSearch
from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.operators.overlap import validate_threshold
from coterie.operators.propagation import DEFAULT_ROUNDS, propagate_labels
from coterie.operators.similarity import build_similarity_graph
from coterie.scratch import materialize
from coterie.sources.exports import parse_valid_pairs, read_exports
from coterie.sources.paths import validate_output_paths
from coterie.sources.reports import (
    format_community_lines,
    write_betweenness_report,
    write_community_report,
)


def _load_similarity_graph(
    spark: SparkSession, threshold: int, input_path: str, *output_paths: str
) -> Graph:
    validate_threshold(threshold)
    validate_output_paths(spark, output_paths, [input_path])
    pairs = materialize(
        parse_valid_pairs(read_exports(spark, input_path)).select(
            "user_id", "business_id"
        )
    )
    return build_similarity_graph(Memberships.from_table(pairs), threshold)


def run_label_propagation(
    spark: SparkSession,
    threshold: int,
    input_path: str,
    output_path: str,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Write the communities found by label propagation and return ``(size, first_member, line)``."""
    graph = _load_similarity_graph(spark, threshold, input_path, output_path)
    lines = materialize(format_community_lines(propagate_labels(graph, rounds)))
    write_community_report(lines, output_path)
    return lines


def run_betweenness(
    spark: SparkSession, threshold: int, input_path: str, output_path: str
) -> DataFrame:
    """Write all edges in descending order of betweenness and return ``(a, b, betweenness)``."""
    scores = DivisiveSearch(
        _load_similarity_graph(spark, threshold, input_path, output_path)
    ).scores
    write_betweenness_report(scores, output_path)
    return scores


def run_divisive(
    spark: SparkSession,
    threshold: int,
    input_path: str,
    betweenness_path: str,
    community_path: str,
) -> DataFrame:
    """Write edge betweenness and the best divisive clustering, and return ``(size, first_member, line)``."""
    graph = _load_similarity_graph(
        spark, threshold, input_path, betweenness_path, community_path
    )
    search = DivisiveSearch(graph)
    write_betweenness_report(search.scores, betweenness_path)
    lines = materialize(format_community_lines(search.best_partition(), "community"))
    write_community_report(lines, community_path)
    return lines
