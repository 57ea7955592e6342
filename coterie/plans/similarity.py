"""User similarity queries and supporting diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from coterie.operators import overlap_reports, similarity
from coterie.plans.inputs import (
    HIGHEST_THRESHOLD,
    LOWEST_THRESHOLD,
    THRESHOLD,
    load_visit_graph,
    load_visit_memberships,
)


def user_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct businesses as a sorted array."""
    return (
        load_visit_memberships(spark, data_dir)
        .item_sets()
        .selectExpr(
            "user_id", "bigint(size(items)) AS business_count", "items AS businesses"
        )
    )


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs that share at least ``THRESHOLD`` businesses, with their overlap counts."""
    pairs = similarity.find_overlap_pairs(
        load_visit_memberships(spark, data_dir), THRESHOLD
    )
    return pairs.select("a", "b", "shared")


def edge_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared businesses and rarity score for each similarity edge."""
    evidence = overlap_reports.compute_edge_evidence(
        load_visit_memberships(spark, data_dir), THRESHOLD
    )
    return evidence.withColumnRenamed("items", "businesses")


def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree and sorted adjacency list of each vertex in the similarity graph."""
    return load_visit_graph(spark, data_dir).neighbour_lists()


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the similarity graph's size, with user counts before and after applying the threshold."""
    summary = overlap_reports.summarize_graph(
        load_visit_memberships(spark, data_dir), THRESHOLD
    )
    return summary.withColumnRenamed("items", "businesses")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph size and connected component statistics at each threshold."""
    memberships = load_visit_memberships(spark, data_dir)
    return overlap_reports.sweep_thresholds(
        memberships, LOWEST_THRESHOLD, HIGHEST_THRESHOLD
    )


def threshold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between label propagation communities at consecutive thresholds."""
    memberships = load_visit_memberships(spark, data_dir)
    return overlap_reports.compute_threshold_stability(
        memberships, LOWEST_THRESHOLD, HIGHEST_THRESHOLD
    )


def jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active user pairs with Jaccard similarity >= 0.5, which limits matches for heavy users."""
    memberships = load_visit_memberships(spark, data_dir)
    return similarity.find_jaccard_pairs(
        memberships, min_jaccard=0.5, min_items=THRESHOLD
    )


def top_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches per user, including users below the default threshold."""
    return similarity.find_nearest_users(
        load_visit_memberships(spark, data_dir), LOWEST_THRESHOLD, k=5
    )


def similar_pairs_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that remain similar after excluding businesses visited by more than 10% of users."""
    memberships = load_visit_memberships(spark, data_dir)
    return overlap_reports.find_pairs_without_hubs(
        memberships, THRESHOLD, one_user_in=10
    )


def business_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate user pairs each business generates and the edges it contributes to."""
    pair_load = overlap_reports.compute_item_pair_load(
        load_visit_memberships(spark, data_dir), THRESHOLD
    )
    return pair_load.withColumnRenamed("item_id", "business_id")
