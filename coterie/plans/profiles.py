"""Profiles of label propagation communities: structure, members, preferences and evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from coterie.functions.ids import is_non_empty, scoped_id
from coterie.functions.times import utc_date
from coterie.operators import tastes
from coterie.operators.comparison import compute_agreement_metrics, match_predecessors
from coterie.operators.graph import Graph
from coterie.operators.influence import compute_influence
from coterie.operators.memberships import Memberships, get_first_seen
from coterie.operators.partition import Partition
from coterie.operators.propagation import propagate_labels
from coterie.operators.significance import compute_modularity_significance
from coterie.operators.similarity import (
    find_timestamped_similar_pairs,
    build_similarity_graph,
)
from coterie.plans.inputs import (
    THRESHOLD,
    build_label_partition,
    load_link_graph,
    is_logged_before,
    load_visit_graph,
    load_visit_memberships,
)
from coterie.sources.tables import read_table

FIRST_SNAPSHOT_YEAR = 2022
LAST_SNAPSHOT_YEAR = 2024


def _load_visit_communities(
    spark: SparkSession, data_dir: str
) -> tuple[Partition, Memberships]:
    memberships = load_visit_memberships(spark, data_dir)
    return (
        build_label_partition(build_similarity_graph(memberships, THRESHOLD)),
        memberships,
    )


def community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each community's density, conductance and connectivity."""
    return build_label_partition(load_visit_graph(spark, data_dir)).quality()


def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condense the link graph into a weighted graph of its communities."""
    return build_label_partition(load_link_graph(spark, data_dir)).condensed()


def community_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count communities and users by community size."""
    return build_label_partition(load_visit_graph(spark, data_dir)).size_distribution()


def community_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top five businesses by number of visiting members."""
    partition, memberships = _load_visit_communities(spark, data_dir)
    businesses = read_table(spark, data_dir, "businesses")
    business_names = businesses.selectExpr("business_id AS item_id", "business_name")
    top_businesses = memberships.join_items(
        tastes.get_top_items(partition, memberships, k=5), business_names, "left"
    )
    return top_businesses.selectExpr(
        "label",
        "place",
        "item_id AS business_id",
        "members",
        "coverage",
        "business_name",
    )


def community_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business category lift for each community relative to all users in the graph."""
    businesses = read_table(spark, data_dir, "businesses")
    item_categories = businesses.selectExpr("business_id AS item_id", "categories")
    return tastes.compute_category_lift(
        *_load_visit_communities(spark, data_dir), item_categories
    )


def boundary_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with edges to other communities."""
    return build_label_partition(load_visit_graph(spark, data_dir)).boundary()


def community_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most connected members of each community in the link graph."""
    return build_label_partition(load_link_graph(spark, data_dir)).leaders(k=3)


def community_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unvisited businesses per user, based on popularity in their community."""
    partition, memberships = _load_visit_communities(spark, data_dir)
    recommendations = tastes.recommend_community_items(
        partition, memberships, k=10, min_members=2
    )
    return recommendations.withColumnRenamed("item_id", "business_id")


def community_club_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between detected communities and users' declared clubs."""
    profiles = read_table(spark, data_dir, "user_profiles")
    clubs = profiles.filter(is_non_empty("club")).selectExpr("user_id AS id", "club")
    members = build_label_partition(load_visit_graph(spark, data_dir)).labels.join(
        clubs, "id"
    )
    return compute_agreement_metrics(members, "label", "club").withColumnsRenamed(
        {"found_groups": "communities", "given_groups": "clubs"}
    )


def community_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each year's communities to their predecessors, using one overlap join for all years."""
    visits = read_table(spark, data_dir, "visits").filter(
        is_logged_before(f"{LAST_SNAPSHOT_YEAR + 1}-01-01")
    )
    memberships = Memberships(get_first_seen(visits, year(utc_date(col("logged_at")))))
    years_expr = f"sequence(greatest(similar_since, {FIRST_SNAPSHOT_YEAR}), {LAST_SNAPSHOT_YEAR})"
    edges = find_timestamped_similar_pairs(memberships, THRESHOLD).selectExpr(
        "a", "b", f"explode({years_expr}) AS year"
    )
    labels = propagate_labels(
        Graph(edges.select(scoped_id("year", "a"), scoped_id("year", "b")))
    )
    history = labels.selectExpr(
        "id.scope AS period", "id.id AS id", "label.id AS label"
    )
    return match_predecessors(history).withColumnRenamed("period", "snapshot_year")


def community_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare community modularity in the similarity graph against a degree-preserving null model."""
    return compute_modularity_significance(load_visit_graph(spark, data_dir))


def follower_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's follower count and influence share, giving influential followers more weight."""
    return compute_influence(
        read_table(spark, data_dir, "user_links").filter("relationship = 'follows'")
    )
