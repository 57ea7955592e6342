"""Community detection with label propagation and related algorithms, plus dense subgraph analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coterie.functions.ids import is_non_empty, scoped_id
from coterie.operators import cohesion, consensus, lockstep
from coterie.operators.graph import Graph
from coterie.operators.local import find_local_communities
from coterie.operators.louvain import louvain_communities
from coterie.operators.memberships import Memberships
from coterie.operators.ordering import with_row_number
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.propagation import (
    infer_missing_labels,
    compute_convergence_stats,
    propagate_labels,
    propagate_seed_labels,
)
from coterie.operators.similarity import build_similarity_graph
from coterie.operators.skew import with_group_size
from coterie.plans.inputs import (
    LOCKSTEP_USERS,
    LOWEST_THRESHOLD,
    THRESHOLD,
    load_copurchase_graph,
    load_friend_graph,
    build_label_partition,
    load_link_graph,
    load_visit_graph,
    load_visit_memberships,
)
from coterie.scratch import materialize
from coterie.sources.tables import read_table

# Number of label propagation runs in consensus clustering, each with its own tie-breaking order.
CONSENSUS_RUNS = 20


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's label after five rounds of label propagation on the link graph."""
    return propagate_labels(load_link_graph(spark, data_dir))


def label_propagation_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label convergence and oscillation over ten rounds on the similarity graph."""
    return compute_convergence_stats(load_visit_graph(spark, data_dir), rounds=10)


def weighted_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run label propagation with edges weighted by the number of shared businesses."""
    pairs = find_overlap_pairs(load_visit_memberships(spark, data_dir), THRESHOLD)
    return propagate_labels(Graph(pairs.select("a", "b", "shared")), weight="shared")


def consensus_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similarity graph communities robust to tie-breaking, with each user's membership strength."""
    return consensus.find_consensus_communities(
        load_visit_graph(spark, data_dir), CONSENSUS_RUNS
    )


def seeded_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate declared clubs over the link graph to users without a declared club."""
    profiles = read_table(spark, data_dir, "user_profiles")
    seeds = profiles.filter(is_non_empty("club")).selectExpr(
        "user_id AS id", "club AS label"
    )
    return propagate_seed_labels(load_link_graph(spark, data_dir), seeds).toDF(
        "id", "club", "declared"
    )


def connected_label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each community of the similarity graph into its connected components."""
    partition = build_label_partition(load_visit_graph(spark, data_dir))
    return partition.labels.join(partition.pieces().toDF("id", "community"), "id")


def outsider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer communities for users excluded by the similarity threshold, using their weaker matches."""
    pairs = find_overlap_pairs(
        load_visit_memberships(spark, data_dir), LOWEST_THRESHOLD
    )
    relaxed_graph = Graph(pairs.select("a", "b", "shared"))
    labels = build_label_partition(
        Graph(relaxed_graph.edges.filter(col("shared") >= THRESHOLD))
    ).labels
    return infer_missing_labels(relaxed_graph, labels, weight="shared")


def business_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of businesses with shared customers by swapping the user and item columns."""
    visits = read_table(spark, data_dir, "visits")
    memberships = Memberships.from_table(visits, user="business_id", item="user_id")
    graph = build_similarity_graph(memberships, THRESHOLD)
    labels_with_size = with_group_size(propagate_labels(graph), "label")
    return graph.degrees.join(labels_with_size, "id").withColumnRenamed(
        "id", "business_id"
    )


def copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer communities in the co-purchase graph built from the warehouse tables."""
    return with_group_size(
        propagate_labels(load_copurchase_graph(spark, data_dir)), "label"
    )


def town_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities per town from visits to its businesses, processing all towns in one run."""
    memberships = load_visit_memberships(spark, data_dir)
    businesses = read_table(spark, data_dir, "businesses")
    towns = businesses.filter(is_non_empty("town")).selectExpr(
        "business_id AS item_id", "town"
    )
    town_visits = memberships.join_items(memberships.rows, towns).select(
        scoped_id("town", "user_id"), "item_id"
    )
    labels = propagate_labels(
        build_similarity_graph(
            Memberships.from_table(town_visits, item="item_id"), THRESHOLD
        )
    )
    return labels.selectExpr("id.scope AS town", "id.id AS id", "label.id AS label")


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected Louvain communities in the link graph, including its giant component."""
    return louvain_communities(load_link_graph(spark, data_dir))


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangle-based communities in the similarity graph; a user can belong to several."""
    return cohesion.find_triangle_communities(load_visit_graph(spark, data_dir))


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient in the link graph."""
    return cohesion.compute_clustering_coefficients(load_link_graph(spark, data_dir))


def weak_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each link's tie weakness from common neighbours; weak ties tend to connect communities."""
    return cohesion.compute_tie_weakness(load_link_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number in the similarity graph."""
    return cohesion.core_numbers(load_visit_graph(spark, data_dir))


def local_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand a local community around each user in the friend graph while conductance decreases."""
    return find_local_communities(load_friend_graph(spark, data_dir))


def lockstep_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all groups of three or more users who all share at least seven businesses, e.g. coordinated accounts."""
    groups = lockstep.find_lockstep_groups(
        load_visit_memberships(spark, data_dir), LOCKSTEP_USERS, THRESHOLD
    )
    groups = materialize(
        groups.selectExpr(
            "bigint(size(members)) AS size", "members", "items AS businesses"
        )
    )
    return with_row_number(groups, ["size", "members"]).select("place", *groups.columns)
