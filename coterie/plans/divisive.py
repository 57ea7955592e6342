"""Divisive community detection, its intermediate steps, and modularity scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coterie.functions.ids import is_non_empty
from coterie.operators import components, distances
from coterie.operators.cohesion import compute_tie_weakness
from coterie.operators.comparison import compare_partitions
from coterie.operators.divisive import DivisiveSearch
from coterie.operators.numbering import encode_graph
from coterie.operators.partition import Partition
from coterie.operators.recomputed import find_recomputed_communities
from coterie.operators.tallies import union_all
from coterie.plans.inputs import (
    load_copurchase_graph,
    load_friend_graph,
    build_label_partition,
    load_link_graph,
    load_visit_graph,
)
from coterie.scratch import materialize
from coterie.sources.tables import read_table


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's link graph component and its size; users without links are singletons."""
    profiles = read_table(spark, data_dir, "user_profiles")
    users = profiles.filter(is_non_empty("user_id")).selectExpr("user_id AS id")
    return components.connected_components(load_link_graph(spark, data_dir), users)


def adjacency_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjacency and expected edge weight for user pairs within each similarity graph component."""
    return distances.compute_modularity_matrix(
        components.Components(load_visit_graph(spark, data_dir))
    )


def removal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship's removal step and the remaining degrees of its endpoints."""
    return DivisiveSearch(load_friend_graph(spark, data_dir)).schedule_with_degrees()


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the friend graph grouped by declared club and by home town."""
    graph = load_friend_graph(spark, data_dir)
    profiles = read_table(spark, data_dir, "user_profiles")
    return union_all(
        Partition.declared(graph, profiles.select("user_id", group_col))
        .modularity()
        .select(lit(group_col).alias("scheme"), "*")
        for group_col in ("club", "home_town")
    )


def modularity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report edge count, community count and modularity at each divisive step on the friend graph."""
    return DivisiveSearch(load_friend_graph(spark, data_dir)).sweep()


def best_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community in the highest-modularity divisive partition of the friend graph."""
    return DivisiveSearch(load_friend_graph(spark, data_dir)).best_partition()


def divisive_split_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dendrogram of friend communities, which can be cut at any level."""
    return DivisiveSearch(load_friend_graph(spark, data_dir)).split_tree()


def divisive_size_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the similarity graph only until every community has at most 20 users."""
    return DivisiveSearch(load_visit_graph(spark, data_dir)).size_limited(max_size=20)


def divisive_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities in the similarity graph, recomputing betweenness after every removal."""
    return find_recomputed_communities(load_visit_graph(spark, data_dir))


def weak_tie_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best divisive partition of the link graph, removing weak ties first.

    No shortest paths are computed, so this also scales to a giant component.
    """
    graph, id_mapping = encode_graph(load_link_graph(spark, data_dir))
    search = DivisiveSearch(
        graph,
        score=lambda graph_components: compute_tie_weakness(graph_components.graph),
    )
    return id_mapping.named(
        materialize(search.best_partition()),
        "community",
        "id",
        at_most=id_mapping.count,
    )


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label propagation and divisive search by modularity, agreement and user assignments."""
    graph = load_visit_graph(spark, data_dir)
    divisive_partition = Partition(
        graph, DivisiveSearch(graph).best_partition().select("id", "community")
    )
    return compare_partitions(
        build_label_partition(graph), divisive_partition
    ).withColumnsRenamed(
        {
            "first": "propagation_label",
            "first_size": "propagation_size",
            "first_q": "propagation_q",
            "second": "divisive_community",
            "second_size": "divisive_size",
            "second_q": "divisive_q",
        }
    )


def copurchase_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer communities by running the divisive search on the co-purchase graph."""
    return DivisiveSearch(load_copurchase_graph(spark, data_dir)).best_partition()
