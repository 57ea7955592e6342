"""Shortest-path, centrality and connectivity analyses."""

from pyspark.sql import DataFrame, SparkSession

from coterie.functions.formats import format_betweenness_line
from coterie.jobs.distance_index import DistanceIndex
from coterie.operators import betweenness, distances, strong
from coterie.operators.biconnected import BlockCutTree
from coterie.operators.bridges import bridges
from coterie.operators.chains import ContractedChains
from coterie.operators.components import Components
from coterie.operators.ordering import with_row_number
from coterie.operators.search import ShortestPathSearch
from coterie.plans.inputs import load_friend_graph, load_link_graph, load_visit_graph
from coterie.scratch import materialize, new_scratch_path
from coterie.sources.reports import betweenness_sort_order
from coterie.sources.tables import read_table


def bfs_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each user to every reachable user in the similarity graph."""
    return ShortestPathSearch(Components(load_visit_graph(spark, data_dir))).levels()


def bfs_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's BFS parents and shortest-path count from every root in the friend graph."""
    parents = ShortestPathSearch(
        Components(load_friend_graph(spark, data_dir))
    ).parents()
    return parents.selectExpr(
        "root", "node", "parents", "bigint(size(parents)) AS parent_count", "path_count"
    )


def directed_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum betweenness credit over all roots for each direction of each friendship."""
    return betweenness.compute_directed_credit(
        Components(load_friend_graph(spark, data_dir))
    )


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-split edge betweenness of each friendship."""
    return betweenness.edge_betweenness(Components(load_friend_graph(spark, data_dir)))


def betweenness_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of the betweenness report for the visit similarity graph."""
    scores = materialize(
        betweenness.edge_betweenness(Components(load_visit_graph(spark, data_dir)))
    )
    line = format_betweenness_line("a", "b", "betweenness").alias("line")
    return with_row_number(scores, betweenness_sort_order()).select("place", line)


def vertex_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's load centrality (credit relayed between other users) in the similarity graph."""
    return betweenness.compute_vertex_load(
        Components(load_visit_graph(spark, data_dir))
    )


def path_weighted_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard edge betweenness of each friendship, weighted by shortest-path counts."""
    return betweenness.compute_path_weighted_betweenness(
        Components(load_friend_graph(spark, data_dir))
    )


def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's closeness centrality within their component of the similarity graph."""
    return distances.compute_closeness(Components(load_visit_graph(spark, data_dir)))


def component_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, diameter, radius and mean distance of each friend graph component."""
    return distances.compute_component_stats(
        Components(load_friend_graph(spark, data_dir))
    )


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances from the eight highest-degree users in the link graph."""
    return distances.compute_landmark_distances(
        load_link_graph(spark, data_dir), landmarks=8
    )


def bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridges of the link graph and count the users on either side of each."""
    return bridges(load_link_graph(spark, data_dir))


def biconnected_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the link graph's biconnected components and the users attached through each member."""
    return BlockCutTree(load_link_graph(spark, data_dir)).report()


def link_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact equal-split betweenness for all links, splitting the giant component into biconnected blocks."""
    return betweenness.aggregate_edge_betweenness(
        betweenness.compute_shares_by_block(load_link_graph(spark, data_dir))
    )


def link_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each degree-2 chain in the link graph into one edge of equal length, preserving distances."""
    return ContractedChains(load_link_graph(spark, data_dir)).shortcuts.edges


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a link graph distance index, then reopen it to look up hops for each pair in ``friend_changes``."""
    index_path = new_scratch_path(spark, "distance-index")
    DistanceIndex(spark, index_path).build(load_link_graph(spark, data_dir))
    return DistanceIndex(spark, index_path).distances(
        read_table(spark, data_dir, "friend_changes")
    )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components of the follow graph; one-way reachability does not merge them."""
    links = read_table(spark, data_dir, "user_links")
    return strong.strongly_connected_components(
        links.filter("relationship = 'follows'")
    )
