"""Diagnostic reports for inspecting a similarity graph and tuning its threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array

from coterie.operators.comparison import compute_agreement_metrics
from coterie.operators.components import connected_components
from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.operators.numbering import encode_graph
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.propagation import propagate_labels
from coterie.operators.similarity import find_shared_items, build_similarity_graph
from coterie.operators.tallies import sum_by_key
from coterie.scratch import materialize


def summarize_graph(memberships: Memberships, threshold: int) -> DataFrame:
    """Return a single-row summary of input size, graph size and users eligible at the threshold."""
    user_stats = memberships.users.selectExpr(
        "sum(items) AS memberships",
        "count(*) AS users",
        f"count_if(items >= {threshold}) AS eligible_users",
    )
    graph_stats = build_similarity_graph(memberships, threshold).degrees.selectExpr(
        "count(*) AS vertices",
        "sum(degree) div 2 AS edges",
        "max(degree) AS max_degree",
    )
    return sum_by_key(
        [user_stats, memberships.items.selectExpr("count(*) AS items"), graph_stats]
    ).selectExpr(
        "memberships",
        "users",
        "items",
        "eligible_users",
        "vertices",
        "edges",
        "max_degree",
        "try_divide(2 * edges, vertices) AS mean_degree",
    )


def _build_threshold_graphs(
    memberships: Memberships, min_threshold: int, max_threshold: int
) -> Graph:
    """Build the disjoint union of the graphs for a range of thresholds with a single overlap join.

    Vertex IDs are encoded as ``encoded_user_id * (max_threshold + 1) + threshold``.
    """
    encoded_graph, _ = encode_graph(
        Graph(find_overlap_pairs(memberships, min_threshold).select("a", "b", "shared"))
    )
    replicated_edges = encoded_graph.edges.selectExpr(
        "a",
        "b",
        f"explode(sequence({min_threshold}, int(least(shared, {max_threshold})))) AS threshold",
    )
    return Graph(
        replicated_edges.selectExpr(
            *(f"{col} * {max_threshold + 1} + threshold AS {col}" for col in "ab")
        )
    )


def compute_threshold_stability(
    memberships: Memberships, min_threshold: int, max_threshold: int
) -> DataFrame:
    """Measure agreement between the communities at each threshold and those at ``threshold - 1``.

    Returns ``(threshold, users, nmi, ari)``. Only users present at the higher threshold are
    compared, so thresholds with no edges are omitted.
    """
    labels = propagate_labels(
        _build_threshold_graphs(memberships, min_threshold, max_threshold)
    )
    decode_exprs = [
        f"int(id % {max_threshold + 1}) AS threshold",
        f"id div {max_threshold + 1} AS id",
    ]
    labels = materialize(labels.selectExpr(*decode_exprs, "label"))
    lower = labels.selectExpr("threshold + 1 AS threshold", "id", "label AS lower")
    metrics = compute_agreement_metrics(
        labels.join(lower, ["threshold", "id"]), "label", "lower", by=["threshold"]
    )
    return metrics.select("threshold", "users", "nmi", "ari")


def sweep_thresholds(
    memberships: Memberships, min_threshold: int, max_threshold: int
) -> DataFrame:
    """Return ``(threshold, vertices, edges, components, largest)`` for each threshold in the range."""
    graphs = _build_threshold_graphs(memberships, min_threshold, max_threshold)
    component_sizes = connected_components(graphs).filter("id = component")
    component_stats = component_sizes.groupBy(
        expr(f"int(component % {max_threshold + 1}) AS threshold")
    ).agg(
        F.sum("size").alias("vertices"),
        count("*").alias("components"),
        F.max("size").alias("largest"),
    )
    edges = graphs.edges.selectExpr(
        f"int(a % {max_threshold + 1}) AS threshold", "1L AS edges"
    )
    thresholds = graphs.spark.range(
        min_threshold, max_threshold + 1, numPartitions=1
    ).selectExpr("int(id) AS threshold")
    return sum_by_key([thresholds, edges, component_stats], ["threshold"]).select(
        "threshold", "vertices", "edges", "components", "largest"
    )


def compute_edge_evidence(memberships: Memberships, threshold: int) -> DataFrame:
    """Return the shared items that support each edge as ``(a, b, items, unshared, rarity)``.

    ``rarity`` is the sum of 1/n over the shared items, where n is the item's user count.
    ``unshared`` counts the items that belong to only one endpoint.
    """
    shared_items = find_shared_items(
        memberships, materialize(find_overlap_pairs(memberships, threshold))
    )
    return (
        memberships.join_items(shared_items, memberships.items)
        .groupBy("a", "b")
        .agg(
            sort_array(collect_list("item_id")).alias("items"),
            expr("max(size_a + size_b - 2 * shared) AS unshared"),
            expr("sum(1 / users) AS rarity"),
        )
    )


def compute_item_pair_load(memberships: Memberships, threshold: int) -> DataFrame:
    """Return ``(item_id, users, eligible_users, user_pairs, edges)`` for each item.

    ``user_pairs`` is the number of eligible user pairs the item would produce in a naive self-join,
    and ``edges`` is the number of edges it contributes to.
    """
    eligible_users = memberships.users.filter(F.col("items") >= threshold)
    eligible_memberships = memberships.join_users(
        memberships.pairs, eligible_users, "left_semi"
    )
    shared_items = find_shared_items(
        memberships, materialize(find_overlap_pairs(memberships, threshold))
    )
    counts = [
        memberships.pairs.selectExpr("item_id", "1L AS users"),
        eligible_memberships.selectExpr("item_id", "1L AS eligible_users"),
        shared_items.selectExpr("item_id", "1L AS edges"),
    ]
    return sum_by_key(counts, ["item_id"]).selectExpr(
        "item_id",
        "users",
        "eligible_users",
        "eligible_users * (eligible_users - 1) div 2 AS user_pairs",
        "edges",
    )


def find_pairs_without_hubs(
    memberships: Memberships, threshold: int, one_user_in: int
) -> DataFrame:
    """Return ``(a, b, shared, shared_hubs)`` for pairs that meet the threshold with hubs excluded.

    A hub is an item held by more than ``1 / one_user_in`` of all users.
    """
    user_count = memberships.users.count()
    hubs = materialize(
        memberships.items.filter(F.col("users") * one_user_in > user_count).select(
            "item_id"
        )
    )
    pairs = materialize(
        find_overlap_pairs(memberships.restricted(hubs, "left_anti"), threshold)
    )
    shared_hubs = find_shared_items(memberships.restricted(hubs), pairs).selectExpr(
        "a", "b", "1L AS shared_hubs"
    )
    return sum_by_key([pairs.select("a", "b", "shared"), shared_hubs], ["a", "b"])
