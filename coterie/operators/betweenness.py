"""Compute edge betweenness by propagating credit back through each root's breadth-first search.

Two scores are available. The divisive clustering jobs use the *equal-split* score: a vertex divides its
credit equally among its parents, so the two directions of an edge may accumulate different totals, and the
score is half the smaller one. The *path-weighted* score is the standard definition (Brandes, 2001).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coterie.functions.ids import canonical_edge_columns
from coterie.operators.biconnected import BlockCutTree
from coterie.operators.components import Components
from coterie.operators.graph import Graph
from coterie.operators.search import ShortestPathSearch
from coterie.operators.tallies import sum_by_key

# Scores that agree to this many decimals count as tied.
TIE_DECIMALS = 9


def round_score(column: str = "betweenness") -> Column:
    """Round a score to the precision used for comparison and ranking."""
    return F.round(column, TIE_DECIMALS)


def total_credit_sql(condition: str = "true") -> str:
    """Build a SQL expression that sums the credit in :meth:`ShortestPathSearch.shares` rows matching ``condition``."""
    return f"(sum(IF({condition}, coarse, 0)) + sum(IF({condition}, fine, 0)))"


def compute_shares_by_block(graph: Graph, by_paths: bool = False) -> DataFrame:
    """Compute ``(child, parent, coarse, fine)`` shares for all roots, searching each biconnected block separately.

    All paths and credit from outside a block enter it through a cut vertex. Each cut vertex therefore
    represents the outside vertices that it connects to the block, both as a root and as a source of credit.
    The cost is O(V * E) per block instead of per component.
    """
    blocks, vertex_copies = BlockCutTree(graph).taken_apart()
    shares = (
        ShortestPathSearch(Components(blocks), weighted=True)
        .shares(by_paths)
        .drop("squares")
    )
    shares = sum_by_key([shares], ["child", "parent"])
    for endpoint in ("child", "parent"):
        shares = blocks.join_vertices(
            shares.withColumnRenamed(endpoint, "copy"), vertex_copies, "copy"
        )
        shares = shares.drop("copy").withColumnRenamed("id", endpoint)
    return shares


def compute_all_shares(components: Components, by_paths: bool = False) -> DataFrame:
    """Compute credit shares for all roots, splitting components too large for one task into biconnected blocks."""
    shares = ShortestPathSearch(components).blocks.shares(by_paths).drop("squares")
    if not components.any_oversized:
        return shares
    return shares.unionByName(
        compute_shares_by_block(components.oversized_graph, by_paths)
    )


def compute_directed_credit(components: Components) -> DataFrame:
    """Return the total equal-split credit for each direction of each edge as ``(child, parent, credit)``."""
    return (
        compute_all_shares(components)
        .groupBy("child", "parent")
        .agg(expr(total_credit_sql()).alias("credit"))
    )


def aggregate_edge_betweenness(shares: DataFrame) -> DataFrame:
    """Aggregate all roots' equal-split shares into ``(a, b, betweenness)``: half the smaller directional total."""
    min_credit_sql = f"least({total_credit_sql('child < parent')}, {total_credit_sql('child > parent')})"
    edges = shares.groupBy(*canonical_edge_columns("child", "parent"))
    return edges.agg(expr(f"{min_credit_sql} / 2 AS betweenness"))


def edge_betweenness(components: Components) -> DataFrame:
    """Return equal-split edge betweenness as ``(a, b, betweenness)``. An isolated edge scores 0.5."""
    return aggregate_edge_betweenness(compute_all_shares(components))


def compute_path_weighted_betweenness(components: Components) -> DataFrame:
    """Return ``(a, b, betweenness)``: the fraction of shortest paths using each edge, summed over all vertex pairs."""
    edges = compute_all_shares(components, by_paths=True).groupBy(
        *canonical_edge_columns("child", "parent")
    )
    return edges.agg(expr(f"{total_credit_sql()} / 2 AS betweenness"))


def compute_vertex_load(components: Components) -> DataFrame:
    """Return ``(id, relayed)``: the equal-split credit each vertex receives from all roots other than itself."""
    received_credit = compute_all_shares(components).selectExpr(
        "parent AS id", "coarse", "fine"
    )
    # As its own root, a vertex receives exactly 1 for every other vertex in its component, so subtract that.
    root_correction = components.vertices.selectExpr("id", "1D - size AS coarse")
    # Rounding only removes the floating-point error from that subtraction.
    return sum_by_key([received_credit, root_correction], ["id"]).selectExpr(
        "id", "round(coarse + fine, 10) AS relayed"
    )
