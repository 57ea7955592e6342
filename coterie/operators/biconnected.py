"""Biconnected components (blocks): maximal subgraphs with no cut vertex (Tarjan and Vishkin, 1985).

Two edges are in the same block if they lie on a common simple cycle. In a rooted spanning forest, each vertex
represents the edge to its parent. An auxiliary graph links two vertices if they are adjacent and neither is
an ancestor of the other, and links a vertex to its parent if an edge from the vertex's subtree leaves the
parent's subtree. The blocks are the connected components of this auxiliary graph. The implementation is
join-based, so it handles components of any size and depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from coterie.functions.ids import canonical_edge_columns
from coterie.operators.components import connected_components
from coterie.operators.forests import build_rooted_forest, compute_subtree_min_max
from coterie.operators.graph import Graph
from coterie.operators.numbering import encode_graph
from coterie.operators.ordering import with_row_number
from coterie.operators.skew import auto_salted_join, with_group_size
from coterie.scratch import discard, run_in_scratch_scope, materialize


class BlockCutTree:
    """A graph's blocks and the cut vertices that connect them. ``block`` is an opaque block identifier.

    The computation runs on integer-encoded ids; only the results are decoded to the original ids.
    """

    def __init__(self, graph: Graph):
        self.graph = graph
        graph, self._ids = encode_graph(graph)
        self._numbered = graph
        tree = build_rooted_forest(graph)
        edges = materialize(
            graph.with_ends(tree["id", "enter", "leave"], graph.edges["a", "b"])
        )
        blocks = run_in_scratch_scope(
            graph.spark, lambda: self._blocks_above(tree, edges)
        )
        later_endpoints = edges.selectExpr(
            "a", "b", "IF(enter_a > enter_b, a, b) AS id"
        )
        self._edges = materialize(
            graph.join_vertices(later_endpoints, blocks, "id").drop("id")
        )

        # `behind` is the subtree size (component size for a block's root) minus that of its children in the block.
        subtrees = tree.join(blocks, "id").withColumn(
            "below", expr("(leave - enter + 1) div 2")
        )
        endpoints_expr = (
            "stack(2, id, below, 0L, parent, size, below) AS (id, around, entered)"
        )
        members = subtrees.selectExpr("block", endpoints_expr).groupBy("block", "id")
        self._members = materialize(
            members.agg(expr("min(around) - sum(entered) AS behind"))
        )
        discard(tree, edges, blocks)

    @property
    def edges(self) -> DataFrame:
        """Each edge with its block, as ``(a, b, block)``."""
        return self._named(self._edges, "a", "b")

    @property
    def members(self) -> DataFrame:
        """The vertices of each block, as ``(block, id, behind)``.

        ``behind`` counts the vertices reachable from ``id`` without the block's edges, including ``id``.
        """
        return self._named(self._members, "id")

    def _named(self, df: DataFrame, *columns: str) -> DataFrame:
        return self._ids.named(df, *columns, at_most=self.graph.edge_count)

    def _blocks_above(self, tree: DataFrame, edges: DataFrame) -> DataFrame:
        """Return ``(id, block)``: the block of the edge from each non-root vertex to its parent."""
        bounds = edges.selectExpr(
            "stack(2, a, enter_b, b, enter_a) AS (id, step)"
        ).groupBy("id")
        bounds = bounds.agg(F.min("step").alias("low"), F.max("step").alias("high"))
        children = tree.filter("parent IS NOT NULL").select("id", "parent")
        subtree_bounds = compute_subtree_min_max(tree.join(bounds, "id")).join(
            children, "id"
        )
        parents = tree.selectExpr("id AS parent", "enter", "leave")
        parent_edges = self._numbered.join_vertices(subtree_bounds, parents, "parent")
        parent_edges = parent_edges.filter("low < enter OR high > leave").select(
            *canonical_edge_columns("id", "parent")
        )
        cross_edges = edges.filter("leave_a < enter_b OR leave_b < enter_a").select(
            "a", "b"
        )
        auxiliary_graph = Graph(parent_edges.union(cross_edges))
        return connected_components(auxiliary_graph, children).selectExpr(
            "id", "component AS block"
        )

    def report(self) -> DataFrame:
        """Return ``(block_a, block_b, id, blocks, behind)``: each block member with its block count.

        A block is identified by its smallest edge.
        """
        block_ids = self._edges.groupBy("block").agg(
            F.min(struct("a", "b")).alias("name")
        )
        block_ids = self._named(
            materialize(block_ids.select("block", "name.*")), "a", "b"
        )
        members = materialize(
            self._named(
                materialize(with_group_size(self._members, "id", "blocks")), "id"
            )
        )
        joined = auto_salted_join(
            members, block_ids, ["block"], at_most=self.graph.edge_count + 1
        )
        return joined.selectExpr(
            "a AS block_a", "b AS block_b", "id", "blocks", "behind"
        )

    def taken_apart(self) -> tuple[Graph, DataFrame]:
        """Return a graph in which each block has its own copy of its vertices, and the ``(copy, id)`` mapping.

        The edge columns ``weight_a`` and ``weight_b`` hold the ``behind`` count of each endpoint.
        """
        copies = with_row_number(self._members, ["block", "id"], "copy")
        edges = self._edges
        for endpoint in ("a", "b"):
            endpoint_copies = copies.toDF(
                "block", endpoint, f"weight_{endpoint}", f"copy_{endpoint}"
            )
            edges = self._numbered.join_vertices(
                edges, endpoint_copies, endpoint, also_on=["block"]
            )
        edges = edges.selectExpr("copy_a AS a", "copy_b AS b", "weight_a", "weight_b")
        return Graph(edges), self._named(copies.select("copy", "id"), "id")
