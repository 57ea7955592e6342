"""A partition of a graph into communities, and its quality metrics."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, greatest, least

from coterie.operators.components import connected_components
from coterie.operators.graph import Graph
from coterie.operators.ordering import with_running_totals, top_k_per_group
from coterie.operators.skew import hot_keys, salted_join
from coterie.operators.tallies import sum_by_key
from coterie.scratch import materialize_with_stats


class Partition:
    """A ``graph`` and its materialized community assignments, with one ``(id, label)`` row per vertex."""

    def __init__(self, graph: Graph, labels: DataFrame):
        self.graph = graph
        self.labels, stats = materialize_with_stats(labels.toDF("id", "label"))
        self.vertex_count: int = stats["count"]

    @classmethod
    def declared(cls, graph: Graph, groups: DataFrame) -> "Partition":
        """Build a partition from ``(id, name)`` rows. Unnamed vertices become singleton communities."""
        vertex_groups = graph.vertices.join(
            groups.toDF("id", "name").filter("name <> ''"), "id", "left"
        )
        return cls(
            graph,
            vertex_groups.selectExpr("id", "struct(name IS NULL, coalesce(name, id))"),
        )

    @property
    def sizes(self) -> DataFrame:
        """The vertex count of each community as ``(label, size)``."""
        return self.labels.groupBy("label").agg(count("*").alias("size"))

    @cached_property
    def _large(self) -> DataFrame | None:
        return hot_keys(self.labels, ["label"], self.vertex_count)

    def join_communities(self, df: DataFrame, community_values: DataFrame) -> DataFrame:
        """Join ``df`` to ``community_values`` on ``label``, salting large communities to reduce skew."""
        return salted_join(df, community_values, ["label"], self._large)

    def _neighbour_labels(self) -> DataFrame:
        """Return ``(id, label, other)`` per vertex and neighbour, where ``other`` is the neighbour's label."""
        return self.graph.with_ends(self.labels).selectExpr(
            "stack(2, a, label_a, label_b, b, label_b, label_a) AS (id, label, other)"
        )

    def _degrees(self) -> DataFrame:
        return (
            self._neighbour_labels()
            .groupBy("id", "label")
            .agg(
                expr("count_if(label = other) AS inside_degree"),
                count("*").alias("degree"),
            )
        )

    def modularity(self) -> DataFrame:
        """Return one ``(communities, inside_edges, q, standard_q)`` row, or no rows if there are no edges.

        ``q`` is the variant used by the divisive search, summed over unordered pairs of distinct vertices.
        ``standard_q`` is standard modularity, summed over ordered pairs including the diagonal.
        """
        community_stats = (
            self._degrees()
            .groupBy("label")
            .agg(
                expr("sum(inside_degree) div 2 AS inside"),
                expr("pow(sum(degree), 2) AS products"),
                expr("sum(pow(degree, 2)) AS diagonal"),
            )
        )
        m = f"{self.graph.edge_count}D"
        return community_stats.selectExpr(
            "count(*) AS communities",
            "sum(inside) AS inside_edges",
            f"(sum(inside) - sum(products - diagonal) / (4 * {m})) / (2 * {m}) AS q",
            f"(sum(inside) - sum(products) / (4 * {m})) / {m} AS standard_q",
        ).filter("communities > 0")

    def pieces(self) -> DataFrame:
        """Return ``(id, component)`` for the connected components formed by intra-community edges."""
        internal_edges = self.graph.with_ends(self.labels).filter("label_a = label_b")
        return connected_components(
            Graph(internal_edges.select("a", "b")), self.labels
        ).drop("size")

    def quality(self) -> DataFrame:
        """Return ``(label, size, inside_edges, cut_edges, density, leakage, pieces)`` per community."""
        edge_counts = self._neighbour_labels().selectExpr(
            "label",
            "int(label = other) AS inside_ends",
            "int(label <> other) AS cut_edges",
        )
        member_counts = self.labels.join(self.pieces(), "id").selectExpr(
            "label", "1 AS size", "int(component = id) AS pieces"
        )
        return sum_by_key([edge_counts, member_counts], ["label"]).selectExpr(
            "label",
            "size",
            "inside_ends div 2 AS inside_edges",
            "cut_edges",
            "try_divide(inside_ends, double(size) * (size - 1)) AS density",
            "cut_edges / (inside_ends + cut_edges) AS leakage",
            "pieces",
        )

    def condensed(self) -> DataFrame:
        """Return the weighted community graph, including self-loops, as ``(label_a, label_b, edges)``."""
        label_cols = ("label_a", "label_b")
        group_keys = [
            least(*label_cols).alias("label_a"),
            greatest(*label_cols).alias("label_b"),
        ]
        return (
            self.graph.with_ends(self.labels)
            .groupBy(*group_keys)
            .agg(count("*").alias("edges"))
        )

    def size_distribution(self) -> DataFrame:
        """Return ``(size, communities, users, cumulative_share)`` for each distinct community size."""
        histogram = self.sizes.groupBy("size").agg(
            count("*").alias("communities"), F.sum("size").alias("users")
        )
        return with_running_totals(histogram, ["size"], {"so_far": "users"}).selectExpr(
            *histogram.columns, f"so_far / {self.vertex_count} AS cumulative_share"
        )

    def boundary(self) -> DataFrame:
        """Return ``(id, label, degree, outside, other_communities, participation)`` for boundary vertices.

        ``participation`` is the participation coefficient: 1 minus the sum of the squared fractions
        of the vertex's neighbours in each community.
        """
        neighbour_counts = (
            self._neighbour_labels().groupBy("id", "label", "other").count()
        )
        vertex_stats = neighbour_counts.groupBy("id", "label").agg(
            F.sum("count").alias("degree"),
            expr("sum(IF(other <> label, count, 0)) AS outside"),
            expr("count_if(other <> label) AS other_communities"),
            expr("1 - sum(pow(count, 2)) / pow(sum(count), 2) AS participation"),
        )
        return vertex_stats.filter("outside > 0")

    def leaders(self, k: int) -> DataFrame:
        """Select the top ``k`` members of each community by internal degree, then total degree.

        Returns ``(label, place, id, inside_degree, degree, size)``.
        """
        order_by = [desc("inside_degree"), desc("degree"), "id"]
        top_members = top_k_per_group(self._degrees(), "label", order_by, k)
        return top_members.join(self.sizes, "label").select(
            "label", "place", "id", "inside_degree", "degree", "size"
        )
