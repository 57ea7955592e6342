"""An undirected graph stored as an edge table, with the skew-aware joins shared by all graph operators."""

from collections.abc import Sequence
from contextvars import copy_context
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array

from coterie.functions.ids import canonical_edge_columns, is_non_empty
from coterie.operators.skew import hot_keys, salted_join
from coterie.scratch import materialize_with_stats


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Keep the ``(src, dst)`` rows whose ids are both non-empty, excluding self-loops."""
    return links.filter(is_non_empty("src") & is_non_empty("dst") & expr("src <> dst"))


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert ``(src, dst)`` rows to deduplicated, undirected ``(a, b)`` edges."""
    return (
        filter_valid_links(links)
        .select(*canonical_edge_columns("src", "dst"))
        .distinct()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest ``add`` or ``remove`` per undirected edge as ``(a, b, change_id, linked, any_added)``."""
    by_edge = filter_valid_links(changes.filter("op IN ('add', 'remove')")).groupBy(
        *canonical_edge_columns("src", "dst")
    )
    return by_edge.agg(
        F.max("change_id").alias("change_id"),
        expr("max_by(op = 'add', change_id) AS linked"),
        expr("any(op = 'add') AS any_added"),
    )


def edges_to_arcs(edges: DataFrame) -> DataFrame:
    """Expand each ``(a, b)`` edge into one ``(id, neighbour)`` arc per direction, preserving extra columns."""
    extra_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr("stack(2, a, b, b, a) AS (id, neighbour)", *extra_columns)


def get_endpoints(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct endpoints of ``(a, b)`` rows as ``id``, along with ``extra_columns``."""
    return edges.selectExpr("explode(array(a, b)) AS id", *extra_columns).distinct()


def rename_for_endpoint(values: DataFrame, endpoint: str, key: str = "id") -> DataFrame:
    """Rename per-vertex columns for a join on ``endpoint``, e.g. ``key`` to ``a`` and ``x`` to ``x_a``."""
    return values.toDF(
        *[endpoint if name == key else f"{name}_{endpoint}" for name in values.columns]
    )


class Graph:
    """A materialized table of distinct edges ``(a, b)`` with ``a < b``. Extra columns are preserved.

    Vertices are derived from the edge endpoints. Ids may be strings, numbers or flat structs of those types.
    """

    def __init__(self, edges: DataFrame):
        self.spark = edges.sparkSession
        self.edges, stats = materialize_with_stats(edges)
        self.edge_count: int = stats["count"]
        self._origin = copy_context()

    @classmethod
    def from_links(cls, links: DataFrame) -> "Graph":
        """Build a graph from ``(src, dst)`` rows, ignoring direction and duplicates."""
        return cls(links_to_edges(links))

    @cached_property
    def arcs(self) -> DataFrame:
        """Both directions of every edge as ``(id, neighbour)`` rows, with any extra edge columns."""
        return edges_to_arcs(self.edges)

    @property
    def vertices(self) -> DataFrame:
        """The distinct vertices as ``(id)`` rows."""
        return self.arcs.select("id").distinct()

    @property
    def degrees(self) -> DataFrame:
        """The degree of each vertex as ``(id, degree)`` rows."""
        return self.arcs.groupBy("id").agg(count("*").alias("degree"))

    def neighbour_lists(self) -> DataFrame:
        """Return sorted adjacency lists as ``(id, degree, neighbours)`` rows for export."""
        return self.arcs.groupBy("id").agg(
            count("*").alias("degree"),
            sort_array(collect_list("neighbour")).alias("neighbours"),
        )

    @cached_property
    def _hubs(self) -> DataFrame | None:
        # Write the hot keys to the same scratch directory as the edges, whichever scope accesses them first.
        return self._origin.copy().run(hot_keys, self.arcs, ["id"], self.edge_count)

    @property
    def has_hubs(self) -> bool:
        """Whether any vertex has too many neighbours for a single task."""
        return self._hubs is not None

    def join_vertices(
        self,
        df: DataFrame,
        values: DataFrame,
        on: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join the per-edge rows of ``df`` to per-vertex ``values``, salting hub keys to avoid skew."""
        return salted_join(df, values, [on, *also_on], self._hubs, how)

    def with_ends(self, values: DataFrame, edges: DataFrame | None = None) -> DataFrame:
        """Join ``values`` to both endpoints of ``edges`` (all by default), adding each ``x`` as ``x_a``, ``x_b``."""
        df = self.edges if edges is None else edges
        for endpoint in ("a", "b"):
            df = self.join_vertices(df, rename_for_endpoint(values, endpoint), endpoint)
        return df

    def messages(self, values: DataFrame) -> DataFrame:
        """Send each vertex's ``values`` to its neighbours, returning ``(id, neighbour, <neighbour's values>)``."""
        neighbour_values = values.withColumnRenamed("id", "neighbour")
        return self.join_vertices(self.arcs, neighbour_values, "neighbour")

    def inbox(self, values: DataFrame) -> DataFrame:
        """Return :meth:`messages` partitioned for two aggregations: by ``id`` and a value, then by ``id``.

        Without hubs, one shuffle by vertex serves both aggregations. With hubs, each aggregation shuffles
        its own partial aggregates, so no task receives all of a hub's messages.
        """
        messages = self.messages(values).drop("neighbour")
        return messages.repartition("id") if self._hubs is None else messages
