"""Incremental jobs over append-only graphs. Each job stores its state in tables under one ``path``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from coterie.functions.ids import canonical_edge_columns
from coterie.functions.times import visit_time
from coterie.operators.components import connected_components
from coterie.operators.graph import Graph, rename_for_endpoint
from coterie.operators.memberships import (
    select_user_item_pairs,
    select_timestamped_pairs,
)
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.propagation import DEFAULT_ROUNDS
from coterie.operators.similarity import find_timestamped_similar_pairs
from coterie.operators.skew import auto_salted_join
from coterie.scratch import materialize, materialize_with_stats
from coterie.sources.exports import parse_valid_pairs
from coterie.streaming.labels import LabelStore
from coterie.streaming.overlaps import OverlapIndex
from coterie.streaming.sink import foreach_batch_writer, create_state_table


class SimilarPairStream:
    """Maintains ``(a, b, shared, similar_since)`` from visits that may arrive out of order.

    Each batch recomputes pairs only for users with a new business or an earlier first visit, using an
    inverted index to find candidate matches.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: int):
        self.path, self.threshold = path, threshold
        self._index = OverlapIndex(spark, f"{path}/index", threshold, short_items=True)
        schema = "a string, b string, shared bigint, similar_since timestamp"
        self.table = create_state_table(spark, f"{path}/edges", schema, ["a", "b"])

    def writer(self, visits: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of visits."""
        return foreach_batch_writer(visits, self.path, self.apply)

    def apply(self, visits: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        if affected := self._index.add(
            select_timestamped_pairs(visits, visit_time()), batch_id
        ):
            memberships, users = affected
            self.table.merge(
                find_timestamped_similar_pairs(memberships, self.threshold, users),
                version=batch_id,
            )


class CommunityStream:
    """Publishes ``(id, label, size)`` after every batch, covering all export lines received so far.

    Each batch finds new similarity edges using an inverted index and recomputes only the labels they can
    affect. The result is independent of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int,
        rounds: int = DEFAULT_ROUNDS,
    ):
        self.path, self.threshold = path, threshold
        self._index = OverlapIndex(spark, f"{path}/index", threshold, short_items=True)
        self.table = LabelStore(spark, f"{path}/communities", rounds)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream with a ``line`` column."""
        return foreach_batch_writer(parse_valid_pairs(lines), self.path, self.apply)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        pairs = select_user_item_pairs(lines).withColumn(
            "since", lit(None).cast("timestamp")
        )
        if affected := self._index.add(pairs, batch_id):
            memberships, users = affected
            edges = find_overlap_pairs(memberships, self.threshold, involving=users)
            self.table.update(edges.withColumn("linked", lit(True)), batch_id)


class ComponentStream:
    """Maintains ``(id, component)`` as links arrive, without retaining earlier links.

    Each batch maps link endpoints to their current components and runs connected components on only that
    small contracted graph. Members of a relabelled component are looked up by its previous id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = "id string, component string"
        self._members = create_state_table(
            spark, f"{path}/members", schema, ["component", "id"]
        )
        self.table = create_state_table(spark, f"{path}/components", schema, ["id"])

    def writer(self, links: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``(src, dst)`` rows."""
        return foreach_batch_writer(links, self.path, self.apply)

    def apply(self, links: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        graph = Graph.from_links(links)
        existing = materialize(self.table.lookup(graph.vertices, batch_id))
        edges = graph.edges
        for endpoint in ("a", "b"):
            edges = graph.join_vertices(
                edges, rename_for_endpoint(existing, endpoint), endpoint, "left"
            )
            edges = edges.withColumn(
                endpoint, coalesce(f"component_{endpoint}", endpoint)
            )
        contracted = Graph(
            edges.filter("a <> b").select(*canonical_edge_columns("a", "b")).distinct()
        )
        if not contracted.edge_count:
            return
        components = materialize(connected_components(contracted).drop("size"))
        existing_labels = existing.selectExpr("component AS id").distinct()
        label_mapping = (
            components.join(existing_labels, "id")
            .filter("id <> component")
            .toDF("component", "merged")
        )
        stale_members, stats = materialize_with_stats(
            self._members.lookup(label_mapping.select("component"), batch_id)
        )
        reassigned = auto_salted_join(
            stale_members, label_mapping, ["component"], at_most=stats["count"]
        )
        upserts = materialize(
            components.join(existing_labels, "id", "left_anti").union(
                reassigned["id", "merged"]
            )
        )
        self._members.merge(upserts, stale_members, batch_id)
        self.table.merge(upserts, version=batch_id)
