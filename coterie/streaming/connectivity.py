"""Dynamic connected components under edge insertions and deletions (after Henzinger and King, 1999).

A spanning forest is stored alongside the components. Deleting a non-forest (*spare*) edge does not affect
connectivity. Deleting forest edges splits their trees into subtrees, and the non-forest edges of all but the
largest subtree are searched for replacements. Only these and newly added edges can connect subtrees, so
components are recomputed on just that small contracted graph. A batch reads only the trees it splits or
relabels, and no other component.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from coterie.functions.ids import canonical_edge_columns
from coterie.operators.components import connected_components
from coterie.operators.forests import contract_graph, build_spanning_forest
from coterie.operators.graph import (
    Graph,
    edges_to_arcs,
    get_endpoints,
    get_latest_changes,
)
from coterie.operators.skew import auto_salted_join
from coterie.operators.tallies import union_all
from coterie.scratch import materialize, materialize_with_stats, scratch_scope
from coterie.streaming.sink import (
    foreach_batch_writer,
    small_broadcasts,
    create_state_table,
)

_EDGE_KEYS = ["a", "b"]
_IS_REMOVED_FOREST_EDGE = "in_forest AND NOT linked"
_IS_NON_FOREST_EDGE = "linked AND NOT in_forest"


class UnfriendingStream:
    """Maintains ``(id, component)`` from ``(change_id, op, src, dst)`` rows that may arrive out of order.

    The ``add`` or ``remove`` with the highest ``change_id`` determines each edge's state. The endpoints of every
    ``add`` become vertices, and a vertex that loses its last edge remains as a singleton component. Only new
    vertices and those whose component changes are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        # Removed edges are kept as tombstones to distinguish late changes from new ones. The first key is a
        # hash of both endpoints, so looking up one edge does not read all edges of a high-degree vertex.
        edge_schema = (
            "pair bigint, a string, b string, change_id bigint, in_forest boolean"
        )
        self._edges = create_state_table(
            spark, f"{path}/edges", edge_schema, ["pair", *_EDGE_KEYS]
        )
        forest_schema = "component string, a string, b string"
        self._forest = create_state_table(
            spark, f"{path}/forest", forest_schema, ["component", *_EDGE_KEYS]
        )
        non_forest_schema = "id string, neighbour string, change_id bigint"
        self._spare = create_state_table(
            spark, f"{path}/spare", non_forest_schema, ["id", "neighbour"]
        )
        self.table = create_state_table(
            spark, f"{path}/components", "id string, component string", ["id"]
        )

    def start(self, graph: Graph) -> None:
        """Initialize state from the graph before any changes. Does nothing if already initialized."""
        if self.table.latest_version() >= 0:
            return
        with scratch_scope(graph.spark), small_broadcasts(graph.spark):
            forest = Graph(
                build_spanning_forest(graph).selectExpr(
                    *_EDGE_KEYS, "true AS in_forest"
                )
            )
            components = materialize(connected_components(forest).drop("size"))
            edges = graph.edges.selectExpr(
                *_EDGE_KEYS, "bigint(NULL) AS change_id", "true AS linked"
            )
            self._store_edges(
                edges.join(forest.edges, _EDGE_KEYS, "left").fillna(False), version=0
            )
            tree_edges = forest.join_vertices(
                forest.edges, components.toDF("a", "component"), "a"
            )
            self._forest.replace(tree_edges, version=0)
            self.table.replace(components, version=0)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of edge changes."""
        return foreach_batch_writer(changes, self.path, self.apply)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        with small_broadcasts(changes.sparkSession, self.table.spark):
            self._update(materialize(get_latest_changes(changes)), version=batch_id + 1)

    def _update(self, changes: DataFrame, version: int) -> None:
        existing = self._edges.lookup(changes.select(xxhash64(*_EDGE_KEYS)), version)
        joined = changes.join(
            existing.withColumnRenamed("change_id", "known"), _EDGE_KEYS, "left"
        ).fillna(False)
        updates, update_stats = materialize_with_stats(
            joined.filter("nvl(change_id > known, true)"),
            cuts=f"count_if({_IS_REMOVED_FOREST_EDGE})",
        )
        cut_edges = updates.filter(_IS_REMOVED_FOREST_EDGE)
        links = updates.filter(_IS_NON_FOREST_EDGE)

        # Treat each existing component or new vertex as a single subtree unless its tree is split.
        vertices = get_endpoints(union_all([changes.filter("any_added"), cut_edges]))
        vertices = vertices.join(self.table.lookup(vertices, version), "id", "left")
        subtrees, vertex_stats = materialize_with_stats(
            vertices.selectExpr("*", "coalesce(component, id) AS piece")
        )
        split_components = subtrees.join(get_endpoints(cut_edges), "id").select(
            "component"
        )
        if update_stats["cuts"]:
            new_subtrees = self._fallen_apart(split_components, cut_edges, version)
            subtrees = union_all(
                [
                    subtrees.join(new_subtrees, "id", "left_anti"),
                    new_subtrees.drop("size"),
                ]
            )
            links = union_all(
                [
                    links,
                    self._replacements(new_subtrees, version).join(
                        updates, _EDGE_KEYS, "left_anti"
                    ),
                ]
            )
        if vertex_stats["count"]:
            promoted_edges, merged = _reconnect_components(subtrees, links)
            # A subtree's id is its minimum vertex id, so for an intact tree it is also the stored component key.
            tree_edges = materialize(
                self._forest.lookup(
                    split_components.union(merged.select("piece")), version
                )
            )
            self._store_components(
                subtrees,
                merged,
                tree_edges,
                union_all([cut_edges, promoted_edges]),
                version,
            )
            updates = union_all(
                [updates.join(promoted_edges, _EDGE_KEYS, "left_anti"), promoted_edges]
            )
        if update_stats["count"]:
            self._store_edges(updates, version)

    def _fallen_apart(
        self, split_components: DataFrame, cut_edges: DataFrame, version: int
    ) -> DataFrame:
        """Return ``(id, piece, size, component)`` for the subtrees left after removing ``cut_edges``."""
        tree_edges = materialize(self._forest.lookup(split_components, version))
        members = get_endpoints(tree_edges, "component")
        subtrees = connected_components(
            Graph(tree_edges.join(cut_edges, _EDGE_KEYS, "left_anti")), members
        )
        return materialize(subtrees.toDF("id", "piece", "size").join(members, "id"))

    def _replacements(self, subtrees: DataFrame, version: int) -> DataFrame:
        """Find candidate replacement edges. Each has an endpoint outside its tree's largest subtree."""
        largest = subtrees.groupBy("component").agg(
            expr("max(struct(size, piece)).piece AS piece")
        )
        search_vertices = materialize(
            auto_salted_join(subtrees, largest, ["piece"], "left_anti").select("id")
        )
        non_forest_arcs = self._spare.lookup(search_vertices, version)
        return non_forest_arcs.select(
            *canonical_edge_columns("id", "neighbour"), "change_id"
        ).distinct()

    def _store_components(
        self,
        subtrees: DataFrame,
        merged: DataFrame,
        tree_edges: DataFrame,
        changes: DataFrame,
        version: int,
    ) -> None:
        """Write relabelled vertices and ``tree_edges``, and apply the edge ``changes`` to the forest."""
        other_vertices = get_endpoints(tree_edges, "component").join(
            subtrees, "id", "left_anti"
        )
        vertices, vertex_stats = materialize_with_stats(
            union_all([subtrees, other_vertices.withColumn("piece", col("component"))])
        )
        labels = auto_salted_join(
            vertices, merged, ["piece"], "left", vertex_stats["count"]
        )
        labels = labels.selectExpr(
            "id", "component AS old", "coalesce(name, piece) AS component"
        )
        labels, label_stats = materialize_with_stats(
            labels, any="any(NOT old <=> component)"
        )

        edges = tree_edges.withColumnRenamed("component", "old").join(
            changes[*_EDGE_KEYS, "linked"], _EDGE_KEYS, "full"
        )
        endpoint_labels = labels.selectExpr("id AS a", "component")
        edges = auto_salted_join(
            edges.fillna(True), endpoint_labels, ["a"], at_most=vertex_stats["count"]
        )
        changed_edges, edge_stats = materialize_with_stats(
            edges.filter("NOT (linked AND old <=> component)")
        )
        if edge_stats["count"]:
            deletes = changed_edges.filter("old IS NOT NULL").selectExpr(
                "old AS component", *_EDGE_KEYS
            )
            self._forest.merge(changed_edges.filter("linked"), deletes, version)
        if label_stats["any"]:
            self.table.merge(labels.filter("NOT old <=> component"), version=version)

    def _store_edges(self, edges: DataFrame, version: int) -> None:
        upserts = edges.withColumns(
            {"pair": xxhash64(*_EDGE_KEYS), "in_forest": expr("in_forest AND linked")}
        )
        self._edges.merge(upserts, version=version)
        self._spare.merge(
            edges_to_arcs(edges.filter(_IS_NON_FOREST_EDGE)),
            edges_to_arcs(edges.filter(~expr(_IS_NON_FOREST_EDGE))),
            version,
        )


def _reconnect_components(
    subtrees: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``links`` that connect ``subtrees`` acyclically, and ``(piece, name)`` for relabelled subtrees."""
    candidates = Graph(links.selectExpr(*_EDGE_KEYS, "struct(a, b, change_id) AS edge"))
    contracted = contract_graph(candidates, subtrees.select("id", "piece"))
    promoted_edges = build_spanning_forest(contracted).selectExpr(
        "edge.*", "true AS linked", "true AS in_forest"
    )
    merged = connected_components(contracted).filter("id <> component")
    return promoted_edges, materialize(
        merged.selectExpr("id AS piece", "component AS name")
    )
