"""Incremental label propagation on a dynamic graph, producing the same labels as a full recomputation.

Every vertex's label is stored for each round. A label is recomputed only if the vertex's own edges changed
or a neighbour's label changed in the previous round. A change therefore propagates at most one hop per round,
and stops wherever the recomputed label matches the stored one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from coterie.operators.graph import edges_to_arcs, get_endpoints
from coterie.operators.propagation import (
    DEFAULT_ROUNDS,
    select_most_frequent_labels,
    validate_rounds,
)
from coterie.operators.skew import salted_join_by_count, auto_salted_join
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import materialize, materialize_with_stats
from coterie.streaming.sink import create_state_table


class LabelStore:
    """Stores a graph, its per-round labels and its community sizes in three tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str, rounds: int = DEFAULT_ROUNDS):
        self._rounds = [
            f"label_{round_num}" for round_num in range(1, validate_rounds(rounds) + 1)
        ]
        history_schema = ", ".join(f"{name} string" for name in ["id", *self._rounds])
        self._arcs = create_state_table(
            spark, f"{path}/arcs", "id string, neighbour string", ["id", "neighbour"]
        )
        self._history = create_state_table(
            spark, f"{path}/history", history_schema, ["id"]
        )
        # This table is written last, so its version marks the latest update committed to all three.
        self._sizes = create_state_table(
            spark, f"{path}/sizes", "label string, size bigint", ["label"]
        )

    def read(self) -> DataFrame:
        """Return ``(id, label, size)`` as of the last complete update."""
        before = self._sizes.latest_version() + 1
        labels = self._history.read(before).selectExpr(
            "id", f"{self._rounds[-1]} AS label"
        )
        return salted_join_by_count(
            labels, self._sizes.read(before), ["label"], "size"
        ).select("id", "label", "size")

    def update(self, edges: DataFrame, version: int | None = None) -> DataFrame:
        """Add or remove edges given distinct ``(a, b, linked)`` rows, and return the recomputed vertex ids.

        Vertices left without edges are removed. Edges already in the requested state only cost a lookup,
        so updates are idempotent.
        """
        version = self._sizes.latest_version() + 1 if version is None else version
        requested = materialize(edges.select("a", "b", "linked"))
        stored = self._arcs.lookup(requested.select("a"), version).selectExpr(
            "id a", "neighbour b", "true was"
        )
        changed, stats = materialize_with_stats(
            requested.join(stored, ["a", "b"], "left").filter("linked = (was IS NULL)")
        )
        endpoints = materialize(get_endpoints(changed))
        if not stats["count"]:
            return endpoints
        arcs = edges_to_arcs(changed)
        self._arcs.merge(
            arcs.filter("linked"),
            arcs.filter("NOT linked"),
            version,
            2 * stats["count"],
        )

        # Endpoints of changed edges are recomputed in every round, so load their neighbourhoods only once.
        endpoint_state = self._surroundings(endpoints, version)
        frontier_state = []
        results = []
        for label_col in self._rounds:
            arcs, stored, arc_counts = zip(endpoint_state, *frontier_state)
            arcs = union_all(arcs)
            stored = union_all(stored)
            arc_count = sum(arc_counts)
            results.append(materialize(self._vote(arcs, stored, arc_count, results)))
            if label_col != self._rounds[-1]:
                affected = auto_salted_join(
                    arcs, results[-1].filter("differs"), ["id"], "left_semi", arc_count
                )
                affected = affected.selectExpr("neighbour AS id").distinct()
                frontier, stats = materialize_with_stats(
                    affected.join(endpoints, "id", "left_anti")
                )
                frontier_state = (
                    [self._surroundings(frontier, version, endpoint_state[1])]
                    if stats["count"]
                    else []
                )
        return self._store(union_all([endpoints, *results]), version)

    def _surroundings(
        self, vertices: DataFrame, version: int, already_loaded: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the arcs of ``vertices``, stored endpoint labels not in ``already_loaded``, and the arc count."""
        arcs, stats = materialize_with_stats(self._arcs.lookup(vertices, version + 1))
        stored = self._history.lookup(
            arcs.selectExpr("explode(array(id, neighbour))"), version
        )
        stored = (
            stored
            if already_loaded is None
            else stored.join(already_loaded, "id", "left_anti")
        )
        return arcs, materialize(stored), stats["count"]

    def _vote(
        self,
        arcs: DataFrame,
        stored: DataFrame,
        arc_count: int,
        prev_rounds: list[DataFrame],
    ) -> DataFrame:
        """Run the round after ``prev_rounds``, returning ``(id, <label>, differs)`` for the ids in ``arcs``."""
        label_col = self._rounds[len(prev_rounds)]
        neighbour_labels = arcs.withColumn("label", col("neighbour"))
        if prev_rounds:
            prev_col = self._rounds[len(prev_rounds) - 1]
            labels = union_all(
                [prev_rounds[-1], stored.join(prev_rounds[-1], "id", "left_anti")]
            ).select("id", prev_col)
            neighbour_labels = auto_salted_join(
                arcs,
                labels.toDF("neighbour", "label"),
                ["neighbour"],
                at_most=arc_count,
            )
        new_labels = select_most_frequent_labels(neighbour_labels).join(
            stored.selectExpr("id", f"{label_col} AS old"), "id", "left"
        )
        return new_labels.selectExpr(
            "id", f"label AS {label_col}", "NOT label <=> old AS differs"
        )

    def _store(self, results: DataFrame, version: int) -> DataFrame:
        """Write the changed labels and community sizes, and return all vertex ids in ``results``."""
        # An endpoint of a changed edge has a result for every round, unless it has no edges left.
        aggregations = [F.max(name).alias(name) for name in [*self._rounds, "differs"]]
        vertices = materialize(results.groupBy("id").agg(*aggregations))
        changed = vertices.withColumn("is_gone", isnull("differs")).filter(
            "is_gone OR differs"
        )
        stored = self._history.lookup(changed.select("id"), version).select(
            "id", struct("*").alias("old")
        )
        coalesced_labels = {
            name: coalesce(name, f"old.{name}") for name in self._rounds
        }
        changed = materialize(
            changed.join(stored, "id", "left").withColumns(coalesced_labels)
        )
        self._history.merge(
            changed.filter("NOT is_gone"), changed.filter("is_gone"), version
        )

        final_col = self._rounds[-1]
        deltas = changed.selectExpr(
            f"stack(2, old.{final_col}, -1L, {final_col}, bigint(NOT is_gone)) AS (label, size)"
        )
        deltas = sum_by_key([deltas.dropna()], ["label"]).filter("size <> 0")
        sizes = materialize(
            sum_by_key(
                [deltas, self._sizes.lookup(deltas.select("label"), version)], ["label"]
            )
        )
        self._sizes.merge(sizes.filter("size > 0"), sizes.filter("size = 0"), version)
        return vertices.select("id")
