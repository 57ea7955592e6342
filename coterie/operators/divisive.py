"""Divisive community detection (based on Girvan and Newman, 2002), with betweenness computed once.

Step *k* removes all edges with the *k*-th highest score, and *state k* is the graph after *k* steps.
The communities of a state are its connected components. The modularity of a state is

    Q = 1/(2m) * sum of (A - d1*d2/(2m)) over unordered pairs of distinct vertices in a community

where adjacency ``A`` and edge count ``m`` come from the original graph and the degrees from the state.
States are scored without being materialized: the split table gives each step's change in Q, and running
totals give every state's score. Scores are integers, so ties between states are exact.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from coterie.operators.betweenness import edge_betweenness, round_score
from coterie.operators.components import Components, connected_components
from coterie.operators.graph import Graph
from coterie.operators.ordering import with_running_totals, with_row_number
from coterie.operators.skew import auto_salted_join
from coterie.operators.splits import compute_remaining_degrees, build_split_table
from coterie.scratch import materialize


def build_removal_schedule(
    edges: DataFrame, sort_key: Column, edge_count: int
) -> DataFrame:
    """Return the removal schedule ``(a, b, step)``, where ``step`` is the ascending dense rank of ``sort_key``."""
    keyed_edges = edges.select("a", "b", sort_key.alias("turn"))
    steps = with_row_number(keyed_edges.select("turn").distinct(), ["turn"], "step")
    return materialize(
        auto_salted_join(keyed_edges, steps, ["turn"], at_most=edge_count).drop("turn")
    )


def compute_state_scores(
    splits: DataFrame, edge_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Score the state just before each ``step``, for the whole graph or grouped ``by`` component.

    ``edges`` is the remaining edge count, ``merges`` the vertex count minus the component count, and ``score``
    is ``8 m^2 Q``. All three are 0 once no edges remain, so each is the sum of its remaining decrements.
    """
    to_decimal = "CAST({} AS decimal(18,0))".format
    parents = splits.groupBy(*by, "step", "parent").agg(
        expr("sum(ends) div 2 AS removed"),
        expr("count(*) - 1 AS new_pieces"),
        expr(
            f"""{to_decimal(4 * edge_count)} * {to_decimal("sum(cut)")}
                - {to_decimal("sum(volume + ends)")} * {to_decimal("sum(volume + ends)")}
                + sum({to_decimal("volume")} * {to_decimal("volume")}) + sum(squares) AS loss"""
        ),
    )
    steps = parents.groupBy(*by, "step").agg(
        *[F.sum(name).alias(name) for name in ("removed", "new_pieces", "loss")]
    )
    totals = {"edges": "removed", "merges": "new_pieces", "score": "loss"}
    return with_running_totals(steps, [desc("step")], totals, by).select(
        *by, "step", *totals
    )


class DivisiveSearch:
    """Divisive community detection on one graph. Scores and schedule are computed lazily and cached.

    ``score`` returns ``(a, b, <score>)`` rows; edges are removed in descending score order.
    """

    def __init__(
        self, graph: Graph, score: Callable[[Components], DataFrame] = edge_betweenness
    ):
        self.graph = graph
        self.components = Components(graph)
        self._score = score

    @cached_property
    def scores(self) -> DataFrame:
        """The scored edges of the original graph; by default ``(a, b, betweenness)``."""
        return materialize(self._score(self.components))

    @cached_property
    def schedule(self) -> DataFrame:
        """The step at which each edge is removed, as ``(a, b, step)``."""
        return build_removal_schedule(
            self.scores, -round_score(self.scores.columns[-1]), self.graph.edge_count
        )

    @cached_property
    def splits(self) -> DataFrame:
        """The split table for the removal schedule."""
        return build_split_table(self.components, self.schedule)

    def schedule_with_degrees(self) -> DataFrame:
        """Return ``(a, b, step, degree_a, degree_b)``, with each endpoint's remaining degree after the step."""
        degrees = materialize(compute_remaining_degrees(self.schedule).drop("ends"))
        edges = self.schedule
        for endpoint in ("a", "b"):
            endpoint_degrees = degrees.toDF(endpoint, "step", f"degree_{endpoint}")
            edges = auto_salted_join(
                edges,
                endpoint_degrees,
                [endpoint, "step"],
                at_most=self.graph.edge_count,
            )
        return edges.select("a", "b", "step", "degree_a", "degree_b")

    def _states(self) -> DataFrame:
        edge_count = self.graph.edge_count
        return compute_state_scores(self.splits, edge_count).selectExpr(
            "step - 1 AS state",
            "edges",
            f"{self.components.vertex_count}L - merges AS components",
            f"double(score) / {8 * edge_count**2}D AS q",
            "score",
        )

    def sweep(self) -> DataFrame:
        """Return ``(state, edges, components, q)`` for every state with at least one edge."""
        return self._states().drop("score")

    def best_state(self) -> DataFrame:
        """Return the row of :meth:`sweep` with the highest Q, breaking ties by earliest state."""
        return self._states().orderBy(desc("score"), "state").limit(1).drop("score")

    def partition(self, state: int) -> DataFrame:
        """Return ``(id, community)`` for ``state``; vertices with no remaining edges become singletons."""
        remaining = Graph(self.schedule.filter(col("step") > state).select("a", "b"))
        return connected_components(remaining, self.components.labels).selectExpr(
            "id", "component AS community"
        )

    def best_partition(self) -> DataFrame:
        """Return ``(id, community, state, q)`` for the state with the highest Q."""
        state, q = self.best_state().select("state", "q").first() or (0, 0.0)
        return self.partition(state).withColumns(
            {"state": lit(state).cast("bigint"), "q": lit(q)}
        )

    def _children(self) -> DataFrame:
        """Return ``(step, parent, piece, size, parent_size)`` for the components that actually split."""
        children = materialize(self.splits.select("step", "parent", "piece", "size"))
        parents = children.groupBy("step", "parent").agg(
            F.sum("size").alias("parent_size")
        )
        joined = auto_salted_join(
            children, parents, ["step", "parent"], at_most=self.components.vertex_count
        )
        return joined.filter("size < parent_size")

    def split_tree(self) -> DataFrame:
        """Return ``(community, state, size, parent_community, parent_state)`` for the components of all states.

        ``state`` is the first state in which the vertex set is a component; roots have no parent.
        """
        roots = self.components.vertices.filter("id = component")
        roots = roots.selectExpr("id AS piece", "size", "0L AS step")
        nodes = materialize(
            self._children().unionByName(roots, allowMissingColumns=True)
        )
        # Nested sets with the same smallest id differ in size, so (smallest id, size) is a unique node key.
        parents = nodes.selectExpr(
            "piece AS parent", "size AS parent_size", "step AS parent_state"
        )
        children = auto_salted_join(
            nodes.filter("step > 0"),
            parents,
            ["parent", "parent_size"],
            at_most=self.components.vertex_count,
        )
        return children.unionByName(
            nodes.filter("step = 0"), allowMissingColumns=True
        ).selectExpr(
            "piece AS community",
            "step AS state",
            "size",
            "parent AS parent_community",
            "parent_state",
        )

    def size_limited(self, max_size: int) -> DataFrame:
        """Return ``(id, community, size)``: each vertex's earliest component of at most ``max_size`` vertices."""
        if max_size < 1:
            raise ValueError(f"a community holds at least one vertex, not {max_size}")
        # Undo the splits of small components by linking each child's smallest id to its parent's.
        merges = self._children().filter(
            f"parent_size <= {max_size} AND parent <> piece"
        )
        merge_graph = Graph(merges.selectExpr("parent AS a", "piece AS b"))
        return connected_components(merge_graph, self.components.labels).toDF(
            "id", "community", "size"
        )
