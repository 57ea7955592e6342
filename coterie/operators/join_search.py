"""Join-based shortest paths for components of any size. See ``operators.search`` for what the methods return.

:class:`LevelSearch` takes one pass per hop and does the least work. :class:`ShortcutSearch` takes one pass
per junction on a path, and is used for graphs whose long chains would otherwise need thousands of passes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
)

from coterie.kernels.search import FINE_SCALE, COARSE_SCALE
from coterie.operators.band_search import BandSearch
from coterie.operators.chains import ContractedChains, has_long_chain
from coterie.operators.components import fits_in_one_task
from coterie.operators.graph import Graph
from coterie.operators.numbering import IdMapping, encode_graph, remap_columns
from coterie.operators.ordering import with_running_totals, with_row_number
from coterie.operators.skew import apply_bloom_filter, auto_salted_join
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import IterationScratch, materialize, materialize_with_stats


class JoinSearch(ABC):
    """Base class for shortest-path searches from each of the distinct ``roots`` (``id``)."""

    def __init__(self, graph: Graph, roots: DataFrame, weighted: bool):
        self._graph = graph
        self._roots = materialize(roots.selectExpr("id AS root", "id"))
        self._weights = None
        if weighted:
            endpoint_weights = graph.edges.selectExpr(
                "stack(2, a, weight_a, b, weight_b) AS (id, weight)"
            )
            self._weights = materialize(endpoint_weights.distinct())

    @abstractmethod
    def levels(self) -> DataFrame:
        """Return the hop distances from each root as ``(root, node, level)``."""

    @abstractmethod
    def arcs(self) -> DataFrame:
        """Return the shortest-path arcs as ``(root, child, parent, paths)``, with each parent's path count."""

    @abstractmethod
    def shares(self, by_paths: bool) -> DataFrame:
        """Return the betweenness contributions of the arcs as ``(child, parent, coarse, fine, squares)``."""

    def level_sizes(self) -> DataFrame:
        non_root_levels = self.levels().filter("level > 0")
        return non_root_levels.groupBy("root", "level").agg(count("*").alias("nodes"))

    def parents(self) -> DataFrame:
        return _collect_parent_lists(self.arcs())


class LevelSearch(JoinSearch):
    """Breadth-first search of an integer-encoded graph. Credit needs many roots, so it batches them into bands."""

    @cached_property
    def _levels(self) -> list[DataFrame]:
        """One materialized ``(root, id, paths)`` DataFrame per BFS level."""
        levels = [self._roots.selectExpr("*", "1D AS paths")]
        while True:
            reached = sum_by_key(
                [self._graph.messages(levels[-1]).select("root", "id", "paths")],
                ["root", "id"],
            )
            # In an undirected graph, already visited neighbours can only be in the last two levels.
            frontier, stats = materialize_with_stats(
                reached.join(union_all(levels[-2:]), ["root", "id"], "left_anti")
            )
            levels.append(frontier)
            if not stats["count"]:
                return levels

    @cached_property
    def _distances(self) -> DataFrame:
        """BFS levels without path counts, computed with bitmasks so that one row covers a band of 64 roots."""
        root_index = with_row_number(self._roots.select("root"), ["root"]).selectExpr(
            "place - 1 AS place", "root"
        )
        mask_sql = "shiftleft(1L, int(place % 64)) AS bits"
        levels = [root_index.selectExpr("place div 64 AS band", "root AS id", mask_sql)]
        root_count = root_index.count()
        stats = {"count": root_count}
        while stats["count"]:
            messages = self._sent_on(levels[-1], stats["count"]).select(
                "band", "id", "bits"
            )
            grouped = union_all(
                [messages, union_all(levels[-2:]).withColumnRenamed("bits", "seen")]
            ).groupBy("band", "id")
            unvisited = grouped.agg(
                expr("bit_or(bits) & ~coalesce(bit_or(seen), 0) AS bits")
            )
            level, stats = materialize_with_stats(unvisited.filter("bits <> 0"))
            levels.append(level)
        df = union_all(
            level.withColumn("level", lit(depth)) for depth, level in enumerate(levels)
        )
        df = df.withColumn(
            "bit", explode(lit(list(range(max(1, min(64, root_count))))))
        )
        df = df.filter("getbit(bits, bit) = 1").selectExpr(
            "band * 64 + bit AS root", "id node", "level"
        )
        return remap_columns(df, root_index, ["root"], self._graph.edge_count + 1)

    def levels(self) -> DataFrame:
        return self._distances

    def _sent_on(self, frontier: DataFrame, row_count: int) -> DataFrame:
        """Return the frontier's messages, using a broadcast join or Bloom filter to shuffle few unrelated arcs."""
        senders = frontier.withColumnRenamed("id", "neighbour")
        arcs = self._graph.arcs["id", "neighbour"]
        if fits_in_one_task(self._graph.spark, row_count):
            return arcs.join(broadcast(senders), "neighbour")
        return self._graph.join_vertices(
            apply_bloom_filter(arcs, "neighbour", frontier.select("id")),
            senders,
            "neighbour",
        )

    def _to_parents(self, values: DataFrame, parent_level: DataFrame) -> DataFrame:
        """Send one level's ``values`` to their parents in ``parent_level``, attaching the parents' path counts."""
        messages = self._graph.messages(values)
        parents = parent_level.select("root", "id", "paths")
        arcs = self._graph.join_vertices(messages, parents, "id", also_on=["root"])
        return arcs.withColumnsRenamed({"neighbour": "child", "id": "parent"})

    def arcs(self) -> DataFrame:
        return union_all(
            self._to_parents(level.select("root", "id"), parent_level)
            for parent_level, level in zip(self._levels, self._levels[1:])
        )

    def shares(self, by_paths: bool) -> DataFrame:
        return BandSearch(self._graph, self._roots, self._weights, by_paths).shares()


class ShortcutSearch(JoinSearch):
    """Search between junctions over contracted chains, then derive the distances of the interior vertices.

    Each pass relaxes the shortcuts of the vertices whose distance just decreased (Bellman, 1958). A root
    inside a chain acts as a junction for the walks that would pass through it.
    """

    def __init__(
        self, chains: ContractedChains, roots: DataFrame, weighted: bool = False
    ):
        super().__init__(chains.graph, roots, weighted)
        self._chains = chains
        iterations = IterationScratch(roots.sparkSession)
        interior_roots = chains.exits.join(self._roots, "id")
        self._stops = materialize(
            interior_roots.selectExpr("root", "way", "length AS rest")
        )
        root_chain_walks = auto_salted_join(
            chains.walks, self._stops, ["way"], at_most=chains.graph.edge_count
        )
        chain_distances = root_chain_walks.filter("length > rest").selectExpr(
            "root", "id", "length - rest AS hops"
        )
        distances = (
            self._roots.withColumn("hops", lit(0))
            .union(chain_distances)
            .withColumn("fell", lit(True))
        )
        while True:
            candidates = chains.shortcuts.messages(distances.filter("fell")).withColumn(
                "hops", expr("hops + length")
            )
            merged = union_all(
                [candidates, distances.withColumn("known", col("hops"))]
            ).groupBy("root", "id")
            merged = merged.agg(
                F.min("hops").alias("hops"),
                expr("NOT min(hops) <=> min(known) AS fell"),
            )
            with iterations.next():
                distances, stats = materialize_with_stats(
                    merged, fallen="count_if(fell)"
                )
            if not stats["fallen"]:
                break
        self._hops = materialize(chains.filled_in(distances.drop("fell"), "root"))

    def levels(self) -> DataFrame:
        return self._hops.toDF("root", "node", "level")

    def _at(self, df: DataFrame, values: DataFrame, endpoint: str) -> DataFrame:
        """Join ``(root, id, ...)`` values to ``df`` on ``root``, matching ``id`` to the ``endpoint`` column."""
        return self._graph.join_vertices(
            df, values.withColumnRenamed("id", endpoint), endpoint, also_on=["root"]
        )

    def _passed_on(
        self, initial_amounts: DataFrame, walks: DataFrame, source: str, target: str
    ) -> DataFrame:
        """Propagate amounts along ``walks``, scaled by ``part``, and return the totals as ``(root, id, amount)``."""
        frontiers = [materialize(initial_amounts)]
        stats = {"count": True}
        while stats["count"]:
            messages = self._at(walks, frontiers[-1], source)
            messages = messages.selectExpr(
                "root", f"{target} AS id", "amount * part AS amount"
            )
            frontier, stats = materialize_with_stats(
                sum_by_key([messages], ["root", "id"])
            )
            frontiers.append(frontier)
        return sum_by_key(frontiers, ["root", "id"])

    @cached_property
    def _homeward(self) -> DataFrame:
        """The walks on shortest paths to each root, with the path count (``paths``) of their end junction."""
        walks = self._graph.join_vertices(self._chains.walks, self._hops, "id")
        walks = auto_salted_join(
            walks, self._stops, ["root", "way"], "left", self._graph.edge_count
        )
        root_overrides = {"junction": "root", "length": "length - rest"}
        end_columns = {
            name: expr(f"IF(length > rest, {value}, {name})")
            for name, value in root_overrides.items()
        }
        walks = self._at(
            walks.withColumns(end_columns),
            self._hops.withColumnRenamed("hops", "nearer"),
            "junction",
        )
        walks = materialize(
            walks.filter("hops = nearer + length").withColumn("part", lit(1.0))
        )
        path_counts = self._passed_on(
            self._roots.withColumn("amount", lit(1.0)), walks, "junction", "id"
        )
        return materialize(
            self._at(
                walks, path_counts.withColumnRenamed("amount", "paths"), "junction"
            )
        )

    def arcs(self) -> DataFrame:
        return self._homeward.selectExpr(
            "root", "id AS child", "neighbour AS parent", "paths"
        )

    def _shares(self, by_paths: bool) -> DataFrame:
        weight_sql = "paths" if by_paths else "1"
        total_weights = self._homeward.groupBy("root", "id").agg(
            expr(f"sum({weight_sql}) AS claims")
        )
        walks = self._at(self._homeward, total_weights, "id").withColumn(
            "part", expr(f"{weight_sql} / claims")
        )
        walks = materialize(walks)
        initial_credit = self._with_own_credit(self._hops).selectExpr(
            "root", "id", "own AS amount"
        )
        walk_credit = materialize(
            self._at(
                walks, self._passed_on(initial_credit, walks, "id", "junction"), "id"
            )
        )
        # Use a running total, since an arc also carries the credit of all upstream vertices in its chain.
        share_exprs = {"share": expr("amount * part")}
        shares = with_running_totals(
            walk_credit, [desc("length")], share_exprs, by=["root", "way", "junction"]
        )
        return shares.selectExpr("id AS child", "neighbour AS parent", "share")

    def shares(self, by_paths: bool) -> DataFrame:
        coarse_sql = f"rint(share * {COARSE_SCALE}D) / {COARSE_SCALE}D"
        return self._shares(by_paths).selectExpr(
            "child",
            "parent",
            f"{coarse_sql} AS coarse",
            f"rint((share - {coarse_sql}) * {FINE_SCALE}D) / {FINE_SCALE}D AS fine",
            "share * share AS squares",
        )

    def _with_own_credit(self, reached: DataFrame) -> DataFrame:
        if self._weights is None:
            return reached.withColumn("own", lit(1.0))
        root_weights = self._roots.join(self._weights, "id").selectExpr(
            "root", "double(weight) AS root_weight"
        )
        reached = auto_salted_join(
            reached, root_weights, ["root"], at_most=self._graph.edge_count
        )
        return reached.join(self._weights, "id").withColumn(
            "own", expr("root_weight * weight")
        )


class NumberedSearch:
    """Wrap a ``search`` of an integer-encoded graph so that its ``roots`` and results use the original ids."""

    def __init__(
        self,
        search: Callable[..., JoinSearch],
        ids: IdMapping,
        roots: DataFrame,
        weighted: bool = False,
    ):
        self._roots, stats = materialize_with_stats(
            ids.table.join(roots.select("id"), "id").select("number", "id")
        )
        self._ids, self._root_count = ids, stats["count"]
        self._search = search(self._roots.selectExpr("number AS id"), weighted)

    def _with_root_ids(self, df: DataFrame) -> DataFrame:
        return remap_columns(df, self._roots, ["root"], self._ids.count)

    def levels(self) -> DataFrame:
        return self._ids.named(
            self._with_root_ids(self._search.levels()), "node", at_most=self._root_count
        )

    def level_sizes(self) -> DataFrame:
        return self._with_root_ids(materialize(self._search.level_sizes()))

    def parents(self) -> DataFrame:
        arcs = self._with_root_ids(materialize(self._search.arcs()))
        return _collect_parent_lists(self._ids.named(arcs, "parent", "child"))

    def shares(self, by_paths: bool) -> DataFrame:
        sums = materialize(
            sum_by_key([self._search.shares(by_paths)], ["child", "parent"])
        )
        return self._ids.named(sums, "child", "parent", at_most=self._ids.count)


def _collect_parent_lists(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("root", col("child").alias("node")).agg(
        sort_array(collect_list("parent")).alias("parents"),
        F.sum("paths").alias("path_count"),
    )


def search_by_joins(graph: Graph) -> Callable[..., NumberedSearch]:
    """Choose a search strategy for the graph and return a factory that takes the roots."""
    graph, ids = encode_graph(graph)
    search = (
        partial(ShortcutSearch, ContractedChains(graph))
        if has_long_chain(graph)
        else partial(LevelSearch, graph)
    )
    return partial(NumberedSearch, search, ids)
