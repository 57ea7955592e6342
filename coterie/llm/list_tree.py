"""Subdivide the posting lists of the in-memory centroids so that lists stay short as a table grows.

Each *level* of the tree is a table that splits every list of the previous level into up to ``_FANOUT``
children. A task fits the child centroids on a sample of the parent list. Vectors and queries traverse the
tree the same way, by beam search: at each level they keep the nearest children of their current lists.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from coterie.llm.centroids import (
    as_matrix,
    fit_balanced_centroids,
    argsort_smallest,
    squared_distances,
)
from coterie.llm.shards import search_shards
from coterie.operators.ordering import top_k_per_group
from coterie.operators.skew import salted_join_by_count
from coterie.scratch import run_in_scratch_scope, materialize, materialize_with_stats

_FANOUT = 64

# Approximate maximum number of vectors sampled to fit each child centroid.
_SAMPLES_PER_CHILD = 64

# Approximate number of centroids per task, and of vectors compared against them at a time.
_SHARD_CENTROIDS = 4_096
_SLICE_VECTORS = 20_000


class PostingListTree:
    """Splits the posting lists of ``(vec_id, embedding, lists)`` rows until they average about ``list_size``.

    ``postings`` contains the input rows with their leaf lists, and ``count`` is the number of leaf lists.
    Each vector is assigned to at most ``replicas`` lists, whose centroids are within ``1 + slack`` times the
    distance to its nearest centroid.
    """

    def __init__(
        self, postings: DataFrame, list_size: int, replicas: int, slack: float
    ):
        self._levels: list[tuple[DataFrame, int]] = []
        self.postings, self.count = _numbered(postings), 0
        while True:
            primary_postings = self.postings.withColumn("list", col("lists")[0])
            sizes, stats = materialize_with_stats(
                primary_postings.groupBy("list").count(), mean="avg(count)"
            )
            no_progress = stats["count"] <= self.count
            self.count = stats["count"]
            if no_progress or stats["mean"] <= 2 * list_size:
                break
            children, stats = materialize_with_stats(
                _children(
                    salted_join_by_count(primary_postings, sizes, ["list"], "count"),
                    list_size,
                )
            )
            self._levels.append(
                (children, math.ceil(stats["count"] / _SHARD_CENTROIDS))
            )
            lists_within_slack = expr(
                f"filter(lists, (list, n) -> distances[n] <= {1 + slack}D * distances[0])"
            )
            self.postings = _route_to_children(
                self.postings, *self._levels[-1], replicas
            ).withColumn("lists", lists_within_slack)
        self.postings = self.postings.select(*postings.columns)

    def descend(self, queries: DataFrame, beam_width: int) -> DataFrame:
        """Replace each query's top-level ``lists`` with ``beam_width`` leaf lists and add their ``distances``."""
        queries = _numbered(queries)
        for level in self._levels:
            queries = _route_to_children(queries, *level, beam_width)
        return queries


def _numbered(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def _children(members: DataFrame, list_size: int) -> DataFrame:
    """Fit child centroids for each posting list and return ``(list, child, embedding)``.

    Each row of ``members`` has the size of its list in ``count``.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        parent = sample["list"][0].as_py()
        parent_size = sample["count"][0].as_py()
        num_children = min(math.ceil(parent_size / list_size), _FANOUT, sample.num_rows)
        centroids = fit_balanced_centroids(
            as_matrix(sample.sort_by("draw")["embedding"]), num_children
        )
        child_ids = parent * _FANOUT + np.arange(num_children)
        return pa.table(
            {
                "list": np.full(num_children, parent),
                "child": child_ids,
                "embedding": list(centroids),
            }
        )

    hashed = members.withColumn("draw", xxhash64("vec_id", "embedding", "list"))
    sample = hashed.filter(f"pmod(draw, count) < {_FANOUT * _SAMPLES_PER_CHILD}")
    return sample.groupBy("list").applyInArrow(
        fit_centroids, "list bigint, child bigint, embedding array<double>"
    )


def _route_to_children(
    df: DataFrame, children: DataFrame, num_shards: int, beam_width: int
) -> DataFrame:
    """Replace each row's ``lists`` with their ``beam_width`` nearest children, sorted by ascending distance."""

    def find_nearest_children(shard: pa.Table, queries: pa.Table) -> dict:
        centroids = as_matrix(shard["embedding"])
        vectors = as_matrix(queries["embedding"])
        parents = shard["list"].to_numpy()
        query_lists = queries["list"].to_numpy()
        results = []
        for parent in np.intersect1d(parents, query_lists):
            sq_distances = squared_distances(
                vectors[query_lists == parent], centroids[parents == parent]
            )
            nearest_idx = argsort_smallest(sq_distances, beam_width)
            row_ids = np.repeat(
                queries["row"].to_numpy()[query_lists == parent], nearest_idx.shape[1]
            )
            child_ids = shard["child"].to_numpy()[parents == parent][nearest_idx]
            results.append(
                (
                    row_ids,
                    child_ids.ravel(),
                    np.sqrt(np.take_along_axis(sq_distances, nearest_idx, 1)).ravel(),
                )
            )
        return dict(
            zip(
                ("row", "list", "distance"),
                map(np.concatenate, zip(*results)) if results else [[]] * 3,
            )
        )

    def route_rows() -> DataFrame:
        shard_exprs = [
            "*",
            f"int(pmod(xxhash64(list), {num_shards})) AS shard",
            "1 AS size",
        ]
        candidates = search_shards(
            children.selectExpr(*shard_exprs),
            df.selectExpr("row", "embedding", "explode(lists) AS list").selectExpr(
                *shard_exprs
            ),
            lambda shard: shard,
            find_nearest_children,
            "row bigint, list bigint, distance double",
            broadcast_size=0,
            slice_size=_SLICE_VECTORS,
        )
        nearest = top_k_per_group(
            candidates, "row", ["distance", "list"], beam_width
        ).groupBy("row")
        nearest = nearest.agg(
            expr("sort_array(collect_list((distance, list))) AS near")
        )
        columns = (
            "row",
            "vec_id",
            "embedding",
            "near.list AS lists",
            "near.distance AS distances",
        )
        return df.join(nearest, "row").selectExpr(*columns)

    return run_in_scratch_scope(df.sparkSession, route_rows)
