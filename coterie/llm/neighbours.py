"""Approximate nearest neighbour search over balanced posting lists (based on SPANN; Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and vectors near a boundary are
replicated to adjacent lists. A query searches a centroid graph and probes only the lists whose centroid
is within a given ratio of the distance to the nearest one. That ratio is calibrated against brute force.

If a table needs more lists than one graph can hold, additional centroid levels are stored in tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
)

from coterie.llm.centroids import (
    CentroidGraph,
    as_matrix,
    fit_balanced_centroids,
    assign_posting_lists,
    row_block_slices,
    squared_distances,
)
from coterie.llm.list_tree import PostingListTree
from coterie.llm.samples import sample_by_hash
from coterie.llm.shards import search_shards
from coterie.llm.words import expand_ranges
from coterie.operators.ordering import top_k_per_group
from coterie.operators.tallies import union_all
from coterie.scratch import discard, materialize, materialize_with_stats

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexOptions:
    """Configuration for a :class:`VectorIndex`.

    Centroids are fitted on a sample of at most ``sample_values`` vector components. There is one centroid
    per ``list_size`` vectors, capped at one per four sampled vectors. If lists would exceed twice the target
    size, a :class:`coterie.llm.list_tree.PostingListTree` splits them. A vector is assigned to at most
    ``replicas`` lists, whose centroids are at most ``slack`` farther away than its nearest. Lists
    are concatenated and split into blocks of ``block_size`` postings, one block per task, regardless of
    list length. ``trial_queries`` indexed vectors are used to calibrate the search to ``target_recall``.
    """

    list_size: int = 64
    replicas: int = 3
    slack: float = 0.05
    block_size: int = 8_192
    sample_values: int = 4_000_000
    trial_queries: int = 200
    target_recall: float = 0.98


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest ``vectors``.

    Both inputs need ``(vec_id, embedding)``; other columns are ignored. ``score`` is the Euclidean distance
    in double precision, ties are broken by the smaller id, and a query never matches its own id. A query
    with fewer than ``k`` candidates returns all of them.

    Inputs are filtered by :func:`filter_valid_vectors`, and only vectors of equal dimension are compared.
    Rows that share an id are deduplicated to their minimum distance. If either input is empty, so is the result.
    """
    vectors = filter_valid_vectors(vectors)
    queries = filter_valid_vectors(queries)
    dimensions = queries.selectExpr("size(embedding)").intersect(
        vectors.selectExpr("size(embedding)")
    )
    empty_df = vectors.sparkSession.range(0)
    results = [
        empty_df.selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score"
        )
    ]
    for (dim,) in dimensions.collect():
        dim_filter = f"size(embedding) = {dim}"
        results.append(
            VectorIndex(vectors.filter(dim_filter), k, options).search(
                queries.filter(dim_filter)
            )
        )
    return union_all(results)


class VectorIndex:
    """A posting list index for ``k`` nearest neighbour search.

    Requires at least one vector. All vectors must pass :func:`filter_valid_vectors` and have equal dimension.

    Ties are broken by the smaller id, so only the first ``k + 1`` of a group of identical vectors can
    appear in a result. Indexing only those is lossless and prevents duplicates from skewing list sizes.

    ``recall`` is the fraction of true neighbours found by the calibration queries, using a graph search
    of width ``beam`` and pruning lists at the distance ``ratio``.
    """

    def __init__(
        self, vectors: DataFrame, k: int = 10, options: IndexOptions = IndexOptions()
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.spark = vectors.sparkSession
        self.k = k
        self.options = options
        deduped = top_k_per_group(
            vectors.distinct(), "embedding", ["vec_id"], k + 1
        ).drop("place")
        deduped, stats = materialize_with_stats(deduped, length="max(size(embedding))")
        self.size = stats["count"]
        _, sample = _to_ids_and_vectors(
            self._drawn(
                deduped, max(1, options.sample_values // stats["length"]), seed=0
            )
        )
        num_centroids = max(
            1, min(math.ceil(self.size / options.list_size), len(sample) // 4)
        )
        centroids = fit_balanced_centroids(sample, num_centroids)
        self.postings = materialize(self._post(deduped, centroids))
        discard(deduped)

        # A list that is not the primary list of any vector holds only replicas and is never probed.
        lists = self.postings.selectExpr("posexplode(lists) AS (choice, list)").groupBy(
            "list"
        )
        sizes = lists.agg(
            count("*").alias("size"), F.min("choice").alias("choice")
        ).filter("choice = 0")
        sizes = sizes.toArrow().sort_by("list")
        self._lists = sizes["list"].to_numpy()
        self._sizes = sizes["size"].to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.graph = CentroidGraph(centroids[self._lists])
        self._tree = None
        if self.size > 2 * options.list_size * num_centroids:
            self._tree = PostingListTree(
                self.postings, options.list_size, options.replicas, options.slack
            )
            self.postings = self._tree.postings
        self.beam, self.ratio, self.recall = self._calibrate()

    def _drawn(self, vectors: DataFrame, sample_size: int, seed: int) -> pa.Table:
        return sample_by_hash(
            vectors, ["vec_id", "embedding", lit(str(seed))], sample_size, self.size
        ).toArrow()

    def _post(self, vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
        centroids_bc = self.spark.sparkContext.broadcast(centroids)
        options = self.options

        def assign_lists(embeddings: pa.Array) -> pa.Array:
            lists = assign_posting_lists(
                as_matrix(embeddings),
                centroids_bc.value,
                options.replicas,
                options.slack,
            )
            return pa.array(lists, pa.list_(pa.int64()))

        return vectors.withColumn(
            "lists", arrow_udf(assign_lists, "array<bigint>")("embedding")
        )

    def exact_search(self, queries: pa.Table) -> DataFrame:
        """Find the exact neighbours of a small set of ``queries`` by brute force over all indexed vectors."""
        queries_bc = self.spark.sparkContext.broadcast(_to_ids_and_vectors(queries))
        k = self.k

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _select_top_k([], k)
            for batch in batches:
                top_k = _select_top_k(
                    [
                        tuple(top_k.values()),
                        *_iter_candidates(
                            *queries_bc.value, *_to_ids_and_vectors(batch), k
                        ),
                    ],
                    k,
                )
            yield pa.record_batch(top_k)

        return _rank_neighbours(
            self.postings.drop("lists").mapInArrow(scan_partition, _CANDIDATE_SCHEMA), k
        )

    def _calibrate(self) -> tuple[int, float, float]:
        """Find the smallest beam width, then the smallest distance ratio, that reach the target recall."""
        trial_queries = self._drawn(
            self.postings.drop("lists"), self.options.trial_queries, seed=1
        )
        ground_truth = self.postings.select("vec_id", "lists").join(
            broadcast(self.exact_search(trial_queries)), "vec_id"
        )
        ground_truth = (
            ground_truth.groupBy("query_id", "vec_id").agg(F.min("lists")).collect()
        )
        beam = 2 * (self.k + 1)
        while True:
            ratios = self._trial_ratios(trial_queries, beam)
            min_ratios = [
                min(ratios.get((query_id, list_id), np.inf) for list_id in lists)
                for query_id, _, lists in ground_truth
            ]
            min_ratios = np.sort(min_ratios or [1.0])
            ratio = float(
                min_ratios[math.ceil(self.options.target_recall * len(min_ratios)) - 1]
            )
            if ratio < math.inf or beam >= (
                self._tree.count if self._tree else len(self._lists)
            ):
                return (
                    beam,
                    ratio,
                    float(np.mean(np.isfinite(min_ratios) & (min_ratios <= ratio))),
                )
            beam *= 2

    def _trial_ratios(
        self, trial_queries: pa.Table, beam: int
    ) -> dict[tuple[int, int], float]:
        """Return the distance ratio of each ``(query_id, list_id)`` found by a search of width ``beam``."""
        if self._tree:
            leaf_lists = self._final_lists(
                self.spark.createDataFrame(trial_queries), beam
            )
            return {
                (query_id, list_id): ratio
                for query_id, list_id, ratio in leaf_lists[
                    "vec_id", "list", "ratio"
                ].collect()
            }
        ids, queries = _to_ids_and_vectors(trial_queries)
        nodes, distances = self.graph.search(queries, beam)
        pairs = zip(
            np.repeat(ids, nodes.shape[1]).tolist(), self._lists[nodes].ravel().tolist()
        )
        return dict(zip(pairs, _distance_ratios(distances, self.k).ravel().tolist()))

    def _final_lists(self, queries: DataFrame, beam: int) -> DataFrame:
        """Search the graph and tree, returning ``(row, vec_id, embedding, list, ratio)`` per query and leaf list."""
        graph_bc = self.spark.sparkContext.broadcast(
            cloudpickle.dumps((self.graph, self._lists))
        )

        def search_graph(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            graph, lists = cloudpickle.loads(graph_bc.value)
            return (
                pa.array(list(lists[graph.search(as_matrix(batch), beam)[0]]))
                for batch in batches
            )

        root_lists = queries.withColumn(
            "lists", arrow_udf(search_graph, "array<bigint>")("embedding")
        )
        leaf_lists = self._tree.descend(root_lists, beam).selectExpr(
            "*", "posexplode(lists) AS (place, list)"
        )
        ratio_expr = f"IF(place <= {self.k}, 1, distances[place] / greatest(distances[0], 1e-100)) AS ratio"
        return leaf_lists.selectExpr("row", "vec_id", "embedding", "list", ratio_expr)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's neighbours as ``(query_id, rank, vec_id, score)``.

        Queries must pass :func:`filter_valid_vectors` and match the index dimension.
        """
        k, block_size = self.k, self.options.block_size
        postings = self.postings.selectExpr(
            "vec_id", "embedding", "explode(lists) AS list"
        )
        if self._tree:
            num_blocks = math.ceil(self.size * self.options.replicas / block_size)
            shard_expr = f"int(pmod(xxhash64(list), {num_blocks})) AS shard"
            probes = self._final_lists(queries, self.beam).filter(
                col("ratio") <= self.ratio
            )
            probes = probes.groupBy("row", "vec_id", "embedding", expr(shard_expr))
            probes = probes.agg(
                collect_list("list").alias("lists"), count("*").alias("size")
            )
        else:
            layout = pa.table(
                {"list": self._lists, "start": self._starts, "size": self._sizes}
            )
            postings = postings.join(
                broadcast(self.spark.createDataFrame(layout)), "list"
            )
            shard_expr = f"int((start + pmod(xxhash64(vec_id, embedding), size)) div {block_size}) AS shard"
            probes = self._probes(queries)

        def search_shard(shard_postings: pa.Table, shard_probes: pa.Table) -> dict:
            ids, vectors = _to_ids_and_vectors(shard_postings)
            query_ids, queries = _to_ids_and_vectors(shard_probes)
            probed_lists = shard_probes["lists"].combine_chunks()
            query_rows = pc.list_parent_indices(probed_lists).to_numpy()
            probed_lists = probed_lists.flatten().to_numpy()
            list_ids = shard_postings["list"].to_numpy()
            candidates = []
            for list_id in np.intersect1d(probed_lists, list_ids):
                rows = query_rows[probed_lists == list_id]
                in_list = list_ids == list_id
                candidates += _iter_candidates(
                    query_ids[rows], queries[rows], ids[in_list], vectors[in_list], k
                )
            return _select_top_k(candidates, k)

        candidates = search_shards(
            postings.selectExpr(shard_expr, "1 AS size", "list", "vec_id", "embedding"),
            materialize(probes),
            lambda shard_postings: shard_postings,
            search_shard,
            _CANDIDATE_SCHEMA,
            broadcast_size=0,
            slice_size=8 * block_size,
        )
        return _rank_neighbours(candidates, k)

    def _probes(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and block (``shard``) that holds part of the query's selected ``lists``."""
        routing_data = cloudpickle.dumps(
            (self.graph, self._lists, self._starts, self._sizes)
        )
        routing_bc = self.spark.sparkContext.broadcast(routing_data)
        k = self.k
        beam = self.beam
        ratio = self.ratio
        block_size = self.options.block_size

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            graph, lists, starts, sizes = cloudpickle.loads(routing_bc.value)
            first_block = starts // block_size
            last_block = (starts + sizes - 1) // block_size
            width = beam * graph.centroids.shape[1]
            for batch in (
                batch[part]
                for batch in batches
                for part in row_block_slices(len(batch), width)
            ):
                nodes, distances = graph.search(as_matrix(batch["embedding"]), beam)
                row, rank = np.nonzero(_distance_ratios(distances, k) <= ratio)
                node = nodes[row, rank]
                block, range_index = expand_ranges(
                    first_block[node], last_block[node] - first_block[node] + 1
                )
                row, node = row[range_index], node[range_index]
                probes = pa.table(
                    {"row": row, "shard": block.astype(np.int32), "list": lists[node]}
                )
                probes = probes.group_by(["row", "shard"], use_threads=False).aggregate(
                    [("list", "list")]
                )
                columns = {
                    name: batch[name].take(probes["row"])
                    for name in ("vec_id", "embedding")
                }
                columns.update(shard=probes["shard"], lists=probes["list_list"])
                yield from pa.table(columns).to_batches()

        embedding_type = queries.schema["embedding"].dataType.simpleString()
        schema = (
            f"vec_id bigint, embedding {embedding_type}, shard int, lists array<bigint>"
        )
        return queries.mapInArrow(route_queries, schema).withColumn(
            "size", size("lists")
        )


def _distance_ratios(distances: np.ndarray, k: int) -> np.ndarray:
    """Divide each row by its first distance. The first ``k + 1`` lists get ratio 1 to ensure enough candidates."""
    ratios = distances / np.maximum(distances[:, :1], 1e-100)
    ratios[:, : k + 1] = 1
    return ratios


def _to_ids_and_vectors(
    table: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"])


def _iter_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(query_id, vec_id, score)`` arrays that include each query's ``k`` nearest ``ids``, excluding its own.

    Candidates are prefiltered by a matrix product, with a tolerance for rounding; scores are computed directly.
    """
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    max_sq_norm = (vectors**2).sum(axis=1).max()
    for block in row_block_slices(len(queries), vectors.size):
        query_block = queries[block]
        sq_distances = squared_distances(query_block, vectors)
        threshold = np.partition(sq_distances, kth, axis=1)[:, kth] + 1e-12 * (
            (query_block**2).sum(axis=1) + max_sq_norm
        )
        row, column = np.nonzero(
            (sq_distances <= threshold[:, None]) & (query_ids[block, None] != ids)
        )
        yield query_ids[block][row], ids[column], np.sqrt(
            ((query_block[row] - vectors[column]) ** 2).sum(axis=1)
        )


def _select_top_k(candidates: list[tuple], k: int) -> dict[str, np.ndarray]:
    """Select each query's ``k`` nearest distinct ids from the output of :func:`_iter_candidates`."""
    empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_ids, vec_ids, scores = map(np.concatenate, zip(empty, *candidates))
    order = np.lexsort((scores, vec_ids, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return {
        "query_id": query_ids[order],
        "vec_id": vec_ids[order],
        "score": scores[order],
    }


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    deduped = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_k_per_group(deduped, "query_id", ["score", "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")
