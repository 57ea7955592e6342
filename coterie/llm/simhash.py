"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The 64 bits are then split
into ``max_distance + 2`` blocks. Two fingerprints within ``max_distance`` bits match on at least two whole
blocks (Manku et al., 2007), so each pair of blocks serves as a bucket key, and each bucket's tree only needs
to be queried with its own members. A bucket that is too large for one tree is split recursively on its
remaining bits, without losing any matches.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    nullif,
    row_number,
    struct,
)

from coterie.kernels.blocks import label_connected_components
from coterie.llm.bktree import BKForest
from coterie.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_findings,
    key_columns,
    select_keyed_text,
    unique_column_name,
)
from coterie.llm.shards import search_shards
from coterie.llm.words import TokenizedTexts, map_slices, xxh64
from coterie.operators.components import connected_components
from coterie.operators.graph import Graph
from coterie.operators.skew import salted_join_by_count, auto_salted_join
from coterie.operators.tallies import union_all
from coterie.scratch import discard, materialize, materialize_with_stats

SEED = 42

# Queries per BK-tree search batch. The search frontier is bounded by this times the tree size.
_QUERY_BATCH_SIZE = 1_024

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces and hashed
    with XXH64. A bit is set if it is set in more than half of the hashes. A text with fewer words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_slice(texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(pc.ascii_lower(texts))
        short_text_starts = words.starts[
            (words.counts > 0) & (words.counts < shingle_words)
        ]
        starts = np.concatenate([words.windows(shingle_words), short_text_starts])
        text_idx = words.text[starts]
        stops = (words.starts + words.counts)[text_idx]
        positions = (starts + offset for offset in range(shingle_words))
        tokens = [
            words.values.take(pa.array(position, mask=position >= stops))
            for position in positions
        ]
        shingles = pc.binary_join_element_wise(
            *tokens, pa.scalar(" ", texts.type), null_handling="skip"
        )
        hash_bytes = xxh64(shingles, SEED).view(np.uint8).reshape(-1, 8)
        bin_offsets = text_idx * 256
        byte_counts = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in hash_bytes.T
        )
        bit_counts = np.hstack(
            [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_counts]
        )
        majority = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
        return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return map_slices(fingerprint_slice, texts.fill_null(""), pa.int64())

    return arrow_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **sizes: int
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    id in the connected component. Null texts and texts without words are grouped like any others.
    ``component_id`` is null if every id in the group is null. Extra columns are ignored, and duplicate input
    rows produce duplicate output rows. ``sizes`` are passed to :func:`build_near_duplicate_graph`.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance, sizes).select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "fingerprint",
        nullif("leader.id", lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, **sizes: int
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per :func:`find_near_duplicate_groups` group."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, sizes)
    is_dup = expr("any(id <> leader.id OR variant <> leader.variant) AS follows")
    duplicates = (
        groups.groupBy(*DOC_KEY)
        .agg(is_dup, count("*").alias("rows"))
        .filter("follows OR rows > 1")
    )
    duplicates, stats = materialize_with_stats(
        duplicates, repeated_leaders="count_if(NOT follows)"
    )
    keep_col = unique_column_name(docs, "stays")
    deduped = join_findings(
        docs,
        duplicates,
        lambda row: {keep_col: ~row["follows"].eqNullSafe(True)},
        rare=True,
    )
    deduped = deduped.filter(col(keep_col))
    if stats["repeated_leaders"]:
        is_first = (
            row_number().over(Window.partitionBy(*key_columns()).orderBy(lit(0))) == 1
        )
        deduped = deduped.withColumn(keep_col, is_first).filter(col(keep_col))
    return deduped.drop(keep_col)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, sizes: dict
) -> DataFrame:
    """Return ``(id, variant, fingerprint, leader)``, where ``leader`` is the group's smallest document key."""
    hashed = select_keyed_text(docs).select(
        *DOC_KEY, simhash(col("text"), shingle_words).alias("fingerprint")
    )
    hashed, stats = materialize_with_stats(hashed)
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(struct(*DOC_KEY)).alias("first"))
    )
    graph = build_near_duplicate_graph(
        distinct.select("fingerprint"), max_distance, **sizes
    )
    components = connected_components(graph).selectExpr(
        "id AS fingerprint", "component"
    )
    components = materialize(components.join(distinct, "fingerprint"))
    leaders = components.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = auto_salted_join(
        components, leaders, ["component"], at_most=stats["count"]
    ).select("fingerprint", "leader")
    lookup = distinct.join(lookup, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(leader, first) AS leader"
    )
    groups = materialize(
        auto_salted_join(hashed, lookup, ["fingerprint"], at_most=stats["count"])
    )
    discard(hashed, distinct, components, graph.edges)
    return groups


def build_near_duplicate_graph(
    fingerprints: DataFrame,
    max_distance: int = 2,
    *,
    tree_size: int = 4_096,
    shard_size: int = 50_000,
    broadcast_size: int = 500_000,
) -> Graph:
    """Build a graph connecting distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each task emits a spanning forest of its matches, which preserves the connected components while keeping
    the edge count linear. The keyword-only arguments only control how the work is partitioned: they set the
    number of fingerprints per tree, per shard of trees, and across all broadcast shards (about 16 MB).
    """
    if not 0 <= max_distance <= 10:
        raise ValueError(f"max_distance must be between 0 and 10, not {max_distance}")

    def build_forest(members: pa.Table) -> BKForest:
        return BKForest(members["bucket"].to_numpy(), members["fingerprint"].to_numpy())

    def search_forest(forest: BKForest, queries: pa.Table) -> dict:
        edges = []
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            matches = forest.search(
                batch["bucket"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                max_distance,
            )
            edges.append(_reduce_to_spanning_forest(matches))
        return dict(
            zip("ab", _reduce_to_spanning_forest(np.concatenate(edges, axis=1)))
        )

    levels = _build_buckets(fingerprints, max_distance, tree_size)
    members = union_all(level.filter("NOT crowded") for level in levels)
    num_shards = max(1, math.ceil(members.count() / shard_size))
    shard_expr = f"int(pmod(bucket, {num_shards})) AS shard"
    members = members.selectExpr(shard_expr, "1 AS size", "bucket", "fingerprint")
    edges = search_shards(
        references=members,
        probes=members,
        build=build_forest,
        search=search_forest,
        schema="a bigint, b bigint",
        broadcast_size=broadcast_size,
        slice_size=2 * shard_size,
    )
    graph = Graph(edges.distinct())
    discard(*levels)
    return graph


def _reduce_to_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to edges from each component's smallest vertex to its other vertices."""
    vertices, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = vertices[
        label_connected_components(len(vertices), *endpoints.reshape(2, -1))
    ]
    return np.stack([roots, vertices])[:, roots != vertices]


def _build_buckets(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> list[DataFrame]:
    """Return a ``(bucket, fingerprint, crowded)`` DataFrame per level, recursively splitting oversized buckets.

    ``free`` is the mask of bits in which a bucket's members may differ. Singleton buckets are dropped.
    """
    levels, masks = [], {-1}
    df = fingerprints.selectExpr("fingerprint", "0L AS bucket", "-1L AS free")
    while True:
        submasks = {mask: _build_block_masks(mask, max_distance) for mask in masks}
        map_entries = ", ".join(
            f"{old}L, array({'L, '.join(map(str, new))}L)"
            for old, new in submasks.items()
        )
        df = df.selectExpr(
            "fingerprint", "bucket", f"explode(map({map_entries})[free]) AS free"
        )
        df = df.withColumn(
            "bucket", expr("xxhash64(bucket, free, fingerprint & ~free)")
        )
        bucket_counts = materialize(df.groupBy("bucket").count().filter("count > 1"))
        oversized_expr = f"count > {max(tree_size, 2 ** (max_distance + 2))} AS crowded"
        level = salted_join_by_count(df, bucket_counts, ["bucket"], "count").selectExpr(
            *df.columns, oversized_expr
        )
        level, stats = materialize_with_stats(level, crowded="count_if(crowded)")
        discard(bucket_counts)
        levels.append(level)
        if not stats["crowded"]:
            return levels
        df, masks = level.filter("crowded"), {
            mask for children in submasks.values() for mask in children
        }


def _build_block_masks(free_mask: int, max_distance: int) -> list[int]:
    """Return signed submasks of ``free_mask`` such that any ``max_distance`` of its bits share a submask."""
    bits = [bit for bit in range(64) if free_mask >> bit & 1]
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in bits[offset::num_blocks])
        for offset in range(num_blocks)
    ]
    return sorted(
        {
            (sum(subset) + 2**63) % 2**64 - 2**63
            for subset in combinations(blocks, max_distance)
        }
    )
