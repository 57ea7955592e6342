"""Cluster an unlabelled corpus into topics: k-means on hashed term counts (Lloyd, 1982; Weinberger et al., 2009).

A text's *profile* is its L2-normalized feature vector. Each term contributes its log-scaled count, with the
sign and feature index determined by the term's hash. A topic's centroid is the mean of its texts' profiles.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    expr,
    lit,
    struct,
    xxhash64,
    zip_with,
)

from coterie.llm.centroids import squared_distances
from coterie.llm.documents import unique_column_name, text_or_empty
from coterie.llm.samples import sample_by_hash
from coterie.llm.words import TokenizedTexts, map_slices, xxh64
from coterie.operators.skew import hot_keys, salted_join
from coterie.scratch import discard, materialize

_PROFILE_DIMENSIONS = 128

# A term is a word with at least this many characters after trimming leading and trailing punctuation.
_TERM_LENGTH = 4
_PUNCTUATION = ".,;:!?\"'()"

# Number of profiles sampled to initialize the centroids. Subsequent passes read all profiles.
_SEED_SAMPLE_SIZE = 2_000
_SEED_TRIALS = 16

# Upper bound on the squared distance between two mean-centred profiles.
_MAX_SEED_DISTANCE = 16.0


def with_topics(
    docs: DataFrame,
    num_topics: int = 8,
    num_passes: int = 5,
    within: Sequence[str] = (),
    keep: Sequence[str] = "*",
) -> DataFrame:
    """Add ``n_words`` and ``topic``, a cluster ID below ``num_topics``, fitted in ``num_passes`` over all profiles.

    Profiles are mean-centred within the groups defined by the ``within`` columns.
    Include the language column there, or documents will cluster by language.

    An existing ``topic`` column carried over from ``docs`` is left unchanged. Words are split on whitespace and
    ASCII-lowercased. Null texts and texts without terms get a null topic, and ties go to the lowest topic ID.
    Duplicate rows all contribute to the fit. The texts are read once; ``keep`` lists the input columns to
    retain (all by default).
    """
    features = arrow_udf(_extract_profiles, "n_words bigint, profile array<float>")(
        text_or_empty()
    )
    df = docs.select(struct(*keep), xxhash64(lit(0), *within), features).toDF(
        "row", "kin", "text"
    )
    df = materialize(df.select("row", "kin", "text.*"))
    new_columns = ["n_words"]
    if "topic" not in map(str.lower, df.schema["row"].dataType.names):
        df = _centre_profiles(df)
        df, new_columns = df.withColumn(
            "topic", _fit_topic_column(df, num_topics, num_passes)
        ), [*new_columns, "topic"]
    temp_column = unique_column_name(docs, "added")
    df = df.select("row.*", struct(new_columns).alias(temp_column))
    return df.withColumns(
        {field: col(temp_column)[field] for field in new_columns}
    ).drop(temp_column)


def _centre_profiles(df: DataFrame) -> DataFrame:
    """Subtract the group mean from each ``profile``, using ``kin`` as the grouping key."""
    by_feature = df.selectExpr("kin", "posexplode(profile) AS (place, value)").groupBy(
        "kin", "place"
    )
    means = by_feature.agg(expr("float(avg(value)) AS value")).groupBy("kin")
    means = materialize(
        means.agg(expr("sort_array(collect_list((place, value))).value AS mean"))
    )
    df = salted_join(df, means, ["kin"], hot_keys(df, ["kin"]), "left", ["profile"])
    return df.withColumn(
        "profile", zip_with("profile", "mean", lambda value, mean: value - mean)
    )


def _fit_topic_column(df: DataFrame, num_topics: int, num_passes: int) -> Column:
    profiles = materialize(df.select("profile").filter("profile IS NOT NULL"))
    centroids = _init_centroids(profiles, num_topics)
    for _ in range(num_passes):
        centroids = _update_centroids(profiles, centroids)
    discard(profiles)

    def assign_topics(batch: pa.Array) -> pa.Array:
        topic_ids = np.zeros(len(batch), np.int64)
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        topic_ids[~is_null] = _assign_nearest_centroid(
            _profiles_to_matrix(batch), centroids
        )
        return pa.array(topic_ids, mask=is_null)

    return arrow_udf(assign_topics, "bigint")("profile")


def _extract_profiles(texts: pa.Array) -> pa.Array:
    result_type = pa.struct({"n_words": pa.int64(), "profile": pa.list_(pa.float32())})

    def vectorize_slice(batch: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(batch))
        trimmed = pc.ascii_trim(words.values, _PUNCTUATION)
        is_term = pc.utf8_length(trimmed).to_numpy() >= _TERM_LENGTH
        terms = trimmed.filter(is_term).dictionary_encode()
        doc_term_keys, counts = np.unique(
            words.text[is_term] << 32 | terms.indices.to_numpy(), return_counts=True
        )
        hashes = xxh64(terms.dictionary, seed=0).view(np.int64)[
            doc_term_keys & 0xFFFFFFFF
        ]
        vectors = np.zeros((len(batch), _PROFILE_DIMENSIONS))
        np.add.at(
            vectors,
            (doc_term_keys >> 32, hashes % _PROFILE_DIMENSIONS),
            np.sign(hashes) * np.log1p(counts),
        )
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-100)
        offsets = np.arange(len(batch) + 1) * _PROFILE_DIMENSIONS
        values = vectors.astype(np.float32).ravel()
        profiles = pa.ListArray.from_arrays(
            offsets, values, mask=pa.array(~vectors.any(axis=1))
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), profiles], type=result_type
        )

    return map_slices(vectorize_slice, texts, result_type)


def _init_centroids(profiles: DataFrame, num_topics: int) -> np.ndarray:
    """Choose well-separated initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    min_distinct = (
        profiles.select(approx_count_distinct(xxhash64("profile"))).first()[0] // 2
    )
    sample_df = sample_by_hash(
        profiles.distinct(), ["profile"], _SEED_SAMPLE_SIZE, min_distinct
    )
    sample = _profiles_to_matrix(sample_df.toArrow()["profile"])
    rng = np.random.default_rng(0)
    centroids = []
    min_distances = np.full(len(sample), _MAX_SEED_DISTANCE)
    while len(centroids) < num_topics and min_distances.max(initial=0) > 1e-4:
        candidates = sample[
            rng.choice(len(sample), _SEED_TRIALS, p=min_distances / min_distances.sum())
        ]
        candidate_distances = np.minimum(
            squared_distances(candidates, sample), min_distances
        )
        best = candidate_distances.sum(axis=1).argmin()
        centroids = [*centroids, candidates[best]]
        min_distances = candidate_distances[best]
    return np.array(centroids or np.zeros((1, _PROFILE_DIMENSIONS)))


def _update_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its assigned profiles. Empty clusters keep their centroid."""
    # One row per centroid: the sum of its profiles, followed by their count.
    shape = len(centroids), _PROFILE_DIMENSIONS + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for vectors in (_profiles_to_matrix(batch["profile"]) for batch in batches):
            acc += np.eye(len(centroids))[
                _assign_nearest_centroid(vectors, centroids)
            ].T @ np.insert(vectors, _PROFILE_DIMENSIONS, 1, axis=1)
        yield pa.record_batch({"cell": np.arange(acc.size), "part": acc.ravel()})

    sums = np.zeros(shape)
    partial_sums = profiles.mapInArrow(sum_partition, "cell bigint, part double")
    for cell, total in partial_sums.groupBy("cell").sum("part").collect():
        sums.flat[cell] = total
    return np.divide(
        sums[:, :-1], sums[:, -1:], out=centroids.copy(), where=sums[:, -1:] > 0
    )


def _assign_nearest_centroid(profiles: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(profiles, centroids).argmin(axis=1)


def _profiles_to_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(profiles)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, _PROFILE_DIMENSIONS)
    )
