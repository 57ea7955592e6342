"""A quality classifier that uses boosted trees over document-level text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, xxhash64

from coterie.llm.boosting import BoostedTrees, BoostingOptions, fit_trees
from coterie.llm.documents import text_or_empty
from coterie.llm.samples import sample_by_hash
from coterie.llm.text_statistics import compute_text_statistics
from coterie.llm.words import map_slices
from coterie.scratch import discard, materialize, materialize_with_stats


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float64
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return map_slices(
        lambda chunk: list(_extract_features(chunk)), texts, pa.list_(pa.float64())
    )


def is_held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether a row is in the held-out fold, based on the CRC-32 of ``doc_id`` cast to a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only text features."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        boosting: BoostingOptions = BoostingOptions(),
    ) -> "QualityClassifier":
        """Train on ``docs`` using ``labels`` of ``(doc_id, quality)``, where 1 is good and 0 is bad.

        The trees are fitted on the statistics of at most ``max_examples`` labelled documents, sampled by
        id hash. Label rows with a null or no matching document are skipped, and multiple labels for
        the same id are averaged. With no training examples, every text scores 0.5.
        """
        mean_labels = (
            labels.groupBy("doc_id")
            .agg(avg(col("quality").cast("double")).alias("label"))
            .dropna()
        )
        matched_labels, stats = materialize_with_stats(
            mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled_labels = materialize(
            sample_by_hash(matched_labels, ["doc_id"], max_examples, stats["count"])
        )
        features_udf = arrow_udf(_extract_feature_lists, "array<double>")
        examples = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = examples.select(
            "doc_id", "label", features_udf("text").alias("features")
        ).distinct()
        table = (
            examples.orderBy(xxhash64("doc_id"), "doc_id", "features")
            .limit(max_examples)
            .toArrow()
        )
        discard(matched_labels, sampled_labels)
        values = table["features"].combine_chunks().flatten().to_numpy()
        features = values.reshape(table.num_rows, len(values) // max(table.num_rows, 1))
        return cls(fit_trees(features, table["label"].to_numpy(), boosting))

    def _score(self) -> Column:
        trees = self.trees

        def score(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda chunk: trees.predict(_extract_features(chunk)),
                texts,
                pa.float64(),
            )

        return arrow_udf(score, "double")(text_or_empty())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of good quality, without a shuffle.

        Null text is scored as an empty string, whose statistics are all 0. No other column is read.
        """
        return docs.withColumn("score", self._score())

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, leaving the columns unchanged."""
        return docs.filter(self._score() >= min_score)
