"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the auxiliary tables ``labels``
and ``benchmark``. All stages but the last preserve their input columns. Nulls, duplicate rows and
extra columns are handled as described in :mod:`coterie.llm.documents`, and empty input yields empty output.

Python workers are reused across stages and retain the memory of their largest batch. Stages that use them
therefore set a small Arrow batch size unless one is already configured; :func:`run` restores the setting on exit.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coterie.llm.decontamination import BenchmarkIndex
from coterie.llm.lines import strip_boilerplate
from coterie.llm.plans import (
    TRAINING_MIXTURE,
    get_byte_vocabulary_path,
    train_quality_classifier,
)
from coterie.llm.simhash import drop_near_duplicates
from coterie.llm.tokens import count_tokens
from coterie.llm.topics import with_topics
from coterie.scratch import (
    default_setting,
    discard,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from coterie.sources.paths import locate
from coterie.sources.tables import read_table

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    _configure_arrow_batch_size(spark)
    return train_quality_classifier(docs, sf_dir).accepted(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by at least five documents from all but the last, and recompute ``n_chars``.

    A document is dropped if less than 20% of it remains, or if it was trimmed and duplicated a later document.
    """
    cleaned = strip_boilerplate(docs, min_chars=40, min_documents=5, min_left=0.2)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Documents with no words form a single cluster."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return BenchmarkIndex(
        read_table(spark, sf_dir, "benchmark"), window_words=10
    ).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens to match the target proportions for ``source``, ``lang`` and ``topic``.

    ``source`` and ``lang`` are required; topics are learned if ``topic`` is missing. Adds ``n_bytes``,
    ``n_tokens``, ``n_words``, ``rate`` and ``copies``. Empty documents have no tokens and are dropped.
    """
    _configure_arrow_batch_size(spark)
    # Counting tokens and assigning topics in a single pass would need two Python workers per task.
    docs_with_counts = materialize(count_tokens(docs, get_byte_vocabulary_path()))
    docs_with_topics = with_topics(docs_with_counts, within=["lang"])
    discard(docs_with_counts)
    return replace(TRAINING_MIXTURE, tokens="n_tokens").sample(docs_with_topics)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory and read back. Once it is
    written, the stage's temporary tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark), default_setting(spark, _BATCH_SETTING, _BATCH_BYTES):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if previous_path:
            fs, hadoop_path = locate(spark, previous_path)
            fs.delete(hadoop_path, True)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs
