"""Named corpus analyses. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, sha2

from coterie.llm.collocations import get_top_collocations
from coterie.llm.decontamination import BenchmarkIndex
from coterie.llm.lines import dedup_lines
from coterie.llm.mixing import Mixture
from coterie.llm.neighbours import find_nearest_neighbours
from coterie.llm.phrases import mine_frequent_phrases
from coterie.llm.quality import QualityClassifier, is_held_out
from coterie.llm.simhash import find_near_duplicate_groups
from coterie.llm.substrings import remove_repeated_substrings, normalize_whitespace
from coterie.llm.suffix_dedup import remove_repeated_bytes
from coterie.llm.tokens import count_tokens
from coterie.llm.topics import with_topics
from coterie.scratch import materialize
from coterie.sources.tables import read_table

CONTEXT_TOKENS = 1_024

# Sample 60% of the words, downweighting large sources, languages and topics in favour of small ones.
TRAINING_MIXTURE = Mixture(
    {"source": 0.5, "lang": 0.7, "topic": 0.5}, fraction=0.6, tokens="n_words"
)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the ``docs`` labelled in the ``labels`` table, excluding the held-out third."""
    return QualityClassifier.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def get_byte_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word spans; return word counts and a hash of each document's remaining text."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    text_hash = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", text_hash)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_classifier(docs, data_dir).score(docs)
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group, linking pairs within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long boilerplate lines; return line counts and a hash of each document's remaining text."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents"), min_chars=40, min_documents=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_byte_vocabulary_path(tokenizer_dir),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling ``rate`` and number of ``copies`` in the training mixture."""
    docs = read_table(spark, data_dir, "documents")
    strata_cols = list(TRAINING_MIXTURE.targets)
    existing_cols = [name for name in ("doc_id", *strata_cols) if name in docs.columns]
    docs_with_topics = with_topics(docs, within=["lang"], keep=existing_cols)
    return TRAINING_MIXTURE.draw(
        materialize(docs_with_topics.select("doc_id", *strata_cols, "n_words"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    benchmark = BenchmarkIndex(
        read_table(spark, data_dir, "benchmark"), window_words=10
    )
    return benchmark.scan(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations that occur at least ten times."""
    frequent_phrases = mine_frequent_phrases(
        read_table(spark, data_dir, "documents"), min_count=10, max_words=3
    )
    return get_top_collocations(frequent_phrases, top=2_000, subsumed_percent=50)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte spans that also occur elsewhere; return counts and a hash of each document's remaining bytes."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
