"""Check each named corpus analysis against brute force or held-out labels, on tables with edge-case rows."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coterie.llm import plans
from tests.llm import brute
from tests.llm.support import make_corpus, load_tokenizer
from tests.support import assert_rows_equal, collect_rows, run_analyses_concurrently

ANALYSES = [
    corpus_pipeline.run,
    plans.substring_dedup,
    plans.suffix_array_dedup,
    plans.phrase_collocations,
    plans.simhash_groups,
    plans.embedding_neighbours,
    plans.line_dedup,
    plans.source_mixture,
    plans.quality_scores,
    plans.token_counts,
    plans.benchmark_overlap,
]


@pytest.fixture(scope="module")
def result(spark, corpus):
    return run_analyses_concurrently(spark, ANALYSES, corpus)


@pytest.fixture(scope="module")
def column(corpus):
    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{corpus}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def test_substring_dedup(result, texts):
    sizes = {doc_id: len(brute.words(text)) for doc_id, text in texts.items()}
    deduplicated = brute.deduplicate_word_spans(texts, 20)
    expected = [
        (
            d,
            sizes[d],
            sizes[d] - len(deduplicated[d]),
            brute.sha256(" ".join(deduplicated[d])),
        )
        for d in texts
    ]
    assert_rows_equal(collect_rows(result(plans.substring_dedup)), expected)


def test_quality_scores(result, texts, column):
    rows = collect_rows(result(plans.quality_scores))
    labels = column("labels", "quality")
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        predictions = [row[3] for row in rows if row[1] and labels.get(row[0]) == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_simhash_groups(result, texts):
    hashes = {doc_id: brute.simhash_fingerprint(text) for doc_id, text in texts.items()}
    groups = brute.components(hashes, 2)
    assert_rows_equal(
        collect_rows(result(plans.simhash_groups)),
        [(d, f"{hashes[d]:016x}", groups[d]) for d in texts],
    )


def test_line_dedup(result, texts):
    sizes = {doc_id: (text or "").count("\n") + 1 for doc_id, text in texts.items()}
    deduplicated = brute.deduplicate_lines(texts)
    expected = [
        (
            d,
            sizes[d],
            sizes[d] - len(deduplicated[d]),
            brute.sha256("\n".join(deduplicated[d])),
        )
        for d in texts
    ]
    assert_rows_equal(collect_rows(result(plans.line_dedup)), expected)


def test_token_counts(result, texts):
    _, count_tokens = load_tokenizer("byte_bpe_50k.json")
    counts = {doc_id: count_tokens(text or "") for doc_id, text in texts.items()}
    expected = [
        (d, len((texts[d] or "").encode()), counts[d], counts[d] > 1024) for d in texts
    ]
    assert_rows_equal(collect_rows(result(plans.token_counts)), expected)


def test_source_mixture(result, texts):
    rows = result(plans.source_mixture).to_pylist()
    sizes = {doc_id: len(brute.words(text)) for doc_id, text in texts.items()}
    assert {row["doc_id"]: row["n_words"] for row in rows} == sizes
    for dimension, exponent in plans.TRAINING_MIXTURE.targets.items():
        available, sampled = Counter(), Counter()
        for row in rows:
            available[row[dimension]] += row["n_words"]
            sampled[row[dimension]] += row["n_words"] * row["rate"]
        assert sampled.total() == pytest.approx(0.6 * available.total(), rel=1e-2)
        unsaturated = [
            value for value in available if sampled[value] < 0.9 * available[value]
        ]
        scales = [
            sampled[value] / available[value] ** exponent for value in unsaturated
        ]
        assert len(scales) >= 3 and min(scales) == pytest.approx(max(scales), rel=1e-2)


def test_embedding_neighbours(result, column):
    vectors = brute.filter_valid_vectors(column("embeddings", "embedding"))
    rows = collect_rows(result(plans.embedding_neighbours))
    queries = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert_rows_equal(
        [row[:2] for row in rows],
        [(query, rank) for query in queries for rank in range(1, 11)],
    )
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query, _, vec_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query], vectors[vec_id]), abs=1e-14
        )
    expected = {
        (query, vec_id)
        for query in queries
        for vec_id in brute.nearest_neighbours(vectors, query)
    }
    assert len(expected & {(row[0], row[2]) for row in rows}) >= 0.98 * len(expected)


def test_benchmark_overlap(result, texts, column):
    overlaps = brute.contamination(texts, list(column("benchmark", "text").items()))
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(items),
            brute.sha256(",".join(items)),
            bool(positions),
        )
        for doc_id, (n_words, positions, items) in overlaps.items()
    ]
    assert_rows_equal(collect_rows(result(plans.benchmark_overlap)), expected)


def test_phrase_collocations(result, texts, column):
    rows = list(zip(column("documents", "lang").values(), texts.values()))
    assert_rows_equal(
        collect_rows(result(plans.phrase_collocations)),
        brute.top_collocations(rows, 10, 3, 2_000),
    )


def test_suffix_array_dedup(result, texts):
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in brute.deduplicate_byte_spans(
            texts, 200
        ).items()
    ]
    assert_rows_equal(collect_rows(result(plans.suffix_array_dedup)), expected)


def test_pipeline_filters_deduplicates_and_decontaminates(
    spark, corpus, result, texts, column
):
    table = result(corpus_pipeline.run)
    cleaned = dict(collect_rows(table.select(["doc_id", "text"])))
    labels = column("labels", "quality")
    assert 0.35 * len(texts) < len(cleaned) == table.num_rows < 0.6 * len(texts)
    assert sum(labels.get(doc_id) == 0 for doc_id in cleaned) <= 1
    assert len({texts[doc_id] for doc_id in cleaned}) == len(cleaned)
    assert all(
        5 * len(text.encode()) >= len(texts[doc_id].encode())
        for doc_id, text in cleaned.items()
    )
    classifier = plans.train_quality_classifier(
        spark.read.parquet(f"{corpus}/documents.parquet"), corpus
    )
    assert classifier.accepted(make_corpus(spark, cleaned)).count() == len(cleaned)
    assert brute.deduplicate_lines(cleaned) == {
        doc_id: text.split("\n") for doc_id, text in cleaned.items()
    }
    groups = brute.components(
        {doc_id: brute.simhash_fingerprint(text) for doc_id, text in cleaned.items()}, 2
    )
    assert all(doc_id == group for doc_id, group in groups.items())
    overlaps = brute.contamination(cleaned, list(column("benchmark", "text").items()))
    assert not any(positions for _, positions, _ in overlaps.values())


def test_empty_input_returns_empty_result_with_same_schema(spark, result, empty_corpus):
    empty_result = run_analyses_concurrently(spark, ANALYSES, empty_corpus)
    for analysis in ANALYSES:
        assert empty_result(analysis).num_rows == 0
        assert empty_result(analysis).schema.names == result(analysis).schema.names
        assert empty_result(analysis).schema.types == result(analysis).schema.types
