"""Fixtures for corpus tables with edge-case rows appended, and for empty corpus tables."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "labels", "benchmark", "embeddings")

# Synthetic test data: empty, blank, irregularly spaced, non-ASCII and repetitive texts.
_BOILERPLATE = "All Rights Reserved By The Émigré Owners Of This Site"
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "no\xa0break here\x85either \x1f \0 𝒳 İ ß",
    "again " * 3_000,
    "x" * 50_000,
    "Short ITEM, with_marks!",
    *(
        f"{'\t' * n}{_BOILERPLATE} \r\nline {n}\n{_BOILERPLATE.replace('All', 'ALL')}\n"
        for n in range(6)
    ),
    _BOILERPLATE.lower(),
]
_EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [math.nan] * 64,
    [1.0] * 63 + [None],
    [-math.inf] + [0.1] * 63,
]
_EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 10_000 + n, "text": text} for n, text in enumerate(_EDGE_CASE_TEXTS)
    ],
    "labels": [{"doc_id": 10_000, "quality": None}, {"doc_id": 20_000, "quality": 1}],
    "benchmark": [
        {"item_id": 1_000 + n, "text": text}
        for n, text in enumerate([None, "?!", "short item with", "ONE"])
    ],
    "embeddings": [
        {"vec_id": 10_000 + 100 * n, "embedding": vector}
        for n, vector in enumerate(_EDGE_CASE_VECTORS + [[0.125] * 64] * 14)
    ],
}


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(_EDGE_CASE_ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(data_root, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
