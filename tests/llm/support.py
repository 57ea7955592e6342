"""Helpers for building small synthetic corpora and loading tokenizers with their native libraries."""

import os
import random
import re
from collections.abc import Callable

import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.support import make_df

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "found",
    "_found",
    "offset",
    "line",
    "words",
    "cell",
    "cut",
    "Clean",
    "a.b",
)


def make_corpus(spark, rows) -> DataFrame:
    """Build a corpus DataFrame from ``(doc_id, text)`` rows or a ``{doc_id: text}`` mapping."""
    return make_df(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id bigint, text string",
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def random_text(rng: random.Random, n_words: int, vocab_size: int = 10_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def load_tokenizer(name: str) -> tuple[str, Callable[[str], int]]:
    """Return the tokenizer's file path and a function that counts the tokens in a full text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return path, lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", physical_plan(df))
