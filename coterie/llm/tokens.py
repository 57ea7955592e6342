"""Count tokens with a given tokenizer, using an Arrow UDF that returns only the counts.

A tokenizer needs on the order of a hundred bytes of memory per input byte. To bound memory, texts are
split at *safe boundaries*, which no token can cross, and the chunks are encoded in batches of similar
byte size. Most chunks are duplicates, so each distinct chunk is encoded only once.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from coterie.llm.documents import text_or_empty
from coterie.llm.words import iter_byte_slices, utf8_bytes

# UTF-8 encodings of every character that a tokenizer may treat as whitespace.
_UNICODE_WHITESPACE = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x180E
]

# Matches a Latin, Cyrillic, kana or Han letter followed by a digit, tab, carriage return or punctuation mark.
_INNER_BOUNDARY_PATTERN = re.compile(
    r"[A-Za-zА-яぁ-ゖァ-ヺ一-龥](?=[0-9\t\r!-/:;=?、。！，？])"
)

# Approximate number of bytes of text to split and deduplicate at a time.
_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class _Encoder:
    """A tokenizer adapter: ``lengths`` counts tokens per text, ``boundaries`` finds safe UTF-8 byte offsets.

    ``adds_space`` means the tokenizer prepends a space, so every chunk but a text's first must have its
    leading space removed. A chunk larger than a batch may also be split after any ``inner_boundary`` match.
    """

    lengths: Callable[[list[str]], list[int]]
    boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray]
    adds_space: bool = False
    inner_boundary: re.Pattern | None = None


def count_tokens(
    docs: DataFrame, vocabulary: str, batch_bytes: int = 1 << 19
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each row's full ``text``, without a shuffle.

    ``vocabulary`` is the path to a ``tokenizers`` file (.json) or a SentencePiece model (.model) on the
    driver, which is broadcast to the executors. No special tokens, truncation or padding are applied, and
    special strings within a text get the library's default handling. Null text counts as zero bytes and
    zero tokens. No other column is read. Texts are split at safe boundaries into batches of about
    ``batch_bytes``; a longer span with no safe boundary is encoded unsplit.
    """
    suffix = Path(vocabulary).suffix
    if suffix not in _LOADERS:
        raise ValueError(
            f"a vocabulary must be one of {', '.join(_LOADERS)}, not {vocabulary}"
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary).read_bytes()
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _LOADERS[suffix](broadcast_vocab.value)
        for texts in batches:
            counts = [
                _count(encoder, texts[group], batch_bytes)
                for group in iter_byte_slices(texts, _GROUP_BYTES)
            ]
            yield pa.chunked_array(counts, pa.int64()).combine_chunks()

    text = text_or_empty()
    return docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("bigint"),
            "n_tokens": arrow_udf(count_batch_tokens, "bigint")(text),
        }
    )


def _count(encoder: _Encoder, texts: pa.Array, batch_bytes: int) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[encoder.boundaries(data, offsets)] = is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    if encoder.inner_boundary:
        splits = _split_long_chunks(data, splits, encoder.inner_boundary, batch_bytes)
    chunks = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    if encoder.adds_space:
        chunks = pc.if_else(
            np.isin(splits[:-1], offsets), chunks, pc.utf8_slice_codeunits(chunks, 1)
        )
    chunks = chunks.dictionary_encode()
    token_counts = np.zeros(len(chunks.dictionary), np.int64)
    for batch in iter_byte_slices(chunks.dictionary, batch_bytes):
        token_counts[batch] = encoder.lengths(
            chunks.dictionary[batch].to_numpy(zero_copy_only=False).tolist()
        )
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(token_counts[chunks.indices.to_numpy()])]
    )
    return np.diff(cumulative_counts[np.searchsorted(splits, offsets)])


def _split_long_chunks(
    data: np.ndarray, splits: np.ndarray, pattern: re.Pattern, max_bytes: int
) -> np.ndarray:
    """Add split points within chunks larger than ``max_bytes``, such as Chinese prose or minified code."""
    inner_splits = []
    for i in np.flatnonzero(np.diff(splits) > max_bytes):
        text = data[splits[i] : splits[i + 1]].tobytes().decode()
        start = 0
        byte_offset = splits[i]
        # A UTF-8 character takes up to four bytes.
        while match := pattern.search(text, start + max_bytes // 4):
            start, byte_offset = match.end(), byte_offset + len(
                text[start : match.end()].encode()
            )
            inner_splits.append(byte_offset)
    return np.union1d(splits, inner_splits) if inner_splits else splits


def _no_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Leave texts unsplit, as a fallback for tokenizers with no known safe boundaries."""
    return offsets


def _boundaries_after_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offset of each space or line feed that follows a non-whitespace character."""
    splits = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev_bytes = (
        data[splits - 3].astype(np.int32) << 16
        | data[splits - 2].astype(np.int32) << 8
        | data[splits - 1]
    )
    follows_whitespace = np.zeros(len(splits), bool)
    for size in (1, 2, 3):
        codes = [
            int.from_bytes(character)
            for character in _UNICODE_WHITESPACE
            if len(character) == size
        ]
        follows_whitespace |= np.isin(prev_bytes & (256**size - 1), codes)
    return splits[~follows_whitespace]


def _boundaries_between_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offset of each single space between visible ASCII characters of the same text."""
    is_visible = (data > 0x20) & (data < 0x7F)
    splits = np.flatnonzero(is_visible[:-2] & (data[1:-1] == 0x20) & is_visible[2:]) + 1
    return splits[~np.isin(splits + 1, offsets)]


def _load_tokenizer(content: bytes) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    # Splitting is safe for the byte-level regex: it never merges a word with trailing whitespace or a
    # letter with a following non-letter, and it has no lookbehind.
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_byte_level = config.items() >= {
        ("type", "ByteLevel"),
        ("use_regex", True),
        ("add_prefix_space", False),
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_whitespace = any(
        tok.lstrip or tok.rstrip or any(map(str.isspace, tok.content))
        for tok in added_tokens
    )
    if not is_byte_level or tokenizer.normalizer or spans_whitespace:
        return _Encoder(get_token_counts, _no_boundaries)
    spans_boundary = any(
        tok.single_word or _INNER_BOUNDARY_PATTERN.search(tok.content)
        for tok in added_tokens
    )
    return _Encoder(
        get_token_counts,
        _boundaries_after_words,
        inner_boundary=None if spans_boundary else _INNER_BOUNDARY_PATTERN,
    )


def _load_sentencepiece(content: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, model.encode(texts, num_threads=1)))

    # SentencePiece encodes a space as U+2581. Splitting is safe if no piece has a space after a word.
    spans_boundary = any(
        "▁" in piece.lstrip("▁") for piece in model.id_to_piece(list(range(len(model))))
    )
    adds_space = "".join(model.encode("a", out_type=str)).startswith("▁")
    return _Encoder(
        get_token_counts,
        (
            _boundaries_between_words
            if adds_space and not spans_boundary
            else _no_boundaries
        ),
        adds_space,
    )


_LOADERS = {".json": _load_tokenizer, ".model": _load_sentencepiece}
