"""Document-level statistics for separating prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coterie.llm.documents import ASCII_WHITESPACE
from coterie.llm.words import TokenizedTexts, utf8_bytes

# ASCII character classes to compute ratios for. All remaining ASCII characters are control characters.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "blank": ASCII_WHITESPACE,
    "pause": ".,;:'\"-()",
    "shout": "!?",
    "symbol": "#$%&*+=@^_`~",
    "markup": "|<>[]{}/\\",
}
_CHAR_CLASS_NAMES = [*_CHAR_CLASSES, "control", "non_ascii"]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES.values()) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        + (byte >= 0x80)
        for byte in range(256)
    ]
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return named columns with one finite value per non-null text. Ratios with a zero denominator are 0."""
    return _char_class_ratios(texts) | _word_statistics(texts) | _line_statistics(texts)


def _mean_per_text(
    values: np.ndarray, text_idx: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.bincount(text_idx, values, len(counts)) / np.maximum(counts, 1)


def _repetition_ratios(
    codes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of each text's ``codes`` that are duplicates, overall and of the most frequent code."""
    num_codes = codes.max(initial=0) + np.int64(1)
    keys, counts = np.unique(text_idx * num_codes + codes, return_counts=True)
    totals = np.bincount(text_idx, minlength=num_texts)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, keys // num_codes, counts - 1)
    return _mean_per_text(
        counts - 1, keys // num_codes, totals
    ), max_repeats / np.maximum(totals, 1)


def _char_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    counts = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return {
        f"{name}_share": counts[:, _BYTE_TO_CHAR_CLASS == i].sum(1) / sizes
        for i, name in enumerate(_CHAR_CLASS_NAMES)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    text_idx = words.text
    counts = words.counts
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy().astype(np.float64)[codes]
    mean_length = _mean_per_text(lengths, text_idx, counts)
    bigram_starts = words.windows(2)
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        codes, text_idx, len(texts)
    )
    bigrams = codes[bigram_starts] * len(encoded.dictionary) + codes[bigram_starts + 1]
    repeated_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        bigrams, text_idx[bigram_starts], len(texts)
    )
    return {
        "words": counts,
        "mean_word_length": mean_length,
        "word_length_variance": _mean_per_text(lengths**2, text_idx, counts)
        - mean_length**2,
        "short_word_share": _mean_per_text(lengths <= 3, text_idx, counts),
        "long_word_share": _mean_per_text(lengths >= 16, text_idx, counts),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_bigram_share": repeated_bigram_ratio,
        "top_bigram_share": top_bigram_ratio,
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    text_idx = pc.list_parent_indices(line_lists).to_numpy()
    sizes = pc.binary_length(lines).to_numpy()
    lines = lines.filter(sizes > 0)
    text_idx = text_idx[sizes > 0]
    sizes = sizes[sizes > 0]
    counts = np.bincount(text_idx, minlength=len(texts))
    has_terminal_punct = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list('.!?"'), lines.type)
    )
    return {
        "lines": counts,
        "mean_line_bytes": _mean_per_text(sizes, text_idx, counts),
        "short_line_share": _mean_per_text(sizes < 30, text_idx, counts),
        "closed_line_share": _mean_per_text(
            has_terminal_punct.to_numpy(zero_copy_only=False), text_idx, counts
        ),
        "repeated_line_share": _repetition_ratios(
            lines.dictionary_encode().indices.to_numpy(), text_idx, len(texts)
        )[0],
    }
