"""Executor-side helpers for processing batches of text as flat arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Keep slices small: intermediate arrays take tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20

# Fixed per-text overhead, so that slices of very short texts are also bounded.
_TEXT_OVERHEAD_BYTES = 64


def iter_byte_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``target_bytes``. Only a slice's last text may overrun the target."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _TEXT_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def map_slices(
    func: Callable[[pa.Array], object], texts: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to each slice of ``texts``, returning one ``result_type`` value per text."""
    results = [
        pa.array(func(texts[batch]), result_type) for batch in iter_byte_slices(texts)
    ]
    return pa.chunked_array(results, result_type).combine_chunks()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    sizes = pc.binary_length(texts).to_numpy()
    data = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    return np.frombuffer(data, np.uint8), np.concatenate(
        [[0], np.cumsum(sizes, dtype=np.int64)]
    )


def xxh64(texts: pa.Array, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all integers in the ranges ``[start, start + count)``, along with the range index of each."""
    range_indices = np.repeat(np.arange(len(starts)), counts)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
        range_indices,
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract the byte ranges ``[start, start + size)`` from ``data`` as a binary array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[i:j] for i, j in zip(starts.tolist(), (starts + sizes).tolist())],
        pa.binary(),
    )


class TokenizedTexts:
    """A batch of non-null texts split into words on ASCII whitespace.

    ``values`` holds all words in order, and ``text`` holds the index of each word's source text. Text
    ``i`` has ``counts[i]`` words, starting at index ``starts[i]``.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        text_ids = pc.list_parent_indices(word_lists).to_numpy()
        nonempty = pc.binary_length(words).to_numpy() > 0
        self.values, self.text = (
            (words, text_ids)
            if nonempty.all()
            else (words.filter(nonempty), text_ids[nonempty])
        )
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.starts = np.cumsum(self.counts) - self.counts

    def windows(self, n: int) -> np.ndarray:
        """Return the start indices of the word n-grams that lie within a single text."""
        return np.flatnonzero(
            self.text[n - 1 :] == self.text[: max(len(self.text) - n + 1, 0)]
        )

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the word n-gram at each index. Only the indices from :meth:`windows` are valid."""
        encoded = self.values.dictionary_encode()
        word_hashes = xxh64(encoded.dictionary, seed=0)[encoded.indices.to_numpy()]
        hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
        for offset in range(n):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += word_hashes[offset : offset + len(hashes)]
        return hashes.view(np.int64)
