"""Split texts into runs of consecutive byte windows that share a minimizer (Roberts et al., 2004).

A window's minimizer is its n-gram with the lowest hash, taking the leftmost on ties. It depends only on the
window's bytes, so identical windows have the same minimizer regardless of position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinimizerRuns(NamedTuple):
    """Parallel arrays with one entry per run: text index, start offset, window count and minimizer hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    minimizer: np.ndarray


def doubling_steps(length: int, target_length: int) -> Iterator[int]:
    """Yield the increments that grow ``length`` to ``target_length``, at most doubling it each time."""
    while length < target_length:
        yield (step := min(length, target_length - length))
        length += step


def window_stops(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the exclusive upper bound on full-window start positions for each text delimited by ``offsets``."""
    return np.maximum(offsets[1:] - window_size + 1, offsets[:-1])


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, ngram_size: int, window_size: int
) -> MinimizerRuns:
    """Group the windows of each text in ``data`` into runs that share the same minimizer occurrence."""
    hashes = _mix_hashes(data.astype(np.uint64))
    for step in doubling_steps(1, ngram_size):
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
    window_min = hashes & _HIGH_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(1, window_size - ngram_size + 1):
        window_min = np.minimum(window_min[:-step], window_min[step:])
    stops = window_stops(offsets, window_size)
    bounds = np.unique(
        np.concatenate(
            [np.flatnonzero(window_min[1:] != window_min[:-1]) + 1, offsets, stops]
        )
    )
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    is_full_window = bounds[:-1] < stops[text_idx]
    run_starts = bounds[:-1][is_full_window]
    text_idx = text_idx[is_full_window]
    minimizer = hashes[window_min[run_starts] & ~_HIGH_32_BITS_MASK].view(np.int64)
    start = run_starts - offsets[text_idx]
    length = np.diff(bounds)[is_full_window]
    return MinimizerRuns(
        text_idx, start.astype(np.int32), length.astype(np.int32), minimizer
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _ODD_MULTIPLIER
    product ^= product >> np.uint64(29)
    return product
