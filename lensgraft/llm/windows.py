"""Sliding windows: the fixed-length byte substrings of a text, each identified by its start offset."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from lensgraft.llm.arrays import mix64, sliding_uint64


def hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every window."""
    width = min(length, 8)
    words = sliding_uint64(data)[: max(len(data) - width + 1, 0)] << (64 - 8 * width)
    return extend_window_hashes(mix64(mix64(words)), width, length)


def extend_window_hashes(hashes: np.ndarray, width: int, length: int) -> np.ndarray:
    """Combine hashes of ``width``-byte windows into hashes of ``length``-byte windows."""
    return _widen_windows(
        hashes, width, length, lambda left, right: mix64(left) + right
    )


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each window of ``length`` consecutive values."""
    return _widen_windows(values, 1, length, np.minimum)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge contiguous spans (id, start, count) that share an id. The input spans must be disjoint."""
    ids, starts, counts = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    is_run_start = np.ones(len(spans), bool)
    is_run_start[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + counts[:-1])
    run_offsets = np.flatnonzero(is_run_start)
    return np.column_stack(
        [ids[run_offsets], starts[run_offsets], np.add.reduceat(counts, run_offsets)]
    )


def _widen_windows(
    values: np.ndarray,
    width: int,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Double the window width until it reaches ``length``. The two windows combined in the last step may overlap."""
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
