"""Executor-side NumPy helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(words: np.ndarray) -> np.ndarray:
    """Apply one round of bijective hash mixing to 64-bit words."""
    mixed = words.view(np.uint64) + _GOLDEN_RATIO_64
    mixed *= _GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    return mixed


def hash_bucket(values: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit values uniformly to bucket ids in ``[0, n_buckets)``."""
    return (mix64(mix64(values)) >> 1).view(np.int64) % n_buckets


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def expand_runs(values: np.ndarray, starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Repeat each run's value for all its rows."""
    return np.repeat(values, np.diff(starts, append=n_rows))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return indices that stably sort the rows of a non-negative int64 matrix, using radix sort on 16-bit digits."""
    digits = np.ascontiguousarray(keys[:, ::-1], "<i8").view("<u2").T
    varying_digits = [
        digit
        for digit in map(np.ascontiguousarray, digits)
        if (digit != digit[:1]).any()
    ]
    return np.lexsort(varying_digits) if varying_digits else np.arange(len(keys))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(filled.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``n_bytes`` of ``column``, plus at most one large value."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // n_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
