"""Convert Arrow image batches to NumPy stacks, grouped by shape for vectorized processing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate number of pixel bytes a task processes at a time, regardless of batch size.
CHUNK_BYTES = 32 << 20

# ((height, width, channels), pixel bytes), or None for a missing image.
_ImageEntry = tuple[tuple[int, int, int], bytes] | None


class ImageChunk(NamedTuple):
    """Images from consecutive rows of a batch.

    Attributes:
        stacks: one ``uint8[n, height, width, channels]`` array per image shape, in grayscale or BGR(A).
        order: each row's index in the concatenated stacks, or null if the row has no image.
    """

    stacks: list[np.ndarray]
    order: pa.Array


def iter_image_chunks(
    images: pa.StructArray, working_bytes: int = 0
) -> Iterator[ImageChunk]:
    """Split a batch of (height, width, channels, data) structs into memory-bounded chunks.

    ``working_bytes`` is the memory the caller needs per image in addition to its pixel data.
    """
    entries, buffered_bytes = [], 0
    for entry in _unpack_images(images):
        entries.append(entry)
        if entry:
            buffered_bytes += len(entry[1]) + working_bytes
        if buffered_bytes >= CHUNK_BYTES:
            yield _stack_by_shape(entries)
            entries, buffered_bytes = [], 0
    if entries:
        yield _stack_by_shape(entries)


def _unpack_images(images: pa.StructArray) -> Iterator[_ImageEntry]:
    *dims, contents = images.flatten()
    shapes = zip(*(dim.fill_null(0).to_numpy().tolist() for dim in dims))
    for shape, data in zip(shapes, contents.to_numpy(zero_copy_only=False)):
        yield (shape, data) if data else None


def _stack_by_shape(entries: list[_ImageEntry]) -> ImageChunk:
    rows_by_shape = defaultdict(list)
    for row, entry in enumerate(entries):
        if entry:
            rows_by_shape[entry[0]].append(row)

    stacks = []
    order = np.full(len(entries), -1)
    offset = 0
    for shape, rows in rows_by_shape.items():
        data = b"".join([entries[row][1] for row in rows])
        stacks.append(np.frombuffer(data, np.uint8).reshape(-1, *shape))
        order[rows] = np.arange(offset, offset + len(rows))
        offset += len(rows)
    return ImageChunk(stacks, pa.array(order, mask=order < 0))
