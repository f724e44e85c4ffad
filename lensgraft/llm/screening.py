"""Prefilter that shrinks the suffix array input by skipping unique text and deduplicating identical segments.

A window's *anchor* is its fixed-length substring with the smallest hash (a minimizer; Roberts et al., 2004), so equal
windows have equal anchors. Consecutive windows that share an anchor form a *segment*. Identical segments are
deduplicated, keeping the first occurrence. If only one segment remains for an anchor, none of its windows has an
earlier occurrence. All other remaining segments are *candidates* (``_OPEN``), which need the suffix array to determine
which of their windows are duplicates. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lensgraft.llm import parcels
from lensgraft.llm.arrays import (
    hash_bucket,
    expand_runs,
    find_run_starts,
    mix64,
    utf8_bytes,
)
from lensgraft.llm.documents import Documents
from lensgraft.llm.windows import (
    hash_windows,
    extend_window_hashes,
    merge_spans,
    sliding_minimum,
)

# Text is hashed in chunks that fit in the CPU cache. Positions within a chunk are packed into the hashes' low bits.
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_BITS = 20
MAX_WINDOW_BYTES = (1 << _POSITION_BITS) - _WINDOWS_PER_CHUNK

_ANCHOR, _PRINT, _ID, _START, _COUNT, _STATE = range(6)
_UNSETTLED, _OPEN, _COPY = range(3)


def prefilter_windows(documents: Documents, window_bytes: int) -> DataFrame:
    """Return spans (``id``, ``start``, ``count``) of windows that are known duplicates (``is_copy``) or candidates."""
    anchor_bytes = 1 << (max(2 * window_bytes // 3, 1).bit_length() - 1)
    n_addresses = parcels.get_bucket_count(
        2 * documents.n_bytes / (window_bytes - anchor_bytes + 2)
    )
    batch_size = parcels.RECORDS_PER_ADDRESS

    def emit_segments(batches):
        chunks = (
            segments
            for batch in batches
            for segments in _iter_anchor_segments(batch, window_bytes, anchor_bytes)
        )
        for segments in _rebatch_records(chunks, batch_size):
            yield from _partition_by_anchor(segments, n_addresses).to_batches()

    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    by_anchor_df = documents.texts.sortWithinPartitions("id").mapInArrow(
        emit_segments, parcels.SCHEMA
    )
    by_document_df = parcels.shuffle_and_apply(
        by_anchor_df, partial(_resolve_segments, n_addresses=n_addresses)
    )
    return parcels.shuffle_and_apply(
        by_document_df,
        _to_span_table,
        "id long, start long, count long, is_copy boolean",
    )


def _iter_anchor_segments(
    batch: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    data, offsets = utf8_bytes(batch["text"])
    ids = batch["id"].to_numpy()
    # Split segments at the start of each document and at the first window that extends past its end.
    boundaries = np.sort(np.concatenate([offsets, offsets - window_bytes + 1]))
    for chunk_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_CHUNK):
        hashes = hash_windows(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_bytes - 1],
            anchor_bytes,
        )
        packed_hashes = hashes << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchors = sliding_minimum(packed_hashes, window_bytes - anchor_bytes + 1)

        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        doc_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        fields = [
            mix64(anchors[starts] >> _POSITION_BITS).view(np.int64),
            np.add.reduceat(
                mix64(extend_window_hashes(hashes, anchor_bytes, window_bytes)), starts
            ).view(np.int64),
            ids[doc_indices],
            chunk_start + starts - offsets[doc_indices],
            np.diff(starts, append=len(anchors)),
            np.full(len(starts), _UNSETTLED),
        ]
        yield np.column_stack(fields)[
            chunk_start + starts + window_bytes <= offsets[doc_indices + 1]
        ]


def _rebatch_records(
    chunks: Iterator[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= batch_size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark all but the first occurrence of each segment as ``_COPY``, in place.

    Return the row indices of the distinct segments whose anchor occurs more than once, and the offset at which each
    anchor's group starts within those indices.
    """
    anchor_order = np.argsort(segments[:, _ANCHOR])
    same_as_next = np.diff(segments[anchor_order, _ANCHOR]) == 0
    is_duplicate = np.zeros(len(segments), bool)
    is_duplicate[anchor_order[:-1][same_as_next]] = is_duplicate[
        anchor_order[1:][same_as_next]
    ] = True

    indices = np.flatnonzero(is_duplicate)
    indices = indices[
        np.lexsort(
            [segments[indices, field] for field in (_START, _ID, _PRINT, _ANCHOR)]
        )
    ]
    distinct_indices = indices[
        find_run_starts(segments[indices, _ANCHOR], segments[indices, _PRINT])
    ]
    is_duplicate[distinct_indices] = False
    segments[is_duplicate, _STATE] = _COPY
    return distinct_indices, find_run_starts(segments[distinct_indices, _ANCHOR])


def _partition_by_anchor(segments: np.ndarray, n_addresses: int) -> pa.Table:
    """Deduplicate a batch, then partition unresolved segments by anchor and resolved spans by document.

    Two distinct segments are enough to make an anchor's segments candidates, so each batch sends at most two to the
    anchor's bucket. This limits skew from frequent anchors.
    """
    distinct_indices, group_starts = _deduplicate_segments(segments)
    rank_in_group = np.arange(len(distinct_indices)) - expand_runs(
        group_starts, group_starts, len(distinct_indices)
    )
    segments[distinct_indices[rank_in_group >= 2], _STATE] = _OPEN

    unresolved = segments[segments[:, _STATE] == _UNSETTLED]
    bucket_ids = hash_bucket(unresolved[:, _ANCHOR], n_addresses)
    # The low 32 bits of an anchor suffice within a bucket, since a hash collision only produces extra candidates.
    unresolved[:, _ANCHOR] &= 0xFFFFFFFF
    resolved = np.pad(_merge_resolved_spans(segments), [(0, 0), (_ID, 0)])
    return pa.concat_tables(
        [
            parcels.pack(unresolved, bucket_ids),
            parcels.pack(resolved, hash_bucket(resolved[:, _ID], n_addresses)),
        ]
    )


def _resolve_segments(_: int, records: np.ndarray, n_addresses: int) -> pa.Table:
    segments = records[records[:, _STATE] == _UNSETTLED]
    distinct_indices, group_starts = _deduplicate_segments(segments)
    group_sizes = expand_runs(
        np.diff(group_starts, append=len(distinct_indices)),
        group_starts,
        len(distinct_indices),
    )
    segments[distinct_indices[group_sizes > 1], _STATE] = _OPEN
    spans = np.concatenate(
        [_merge_resolved_spans(records), _merge_resolved_spans(segments)]
    )
    return parcels.pack(spans, hash_bucket(spans[:, 0], n_addresses))


def _merge_resolved_spans(records: np.ndarray) -> np.ndarray:
    """Merge the spans of resolved records by state. The last four fields must be (id, start, count, state)."""
    spans_by_state = {
        state: merge_spans(records[records[:, -1] == state, -4:-1])
        for state in (_OPEN, _COPY)
    }
    return np.concatenate(
        [
            np.column_stack([spans, np.full(len(spans), state)])
            for state, spans in spans_by_state.items()
        ]
    )


def _to_span_table(_: int, records: np.ndarray) -> pa.Table:
    ids, starts, counts, states = _merge_resolved_spans(records).T
    return pa.table(
        {"id": ids, "start": starts, "count": counts, "is_copy": states == _COPY}
    )
