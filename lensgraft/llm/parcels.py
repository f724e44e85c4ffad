"""Shuffle billions of small integer records without the overhead of one Spark row per record.

Each task holds its records as an int64 matrix. Records with the same bucket id (the ``address`` column) are packed into
one row, whose payload stores only the bytes that vary across the input records. Spark groups the packed rows by bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lensgraft.llm.arrays import (
    to_binary_array,
    radix_argsort,
    find_run_starts,
    utf8_bytes,
)

SCHEMA = "address long, n_records long, template binary, varying binary, payload binary"

# Target number of records per bucket. This bounds the memory of the receiving task and keeps its arrays small enough
# to be reused between buckets.
RECORDS_PER_ADDRESS = 1 << 17


def get_bucket_count(n_records: float) -> int:
    """Return the number of buckets needed for ``n_records`` records."""
    return max(1, math.ceil(n_records / RECORDS_PER_ADDRESS))


def pack(records: np.ndarray, bucket_ids: np.ndarray | int) -> pa.Table:
    """Pack records into one row per bucket, preserving their order within it. Bucket ids must be non-negative."""
    records = np.ascontiguousarray(records, np.int64)
    bucket_ids = np.broadcast_to(np.asarray(bucket_ids, np.int64), len(records))
    order = radix_argsort(bucket_ids[:, None])
    starts = find_run_starts(bucket_ids[order])
    bounds = np.append(starts, len(records))

    varying_bits = np.array(
        [np.bitwise_or.reduce(field ^ field[:1]) for field in records.T]
    )
    byte_mask = varying_bits.view(np.uint8) != 0
    payload = records.take(order, axis=0).view(np.uint8).compress(byte_mask, axis=1)
    return pa.table(
        {
            "address": bucket_ids[order[starts]],
            "n_records": np.diff(bounds),
            "template": pa.repeat(records[:1].tobytes(), len(starts)),
            "varying": pa.repeat(byte_mask.tobytes(), len(starts)),
            "payload": to_binary_array(payload.ravel(), bounds * payload.shape[1]),
        }
    )


def unpack(packed: pa.Table) -> np.ndarray:
    """Decode one or more packed rows into a matrix of records."""
    chunks = []
    for byte_mask in pc.unique(packed["varying"]):
        group = packed.filter(pc.equal(packed["varying"], byte_mask))
        templates, payload = (
            utf8_bytes(group[name].combine_chunks())[0]
            for name in ("template", "payload")
        )
        records = np.repeat(
            templates.reshape(len(group), -1), group["n_records"].to_numpy(), axis=0
        )
        records[:, np.frombuffer(byte_mask.as_py(), bool)] = payload.reshape(
            len(records), -1
        )
        chunks.append(records.view(np.int64))
    return np.concatenate(chunks)


def shuffle_and_apply(
    packed: DataFrame, func: Callable[[int, np.ndarray], pa.Table], schema: str = SCHEMA
) -> DataFrame:
    """Call ``func`` with each bucket id and all its records, in arbitrary order. Output defaults to packed rows."""

    def unpack_and_apply(key, table):
        return func(key[0].as_py(), unpack(table))

    return packed.groupBy("address").applyInArrow(unpack_and_apply, schema)
