"""Pack documents into fixed-length training sequences by concatenating and then splitting them.

The first pass tokenizes each partition, appends a separator id to every document, and records the document's offset
within the partition. Prefix sums over the partition totals convert these to offsets in a global token stream. The
second pass splits the stream into fixed windows. No text or tokens are shuffled, and only the last sequence can be
short.

A null or empty text yields only its separator, and a long one spans as many sequences as needed. Every row is a
separate document, even if it is a duplicate or has a null id. The stream preserves input order. Empty input returns no
rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from lensgraft.llm.arrays import (
    to_binary_array,
    concat_ranges,
    split_batches,
    utf8_bytes,
)
from lensgraft.llm.documents import TEXT_BYTES_PER_TASK
from lensgraft.llm.staging import materialize_table
from lensgraft.llm.tokens import Encoder
from lensgraft.operators.sizing import spread
from lensgraft.session import share

SEQUENCE_LENGTH = 4096

_BATCH_BYTES = 4 << 20
_SEGMENT_SCHEMA = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def split_into_segments(
    docs: DataFrame,
    tokenizer: str,
    separator_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents at sequence boundaries, one row per segment. ``tokenizer`` is the content of a tokenizer file.

    Each row has the document id, the segment's ``start`` in the document, its ``length``, the document's total
    ``doc_tokens``, the ``sequence_id``, the ``offset`` in that sequence, and the token ``ids`` as little-endian uint32.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = docs.select(col(id_col).cast("long"), text_col).toDF("id", "text")
    # Materialize so that a retried second-pass task reads the same offsets that the prefix sums were computed from.
    encoded = materialize_table(
        _tokenize(spread(texts, TEXT_BYTES_PER_TASK), tokenizer, separator_id),
        compression="zstd",
    )

    # One row per partition.
    totals = encoded.groupBy("part").agg(F.max("end_in_part").alias("n_tokens"))
    preceding_partitions = (
        Window.partitionBy(lit(0))
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "part",
        coalesce(F.sum("n_tokens").over(preceding_partitions), lit(0)).alias(
            "part_offset"
        ),
    )
    with_offsets = encoded.join(broadcast(offsets), "part").selectExpr(
        "id", "ids", "part_offset + end_in_part as end"
    )

    def split_documents(batches):
        for batch in batches:
            data, byte_offsets = utf8_bytes(batch["ids"])
            doc_lengths = np.diff(byte_offsets) // 4
            doc_ends = batch["end"].to_numpy()
            doc_starts = doc_ends - doc_lengths
            n_segments = (
                (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
            )
            rows = np.repeat(np.arange(len(batch)), n_segments)
            sequence_ids = concat_ranges(doc_starts // sequence_length, n_segments)
            global_starts = np.maximum(doc_starts[rows], sequence_ids * sequence_length)
            starts_in_doc = global_starts - doc_starts[rows]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "start": starts_in_doc,
                    "length": np.minimum(
                        doc_ends[rows], (sequence_ids + 1) * sequence_length
                    )
                    - global_starts,
                    "doc_tokens": doc_lengths[rows],
                    "sequence_id": sequence_ids,
                    "offset": global_starts % sequence_length,
                    "ids": to_binary_array(
                        data,
                        np.append(
                            byte_offsets[rows] + 4 * starts_in_doc, byte_offsets[-1]
                        ),
                    ),
                }
            )

    return with_offsets.mapInArrow(split_documents, _SEGMENT_SCHEMA).withColumnRenamed(
        "id", id_col
    )


def assemble_sequences(
    segments: DataFrame,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, segment ``boundaries`` and token ``ids``.

    The ids are padded to ``sequence_length`` unless the token count is a power of two.
    """
    segment = struct("offset", id_col, "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    ids = aggregate(col("pieces")["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _tokenize(texts: DataFrame, tokenizer: str, separator_id: int) -> DataFrame:
    encoder = share(texts.sparkSession, Encoder(tokenizer))

    def encode(batches):
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], separator_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "part": np.full(len(batch), partition_id),
                    "end_in_part": batch_offset + offsets[1:],
                    "ids": to_binary_array(ids.astype("<u4", copy=False), offsets),
                }
            )
            batch_offset += len(ids)

    return texts.mapInArrow(encode, "id long, part long, end_in_part long, ids binary")
