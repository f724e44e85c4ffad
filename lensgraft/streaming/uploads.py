"""Streaming jobs over the change feed of added, replaced and removed files.

An upload may be redelivered arbitrarily late. Jobs that deduplicate uploads therefore keep every ``upload_id`` in
the state store, which :func:`lensgraft.session.build_session` configures to be disk-backed. If the feed guarantees
a maximum lateness, pass it as ``horizon`` to set a watermark on ``received_at``: state older than the watermark is
then evicted, and rows that arrive behind it are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from lensgraft.functions.numeric import utc_day
from lensgraft.operators.changes import uploads_as_changes
from lensgraft.operators.manifest import label_by_name
from lensgraft.operators.models import Model
from lensgraft.sources import storage
from lensgraft.sources.keyed_table import KeyedTable
from lensgraft.streaming import feeds

_COUNTS_SCHEMA = "change_day date, class_name string, n_stored bigint, n_removed bigint, stored_bytes bigint, batch_id bigint"
_SCORED_SCHEMA = (
    "upload_id bigint, path string, label string, probability1 double, prediction double, predicted_class string,"
    " decoded boolean"
)


def score_uploads(
    uploads: DataFrame,
    model: Model,
    path: str,
    checkpoint: str,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Classify incoming images and append each upload's prediction to ``path`` exactly once.

    Uploads that fail to decode go to the ``decoded=false`` partition in the same commit. Duplicates across Arrow
    batches are dropped after scoring, so that predictions are shuffled instead of image bytes.
    """
    labelled_df = label_by_name(uploads.filter(~col("deleted")))
    images_df = labelled_df.select(
        "upload_id", "received_at", "path", col("class_name").alias("label"), "content"
    )
    scored_df = _deduplicate_with_watermark(
        model.predict(_deduplicate_within_batches(images_df), keep_invalid=True),
        horizon,
    )
    writer = scored_df.withColumn("decoded", col("prediction").isNotNull()).writeStream
    return feeds.start(
        writer.format("parquet").partitionBy("decoded").option("path", path),
        checkpoint,
        every,
    )


def read_scored_uploads(
    spark: SparkSession, path: str, decoded: bool = True
) -> DataFrame:
    """Read the predictions committed by :func:`score_uploads`, or the undecodable uploads if ``decoded`` is false."""
    return (
        storage.read_parquet(spark, path, _SCORED_SCHEMA)
        .filter(col("decoded") == decoded)
        .drop("decoded")
    )


def upsert_corpus(
    uploads: DataFrame, corpus: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch's upserts and deletes into the corpus. Rows are versioned, so no state is needed."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        corpus.merge(batch_df)

    return feeds.start(
        uploads_as_changes(uploads).writeStream.foreachBatch(merge_batch),
        checkpoint,
        every,
    )


def class_counts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of files stored, files removed and bytes stored per class and UTC day."""
    return KeyedTable(
        spark, path, _COUNTS_SCHEMA, ["change_day", "class_name"], ["batch_id"]
    )


def count_class_changes(
    uploads: DataFrame,
    counts: KeyedTable,
    checkpoint: str,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Incrementally update :func:`class_counts`. Late uploads are counted by event time (``changed_at``)."""
    changes_df = label_by_name(uploads).select(
        "upload_id",
        "received_at",
        "class_name",
        "deleted",
        utc_day(col("changed_at")).alias("change_day"),
        coalesce(octet_length("content"), lit(0)).alias("size_bytes"),
    )
    is_deleted = col("deleted")
    daily_counts_df = (
        _deduplicate_with_watermark(_deduplicate_within_batches(changes_df), horizon)
        .groupBy("change_day", "class_name")
        .agg(
            count_if(~is_deleted).alias("n_stored"),
            count_if(is_deleted).alias("n_removed"),
            F.sum(when(is_deleted, 0).otherwise(col("size_bytes"))).alias(
                "stored_bytes"
            ),
        )
    )
    return feeds.keep_current(daily_counts_df, counts, checkpoint, every)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate by ``upload_id`` within each Arrow batch, without a shuffle or any state.

    Streaming ``dropDuplicates`` has no map-side step, so a heavily duplicated upload would skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["upload_id"], return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)


def _deduplicate_with_watermark(df: DataFrame, horizon: str | None) -> DataFrame:
    if horizon is None:
        return df.dropDuplicates(["upload_id"]).drop("received_at")
    watermarked_df = df.withWatermark("received_at", horizon)
    return watermarked_df.dropDuplicates(["upload_id", "received_at"]).drop(
        "received_at"
    )
