"""Jobs that persist feature vectors so that searches and scoring runs do not need to read images."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lensgraft.operators.changes import VERSION, files_as_changes, uploads_as_changes
from lensgraft.operators.featurize import (
    Featurizer,
    featurize_images,
    featurize_with_each,
)
from lensgraft.operators.manifest import label_by_name
from lensgraft.session import union_sequentially
from lensgraft.sources import storage
from lensgraft.sources.keyed_table import KeyedTable

_TABLE_SCHEMA = "path string, network string, class_name string, features array<float>"
_LIVE_SCHEMA = "path string, class_name string, changed_at timestamp, upload_id bigint, deleted boolean, features array<float>"


def build_feature_table(
    files: DataFrame, batches: Iterable[Sequence[Featurizer]], path: str
) -> DataFrame:
    """Write one vector per image and featurizer, partitioned by ``network``, and return the stored table.

    Each batch of featurizers takes one pass over the images.
    """
    columns = ("path", "network", "class_name", col("features").cast("array<float>"))
    vectors = union_sequentially(
        featurize_with_each(label_by_name(files), batch).select(*columns)
        for batch in batches
    )
    if vectors is None:
        raise ValueError("A feature table needs at least one featurizer")
    return storage.overwrite_table(vectors, path, "network")


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`build_feature_table`. Filtering on ``network`` prunes non-matching files."""
    return storage.read_parquet(spark, path, _TABLE_SCHEMA)


def open_live_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open one featurizer's vector table, keyed by path. Each row records the version of its source file."""
    return KeyedTable(spark, path, _LIVE_SCHEMA, ["path"], VERSION)


def initialize_live_features(
    table: KeyedTable, files: DataFrame, featurizer: Featurizer
) -> None:
    """Overwrite the table with the features of a full corpus."""
    table.replace(_featurize_changes(files_as_changes(files), featurizer))


def refresh_live_features(
    table: KeyedTable, uploads: DataFrame, featurizer: Featurizer
) -> None:
    """Upsert uploads, featurizing only the latest one per path and only if it is newer than the stored version."""
    table.merge(
        _featurize_changes(table.effective(uploads_as_changes(uploads)), featurizer)
    )


def _featurize_changes(changes: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Featurize changes. Undecodable images become tombstones so that an older version is not used instead."""
    vectors = featurize_images(changes, featurizer, keep_invalid=True)
    features = col("features")
    return vectors.withColumns(
        {"deleted": features.isNull(), "features": features.cast("array<float>")}
    )
