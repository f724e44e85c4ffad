"""Tests that incremental jobs resume from stored state and skip completed work."""

import itertools
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, size

from lensgraft.operators.featurize import POOLINGS
from lensgraft.plans import features
from lensgraft.sources.model_store import read_saved_models
from lensgraft.sources.tables import read_table
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def model(spark, sample):
    tables = (
        read_table(spark, sample.folder, name) for name in ("saved_models", "networks")
    )
    return read_saved_models(*tables, ["edgenet_DecisionTree"])[0]


def test_refresh_featurizes_only_changed_images(spark, awkward, tmp_path):
    files_df, uploads_df = (
        read_table(spark, awkward.folder, name)
        for name in ("image_files", "image_uploads")
    )
    table = features.open_live_feature_table(spark, str(tmp_path))
    # The featurizers have different output dimensions, so vector length identifies the step that wrote each row.
    features.initialize_live_features(table, files_df, POOLINGS["row_means"])
    features.refresh_live_features(table, uploads_df, POOLINGS["block_means"])
    features.refresh_live_features(table, uploads_df, POOLINGS["row_means"])

    vector_sizes_df = (
        table.read().select(col("upload_id").isNull(), size("features")).distinct()
    )
    assert_same_rows(vector_sizes_df, [(True, 8), (False, 16)])
    changes_df = spark.read.parquet(str(tmp_path / "generation-1" / "changes"))
    assert sorted(row.upload_id for row in changes_df.collect()) == [
        1,
        3,
        4,
        5,
        7,
        8,
        11,
        2**63 - 1,
    ]
