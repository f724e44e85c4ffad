"""Tests for image decoding and featurization queries against a reference decoder and convolution."""

import hashlib

import numpy as np
import pytest

from lensgraft.queries import features
from tests.support import plain, png_files
from tests.support.compare import assert_columns, assert_same_rows

# The networks compute in single precision.
TOLERANCE = 1e-6


def weighted_sum(vector):
    return float(vector @ np.arange(1, len(vector) + 1))


def test_featurize_images(spark, tables):
    expected = (
        (row["image_id"], row["class_name"], *entry)
        for row, pixels in tables.sound_images
        for entry in enumerate(
            plain.features(pixels, tables.networks["ridgenet"]).tolist()
        )
    )
    result = features.featurize_images(spark, tables.folder)
    assert_columns(
        result, "image_id bigint, class_name string, feature int, value double"
    )
    assert_same_rows(result, expected, TOLERANCE)


def test_featurize_images_raises_for_unknown_network(spark, sample):
    with pytest.raises(LookupError, match="nonet"):
        features.featurize_images(spark, sample.folder, "nonet")


def test_featurize_pooled(spark, tables):
    expected = []
    for path, pixels in tables.pictures.items():
        brightness = plain.resize(pixels, 8, "nearest", "RGB").mean(axis=0)
        blocks = [
            brightness[y : y + 2, x : x + 2]
            for y in range(0, 8, 2)
            for x in range(0, 8, 2)
        ]
        for name, regions in (("row_means", brightness), ("block_means", blocks)):
            expected += [
                (path, name, index, float(region.mean()))
                for index, region in enumerate(regions)
            ]

    result = features.featurize_pooled(spark, tables.folder)
    assert_columns(result, "path string, featurizer string, feature int, value double")
    assert_same_rows(result, expected)


def test_build_feature_table(spark, tables):
    expected = (
        (
            path,
            network,
            plain.class_of(path),
            len(vector),
            vector.sum(),
            vector.max(),
            weighted_sum(vector),
        )
        for network in tables.networks
        for path, vector in tables.features(network).items()
    )
    result = features.build_feature_table(spark, tables.folder)
    assert_columns(
        result,
        """path string, network string, class_name string, n_features int, feature_sum double, feature_max double,
        weighted_sum double""",
    )
    assert_same_rows(result, expected, TOLERANCE)


def test_refresh_feature_table_matches_full_recompute(spark, tables):
    base_rows = [
        {**row, "changed_at": row["modified_at"], "upload_id": None}
        for row in tables.rows("image_files")
    ]
    versions = base_rows + sorted(
        tables.rows("image_uploads"), key=lambda row: row["upload_id"]
    )
    latest_by_path = {
        row["path"]: row for row in sorted(versions, key=lambda row: row["changed_at"])
    }
    expected = []
    for path, row in latest_by_path.items():
        pixels = png_files.decode(row["content"])
        if plain.is_class_file(path) and not row.get("deleted") and pixels is not None:
            vector = plain.features(pixels, tables.networks["edgenet"])
            expected.append(
                (path, row["upload_id"], vector.sum(), weighted_sum(vector))
            )

    result = features.refresh_feature_table(spark, tables.folder)
    assert_columns(
        result, "path string, upload_id bigint, feature_sum double, weighted_sum double"
    )
    assert_same_rows(result, expected, TOLERANCE)
