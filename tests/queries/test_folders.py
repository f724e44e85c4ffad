"""Tests for jobs that read from disk: mixed-format photos, standalone classifiers and log files."""

import csv
import hashlib
import io
import re
import shutil

import pyarrow.parquet as pq
import pytest
from lensgraft.plans.adoption import AdoptionOutputs, import_classifiers
from lensgraft.sources.model_store import load_model
from lensgraft.sources.networks import NetworkTable
from lensgraft.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.corpora import write_corpus


def contents_by_path(tables, table_name):
    return {
        row["path"]: row["content"]
        for row in tables.rows(table_name)
        if row["content"] is not None
    }


def detect_format(content):
    trailers = {"jpeg": b"\xff\xd9", "png": b"IEND\xaeB`\x82"}
    return next(
        (name for name, trailer in trailers.items() if content.endswith(trailer)),
        "undecodable",
    )


@pytest.fixture(scope="module")
def photos(sample):
    return {
        path: content
        for path, content in contents_by_path(sample, "photo_files").items()
        if plain.is_class_file(path)
    }


@pytest.fixture(scope="module")
def root(sample, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("photos"), contents_by_path(sample, "photo_files")
    )


def read_classifier_weights(model_name, files):
    """Read a standalone classifier's Parquet files into a dict in the ``saved_models`` row format."""
    parts = (
        content
        for path, content in files.items()
        if path.startswith(f"{model_name}/data/part-")
    )
    rows = [
        row
        for content in parts
        for row in pq.read_table(io.BytesIO(content)).to_pylist()
    ]
    model = {"family": model_name.split("_")[1], "coefficients": None, "nodes": None}
    if model["family"] == "LogisticRegression":
        (row,) = rows
        (intercept,) = row["interceptVector"]["values"]
        return model | {
            "coefficients": row["coefficientMatrix"]["values"],
            "intercept": intercept,
        }
    if model["family"] == "LinearSVC":
        return model | {
            "coefficients": rows[0]["coefficients"]["values"],
            "intercept": rows[0]["intercept"],
        }

    def parse_node(tree_id, data):
        split = (
            data["split"]["featureIndex"],
            *data["split"]["leftCategoriesOrThreshold"],
        )
        children = (data["leftChild"], data["rightChild"])
        values = (
            tree_id,
            data["id"],
            *(split if children[0] >= 0 else (None, None)),
            *children,
        )
        field_names = (
            "tree",
            "node",
            "feature",
            "threshold",
            "left_child",
            "right_child",
            "count0",
            "count1",
        )
        return dict(zip(field_names, (*values, *data["impurityStats"])))

    return model | {
        "nodes": [
            parse_node(row.get("treeID", 0), row.get("nodeData", row)) for row in rows
        ]
    }


def test_import_saves_valid_classifiers_and_reports_invalid_ones(
    spark, sample, root, tmp_path
):
    files = {
        path: content
        for path, content in contents_by_path(sample, "classifier_files").items()
        if "net_LinearSVC" in path
    }
    files |= {"edgenet_DecisionTree/metadata/part-00000": b"{}", "misc/notes": b""}
    networks = NetworkTable(
        read_table(spark, sample.folder, "networks").filter("network != 'grainnet'")
    )
    outputs = AdoptionOutputs.under(str(tmp_path / "out"))
    import_classifiers(
        spark, write_corpus(tmp_path / "bare", files), networks, root, outputs
    )

    reasons = {
        "edgenet_DecisionTree": "incomplete",
        "grainnet_LinearSVC": "unknown network",
        "misc": "unknown family",
    }
    assert_same_rows(spark.read.parquet(outputs.unusable), reasons.items())
    assert (
        load_model(spark, f"{outputs.models}/edgenet_LinearSVC").featurizer
        == networks["edgenet"]
    )
    assert all(
        (tmp_path / "bare" / path).read_bytes() == content
        for path, content in files.items()
    )
