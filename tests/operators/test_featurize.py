"""Tests for featurizing images with user-supplied networks."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit, spark_partition_id

from lensgraft.functions.network_input import InputSpec
from lensgraft.operators import featurize, sizing
from lensgraft.operators.backbones import BACKBONES
from lensgraft.operators.featurize import (
    POOLINGS,
    Inference,
    Network,
    featurize_images,
    featurize_with_each,
)
from lensgraft.operators.images import decode_images
from lensgraft.sources.networks import read_backbones, read_networks
from lensgraft.sources.tables import read_table
from tests.support import plain
from tests.support.compare import get_physical_plan
from tests.support.corpora import create_image_files_df
from tests.support.onnx_files import block_means, channel_means_model
from tests.support.png_files import encode, random_pixels


@pytest.fixture(scope="module")
def networks(spark, sample):
    return read_networks(
        read_table(spark, sample.folder, "networks"), sorted(sample.networks)
    )


def test_features_match_for_gray_rgb_and_rgba_images(spark, networks):
    gray = random_pixels(11, 13, 1)
    rgb = gray.repeat(3, axis=2)
    variants = {
        "gray": gray,
        "colour": rgb,
        "alpha": np.dstack([rgb, random_pixels(11, 13, 1, seed=1)]),
    }
    files_df = create_image_files_df(
        spark, {name: encode(image) for name, image in variants.items()}
    )

    input_dfs = (files_df, decode_images(files_df))
    vectors = [
        row.features
        for df in input_dfs
        for row in featurize_images(df, networks[1]).collect()
    ]
    assert vectors == [vectors[0]] * 6 and any(vectors[0])


def test_all_networks_run_in_one_pass_without_shuffle(spark, awkward, networks):
    plan = get_physical_plan(
        featurize_with_each(read_table(spark, awkward.folder, "image_files"), networks)
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_large_model_is_distributed_once_as_spark_file(spark, networks, monkeypatch):
    files_df = create_image_files_df(spark, {"a": encode(random_pixels(9, 9, 3))})
    network = networks[0]
    expected = featurize_images(files_df, network).collect()

    monkeypatch.setattr(featurize, "MAX_INLINE_MODEL_BYTES", 0)
    assert network.model_file not in cloudpickle.dumps(network.for_tasks(spark))
    assert featurize_images(files_df, network).collect() == expected
    assert len(spark.sparkContext.listFiles) == 1


def test_backbone_preprocessing_supports_nchw_and_nhwc_layouts(spark, tmp_path):
    for index, (name, backbone) in enumerate(BACKBONES.items()):
        size = backbone.input.size
        layout = (
            ([1, size, size, 3], [1, 2])
            if index % 2
            else (["n", 3, size, size], [2, 3])
        )
        (tmp_path / f"{name}.onnx").write_bytes(channel_means_model(*layout))
    image = random_pixels(30, 20, 3) // np.array([1, 2, 8], np.uint8)
    files_df = create_image_files_df(
        spark, {"a": encode(image), "b": encode(image), "c": None}
    ).coalesce(1)

    rows = featurize_with_each(files_df, read_backbones(spark, str(tmp_path))).collect()
    assert [row.network for row in rows] == [
        "InceptionV3",
        "VGG16",
        "VGG19",
        "Xception",
        "ResNet50",
    ] * 2
    for row in rows:
        if row.network in ("InceptionV3", "Xception"):
            expected = (
                plain.resize(image, 299, "bilinear", "RGB").mean(axis=(1, 2)) / 127.5
                - 1
            )
        else:
            expected = plain.resize(image, 224, "bilinear", "BGR").mean(axis=(1, 2)) - [
                103.939,
                116.779,
                123.68,
            ]
        assert row.features == pytest.approx(expected, rel=1e-3, abs=1e-3)


def test_inference_reuses_session_and_batches_inputs(spark, networks, monkeypatch):
    calls = []

    class SpySession(onnxruntime.InferenceSession):
        def run(self, outputs, inputs):
            calls.append((self, len(inputs["input"])))
            return super().run(outputs, inputs)

    monkeypatch.setattr(onnxruntime, "InferenceSession", SpySession)
    monkeypatch.setattr(
        featurize.TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: 1)
    )
    infer = replace(networks[0], inference=Inference(batch_size=16)).for_tasks(spark)
    size = networks[0].input.size
    assert [
        len(infer(np.zeros((count, 3, size, size), np.uint8))) for count in (40, 3)
    ] == [40, 3]
    assert calls == [(calls[0][0], count) for count in (16, 16, 8, 3)]


def test_networks_with_same_input_spec_scale_each_image_once(spark):
    n_scaled = spark.sparkContext.accumulator(0)

    class CountingInputSpec(InputSpec):
        def scale_into(self, target, resized):
            n_scaled.add(len(resized))
            InputSpec.scale_into(self, target, resized)

    spec = CountingInputSpec(8, pixel_mean=(1.0, 2.0, 3.0), pixel_scale=0.5)
    featurizers = [
        Network(str(block), spec, block_means(8, block), Inference(batch_size=2))
        for block in (2, 4, 8)
    ]
    images = {str(seed): random_pixels(5, 6, 3, seed) for seed in range(5)}
    files_df = create_image_files_df(
        spark, {path: encode(image) for path, image in images.items()}
    ).coalesce(1)

    rows = featurize_with_each(files_df, featurizers).collect()
    assert (len(rows), n_scaled.value) == (15, 5)
    for row in rows:
        scaled = (
            plain.resize(images[row.path], 8, "bilinear", "RGB")
            - np.reshape(spec.pixel_mean, (3, 1, 1))
        ) / 2
        block = int(row.network)
        assert (
            row.features
            == scaled.reshape(3, 8 // block, block, -1, block)
            .mean(axis=(2, 4))
            .ravel()
            .tolist()
        )


def test_skewed_partitions_are_rebalanced_for_backbone_inference(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "estimated_bytes", lambda df: cores * sizing.MIN_SPLIT_BYTES
    )
    skewed_df = spark.range(8 * cores, numPartitions=1).union(
        spark.range(1, numPartitions=1)
    )
    files_df = skewed_df.select(lit(encode(random_pixels(4, 4, 3))).alias("content"))
    backbone = Network(*BACKBONES["vgg16"], block_means(224, 112))

    partition_ids = [
        row[0]
        for row in featurize_images(files_df, backbone)
        .select(spark_partition_id())
        .collect()
    ]
    assert sorted(map(partition_ids.count, set(partition_ids))) == [4] * (
        2 * cores - 1
    ) + [5]


def test_missing_or_unknown_backbone_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="vgg16.onnx"):
        read_backbones(spark, str(tmp_path), ["vgg16"])
    with pytest.raises(ValueError, match="alexnet"):
        read_backbones(spark, str(tmp_path), ["alexnet"])


def test_duplicate_featurizer_names_are_rejected(spark):
    with pytest.raises(ValueError, match="twice"):
        featurize_with_each(
            create_image_files_df(spark, {}), [POOLINGS["row_means"]] * 2
        )
