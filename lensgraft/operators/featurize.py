"""Extract feature vectors from images, running multiple featurizers in a single pass."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from lensgraft.functions.matrices import to_lists
from lensgraft.functions.network_input import InputSpec
from lensgraft.operators.images import map_images, get_image_column
from lensgraft.operators.sizing import balance, spread
from lensgraft.session import share, get_shared_dir
from lensgraft.sources import storage

# Maps resized images to a feature matrix with one row per image.
FeatureFunction = Callable[[np.ndarray], np.ndarray]

# Maximum size of an ONNX file.
MAX_MODEL_BYTES = 2**31 - 1
# Models up to this size are serialized inline. Larger ones are fetched via SparkFiles, once per executor.
MAX_INLINE_MODEL_BYTES = 1 << 20
# Work needed to justify a task's overhead, measured as stored bytes times input values per image.
_WORK_PER_TASK = 1 << 31


@dataclass(frozen=True)
class Inference:
    """Inference settings: batch size and ONNX Runtime execution providers in priority order."""

    batch_size: int = 32
    providers: tuple[str, ...] = ("CPUExecutionProvider",)

    def __post_init__(self) -> None:
        if self.batch_size < 1 or not self.providers:
            raise ValueError(
                "Inference needs a batch of at least one picture, and a provider"
            )


@dataclass(frozen=True)
class Network:
    """A trained ONNX network whose flattened first output is used as the image's feature vector."""

    name: str
    input: InputSpec
    model_file: bytes = field(repr=False)
    inference: Inference = field(default=Inference(), compare=False, repr=False)

    value_type = pa.float32()

    def __post_init__(self) -> None:
        if not 0 < len(self.model_file) <= MAX_MODEL_BYTES:
            raise ValueError(
                f"The model file of network {self.name!r} is empty or larger than 2 GB"
            )

    def for_tasks(self, spark: SparkSession) -> FeatureFunction:
        """Distribute the model to the executors and return a callable that runs it there."""
        if len(self.model_file) <= MAX_INLINE_MODEL_BYTES:
            return _OnnxRunner(self.model_file, self.input, self.inference)

        sc = spark.sparkContext
        file_name = f"network-{sc.applicationId}-{hashlib.sha256(self.model_file).hexdigest()}.onnx"
        if not any(added_file.endswith(file_name) for added_file in sc.listFiles):
            path = storage.qualify_path(spark, f"{get_shared_dir(spark)}/{file_name}")
            storage.write_bytes(spark, path, self.model_file)
            sc.addFile(path)
        return _OnnxRunner(file_name, self.input, self.inference)


class _InputLayout(NamedTuple):
    """A model's expected input scaling, axis order and batch size."""

    spec: InputSpec
    axes: tuple[int, int, int, int]
    batch_size: int

    def run(
        self, runners: Sequence[_OnnxRunner], resized: np.ndarray, buffer: np.ndarray
    ) -> list[np.ndarray]:
        """Return one feature matrix per runner. Each batch is scaled once into the flat ``buffer`` and shared."""

        def infer_batch(batch: np.ndarray) -> list[np.ndarray]:
            inputs = buffer[: batch.size].reshape(batch.transpose(self.axes).shape)
            self.spec.scale_into(inputs.transpose(np.argsort(self.axes)), batch)
            return [runner.infer(inputs) for runner in runners]

        batches = (
            resized[i : i + self.batch_size]
            for i in range(0, len(resized), self.batch_size)
        )
        return [np.concatenate(outputs) for outputs in zip(*map(infer_batch, batches))]


@dataclass(frozen=True)
class _OnnxRunner:
    """Runs an ONNX model given as bytes or a SparkFiles name. The model is loaded on first use."""

    model: bytes | str
    spec: InputSpec
    inference: Inference

    def __call__(self, resized: np.ndarray) -> np.ndarray:
        return self.feed.run(
            [self], resized, np.empty(resized[: self.feed.batch_size].size, np.float32)
        )[0]

    def infer(self, inputs: np.ndarray) -> np.ndarray:
        """Return the features for one batch, which must already match the scaling and layout of ``feed``."""
        input_node = self._session.get_inputs()[0]
        output_node = self._session.get_outputs()[0]
        return self._session.run([output_node.name], {input_node.name: inputs})[
            0
        ].reshape(len(inputs), -1)

    @cached_property
    def feed(self) -> _InputLayout:
        """The input layout. Exported models may be NCHW or NHWC, and some have a fixed batch size of 1."""
        shape = self._session.get_inputs()[0].shape
        axes = (0, 2, 3, 1) if shape[1] != 3 and shape[3] == 3 else (0, 1, 2, 3)
        return _InputLayout(
            self.spec, axes, 1 if shape[0] == 1 else self.inference.batch_size
        )

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        model = (
            SparkFiles.get(self.model) if isinstance(self.model, str) else self.model
        )
        return onnxruntime.InferenceSession(
            model, options, providers=self.inference.providers
        )


@dataclass(frozen=True)
class Pooling:
    """A baseline featurizer with no weights: the mean brightness of each block of an image resized to 8x8."""

    name: str
    block_height: int
    block_width: int

    input = InputSpec(size=8, resize="nearest")
    value_type = pa.float64()

    def for_tasks(self, spark: SparkSession) -> FeatureFunction:
        """Return the feature function. Unlike :class:`Network`, there is no model to distribute or load."""
        return self._block_means

    def _block_means(self, resized: np.ndarray) -> np.ndarray:
        size = self.input.size
        blocked_shape = (
            3,
            size // self.block_height,
            self.block_height,
            size // self.block_width,
            self.block_width,
        )
        return (
            resized.reshape(-1, *blocked_shape)
            .mean(axis=(1, 3, 5))
            .reshape(len(resized), -1)
        )


Featurizer = Network | Pooling

POOLINGS = {
    pooling.name: pooling
    for pooling in (Pooling("row_means", 1, 8), Pooling("block_means", 2, 2))
}


class _FeaturizerGroup:
    """Runs multiple featurizers in one worker, sharing preprocessing between networks with the same input."""

    def __init__(self, spark: SparkSession, featurizers: Sequence[Featurizer]) -> None:
        self._members = [
            (featurizer.name, featurizer.input, featurizer.for_tasks(spark))
            for featurizer in featurizers
        ]
        # Reused across calls, because allocating a batch buffer costs about as much as filling it.
        self._buffer = np.empty(0, np.float32)

    def __call__(self, stacks: list[np.ndarray]) -> dict[str, np.ndarray]:
        resized = {
            spec: spec.resized(stacks)
            for spec in {spec for _, spec, _ in self._members}
        }
        features = {}
        runners_by_layout = defaultdict(dict)
        for name, spec, feature_fn in self._members:
            if isinstance(feature_fn, _OnnxRunner):
                runners_by_layout[feature_fn.feed][name] = feature_fn
            else:
                features[name] = feature_fn(resized[spec])
        for layout, runners in runners_by_layout.items():
            n_values = resized[layout.spec][: layout.batch_size].size
            if self._buffer.size < n_values:
                self._buffer = np.empty(n_values, np.float32)
            features.update(
                zip(
                    runners,
                    layout.run(
                        list(runners.values()), resized[layout.spec], self._buffer
                    ),
                )
            )
        return {name: features[name] for name, _, _ in self._members}


def validate_featurizers(featurizers: Sequence[Featurizer]) -> None:
    """Require at least one featurizer and unique names, ignoring case as Spark does for struct fields."""
    names = [featurizer.name for featurizer in featurizers]
    if not names or len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"Expected at least one featurizer and no name twice, but got {names}"
        )


def map_features(
    rows: DataFrame,
    featurizers: Sequence[Featurizer],
    postprocess: Callable[[Mapping[str, np.ndarray]], pa.Array],
    output_field: pa.Field,
) -> DataFrame:
    """Replace the image column with ``output_field``, computed by applying ``postprocess`` to the features.

    ``postprocess`` receives feature matrices keyed by featurizer name. Each image is decoded once, and resized and
    scaled once for all featurizers that take the same input. Rows without a valid image get null.
    """
    validate_featurizers(featurizers)
    specs = {featurizer.input for featurizer in featurizers}
    spark = rows.sparkSession
    # Share the group so that each worker loads a model once and reuses it across tasks.
    shared_group = share(spark, _FeaturizerGroup(spark, featurizers))

    def featurize(stacks: list[np.ndarray]) -> pa.Array:
        return postprocess(shared_group.value(stacks))

    n_values = sum(spec.n_values for spec in specs)
    # Decoded pixels can be far larger than the table's file-based size estimate, so only small inputs are shuffled.
    repartition_fn = balance if get_image_column(rows) == "content" else spread
    return map_images(
        repartition_fn(rows, _WORK_PER_TASK / n_values),
        featurize,
        output_field,
        working_bytes=n_values,
    )


def with_feature_sets(rows: DataFrame, featurizers: Sequence[Featurizer]) -> DataFrame:
    """Replace the image column with ``feature_sets``, a struct of one vector per featurizer (null if invalid)."""
    fields = [
        pa.field(featurizer.name, pa.list_(featurizer.value_type))
        for featurizer in featurizers
    ]

    def to_struct(features: Mapping[str, np.ndarray]) -> pa.Array:
        vectors = [
            to_lists(features[vector_field.name], vector_field.type.value_type)
            for vector_field in fields
        ]
        return pa.StructArray.from_arrays(vectors, fields=fields)

    return map_features(
        rows, featurizers, to_struct, pa.field("feature_sets", pa.struct(fields))
    )


def select_feature_set(rows: DataFrame, featurizer: str) -> DataFrame:
    """Replace ``feature_sets`` with the ``features`` of one featurizer."""
    return rows.withColumn("features", col("feature_sets")[featurizer]).drop(
        "feature_sets"
    )


def featurize_images(
    rows: DataFrame, featurizer: Featurizer, keep_invalid: bool = False
) -> DataFrame:
    """Replace the image column with ``features``. Invalid images are dropped, or get null if ``keep_invalid``."""
    featurized_df = select_feature_set(
        with_feature_sets(rows, [featurizer]), featurizer.name
    )
    return (
        featurized_df
        if keep_invalid
        else featurized_df.filter(col("features").isNotNull())
    )


def featurize_with_each(
    rows: DataFrame, featurizers: Sequence[Featurizer]
) -> DataFrame:
    """Explode each valid image into one row per featurizer, with its name in ``network`` and its ``features``."""
    sets_col = col("feature_sets")
    entries = [
        struct(lit(f.name).alias("network"), sets_col[f.name].alias("features"))
        for f in featurizers
    ]
    featurized_df = with_feature_sets(rows, featurizers).filter(sets_col.isNotNull())
    return featurized_df.select("*", inline(array(*entries))).drop("feature_sets")
