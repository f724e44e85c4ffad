"""Model persistence: self-contained model directories written by training, and tables of raw weights.

A model directory is a standard MLlib model with these additions::

    model.json       family, network, class names and the network's input spec; written last
    network.onnx     the featurizer, unless it has no weights
    used_files/      the paths of the training run's input files
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_size, coalesce, greatest, lit, octet_length

from lensgraft.functions.network_input import InputSpec
from lensgraft.operators.classifiers import FAMILIES, get_family
from lensgraft.operators.featurize import Featurizer, Inference, Network, Pooling
from lensgraft.operators.models import Model
from lensgraft.operators.weights import (
    LINEAR_FAMILIES,
    TREE_FAMILIES,
    LinearWeights,
    TreeWeights,
    Weights,
)
from lensgraft.sources import storage
from lensgraft.sources.networks import (
    SESSION_BYTES,
    fetch_rows_by_key,
    read_networks,
    iter_row_batches,
)


def save_model(
    spark: SparkSession,
    model: Model,
    models_path: str,
    used_files: DataFrame | None = None,
) -> str:
    """Save a fitted model to ``<models_path>/<network>_<family>`` and return that path.

    An existing model is overwritten only after the new one has been fully written to a staging directory.
    """
    path = f"{models_path}/{storage.escape_segment(model.name)}"
    if not storage.exists(spark, path):
        _write_model(spark, model, path, used_files)
        return path
    with storage.temporary_folder(spark, "model") as new_temp_path:
        _write_model(spark, model, staging_path := new_temp_path(), used_files)
        _write_model(spark, model, path, read_used_files(spark, staging_path))
    return path


def _write_model(
    spark: SparkSession, model: Model, path: str, used_files: DataFrame | None
) -> None:
    model.classifier.write().overwrite().save(path)
    metadata = {
        "network": model.network,
        "family": model.family,
        "class_names": model.class_names,
    }
    if isinstance(model.featurizer, Network):
        metadata["input"] = asdict(model.featurizer.input)
        storage.write_bytes(spark, f"{path}/network.onnx", model.featurizer.model_file)
    elif isinstance(model.featurizer, Pooling):
        metadata["pooling"] = asdict(model.featurizer)
    if used_files is not None:
        used_files.select("path").write.parquet(f"{path}/used_files")
    storage.write_bytes(
        spark, f"{path}/model.json", json.dumps(metadata, indent=2).encode()
    )


def load_model(
    spark: SparkSession, path: str, inference: Inference = Inference()
) -> Model:
    """Load a model from its directory. Its metadata is read from the files, never from the directory name."""
    metadata = json.loads(storage.read_bytes(spark, f"{path}/model.json"))
    network = metadata["network"]
    family = metadata["family"]
    featurizer = None
    if "input" in metadata:
        spec = InputSpec(
            **{
                **metadata["input"],
                "pixel_mean": tuple(metadata["input"]["pixel_mean"]),
            }
        )
        featurizer = Network(
            network, spec, storage.read_bytes(spark, f"{path}/network.onnx"), inference
        )
    elif "pooling" in metadata:
        featurizer = Pooling(**metadata["pooling"])
    classifier = get_family(family).model.load(storage.escape_glob(path))
    return Model(
        network, family, tuple(metadata["class_names"]), classifier, featurizer
    )


def is_complete_classifier(spark: SparkSession, path: str, family: str) -> bool:
    """Return whether every required subdirectory of a saved MLlib classifier contains part files."""
    required_subdirs = [
        "metadata",
        "data",
        *(["treesMetadata"] if family == "RandomForest" else []),
    ]
    return all(
        storage.has_part_files(spark, f"{path}/{subdir}") for subdir in required_subdirs
    )


def import_classifier(
    spark: SparkSession, path: str, featurizer: Featurizer, class_names: Sequence[str]
) -> Model:
    """Wrap an externally saved MLlib classifier in a ``Model``. Its family is read from the MLlib metadata."""
    saved_class = spark.read.json(f"{storage.escape_glob(path)}/metadata").first()[
        "class"
    ]
    for name, family in FAMILIES.items():
        if saved_class.endswith(f".{family.model.__name__}"):
            classifier = family.model.load(storage.escape_glob(path))
            return Model(
                featurizer.name, name, tuple(class_names), classifier, featurizer
            )
    raise ValueError(f"{path} holds a {saved_class}, which is none of {list(FAMILIES)}")


def read_used_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the paths of the files that the model at ``path`` was trained or tested on, or None if not recorded."""
    used_files_dir = f"{path}/used_files"
    return (
        storage.read_parquet(spark, used_files_dir, "path string")
        if storage.exists(spark, used_files_dir)
        else None
    )


def read_saved_models(
    saved_models: DataFrame, networks: DataFrame | None, names: Sequence[str]
) -> list[Model]:
    """Load models by name from a weights table. If ``networks`` is given, the models can also featurize images."""
    return _models_from_rows(
        fetch_rows_by_key(saved_models, "model_name", names), networks
    )


def iter_saved_model_batches(
    saved_models: DataFrame, networks: DataFrame | None = None
) -> Iterator[list[Model]]:
    """Yield all models of a weights table in name order, batched by the estimated size of weights and networks."""
    n_values = coalesce(array_size("coefficients"), lit(0)) + 8 * coalesce(
        array_size("nodes"), lit(0)
    )
    size_bytes = 8 * n_values.cast("bigint")
    if networks is not None:
        network_sizes = networks.select(
            "network", octet_length("model_file").alias("file_bytes")
        )
        saved_models = saved_models.join(network_sizes, "network", "left")
        size_bytes += greatest("file_bytes", lit(SESSION_BYTES))
    return (
        _models_from_rows(rows, networks)
        for rows in iter_row_batches(saved_models, "model_name", size_bytes)
    )


def _models_from_rows(rows: Sequence[Row], networks: DataFrame | None) -> list[Model]:
    network_names = sorted({row.network for row in rows})
    featurizers = (
        {}
        if networks is None
        else dict(zip(network_names, read_networks(networks, network_names)))
    )
    return [
        Model(
            row.network,
            row.family,
            tuple(row.class_names),
            _weights_from_row(row),
            featurizers.get(row.network),
        )
        for row in rows
    ]


def _weights_from_row(row: Row) -> Weights:
    if row.family in TREE_FAMILIES:
        return TreeWeights(row.nodes)
    if row.family in LINEAR_FAMILIES:
        return LinearWeights(row.coefficients, row.intercept)
    raise ValueError(f"Model {row.model_name!r} has the unknown family {row.family!r}")
