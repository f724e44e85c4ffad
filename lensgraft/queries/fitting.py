"""Queries that fit individual classifiers on feature vectors and save the models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lensgraft.operators import holdout
from lensgraft.operators.classifiers import (
    compare_classifiers,
    fit_classifier,
    stage_examples,
)
from lensgraft.operators.featurize import Network, featurize_images, select_feature_set
from lensgraft.operators.models import Model
from lensgraft.operators.regularization import regularization_path
from lensgraft.operators.sampling import stratified_split
from lensgraft.operators.vectors import build_binary_examples
from lensgraft.session import run_concurrently, new_scratch_dir
from lensgraft.sources.model_store import load_model, save_model
from lensgraft.sources.networks import read_networks
from lensgraft.sources.tables import has_table, read_table

KEY = "image_id"
FEATURE_WIDTHS = {"edgenet": 12, "grainnet": 24, "ridgenet": 32}
# Precomputed vectors only have label indices, so these are also used as class names.
CLASS_LABELS = ("0", "1")
# Sufficient for ranking linear models and making predictions, but not for convergence.
FAST_LINEAR_PARAMS = {"max_iter": 20, "reg_param": 0.01}


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net logistic regression on 80% of the ridgenet examples and score all examples."""
    params = {"max_iter": 50, "reg_param": 0.01, "elastic_net": 0.5}
    return _select_predictions(
        _fit(spark, data_dir, "ridgenet", "LogisticRegression", **params)
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 20-tree random forest on 80% of the ridgenet examples and score all examples."""
    return _select_predictions(
        _fit(spark, data_dir, "ridgenet", "RandomForest", num_trees=20)
    )


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on 80% of the edgenet examples and score all examples."""
    return _select_predictions(_fit(spark, data_dir, "edgenet", "DecisionTree"))


def fit_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear support vector classifier on 80% of the grainnet examples and score all examples."""
    predictions = _fit(
        spark, data_dir, "grainnet", "LinearSVC", max_iter=50, reg_param=0.01
    )
    return predictions.select(
        KEY, "label", "side", col("raw_prediction")[1].alias("margin"), "prediction"
    )


def fit_many_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize a multiclass corpus and predict a class name for each labelled image.

    Fits one multinomial logistic regression on the ridgenet features of 80% of the images.
    """
    (network,) = read_networks(read_table(spark, data_dir, "networks"), ["ridgenet"])
    images = read_table(spark, data_dir, "decoded_images").filter(
        col("class_name").isNotNull()
    )
    examples = stage_examples(
        stratified_split(featurize_images(images, network), key=KEY), KEY
    )
    predictions = holdout.fit_named_classes(examples, KEY, max_iter=50, reg_param=0.01)
    return predictions.select(
        KEY,
        "class_name",
        "label",
        "side",
        "prediction",
        "predicted_class",
        "confidence",
    )


def logistic_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converged logistic regression coefficients on grainnet at four penalties, to show which stay nonzero."""
    param_grid = [
        {"reg_param": reg_param, "elastic_net": l1_ratio}
        for reg_param in (0.01, 0.1)
        for l1_ratio in (0.0, 0.5)
    ]
    examples = stage_examples(_read_network_examples(spark, data_dir, "grainnet"), KEY)
    return regularization_path(examples, "LogisticRegression", param_grid)


def linear_svc_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converged linear SVC coefficients on edgenet at three regularization strengths."""
    param_grid = [{"reg_param": reg_param} for reg_param in (0.01, 0.055, 0.1)]
    examples = stage_examples(_read_network_examples(spark, data_dir, "edgenet"), KEY)
    return regularization_path(examples, "LinearSVC", param_grid).drop("elastic_net")


def learning_curve_by_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model quality and training time at two per-class image caps and with no cap.

    The caps are 1/16 and 1/4 of the total ridgenet example count. Each step fits a logistic regression on 80% of its
    sample and evaluates it on the rest.
    """
    examples = stage_examples(
        stratified_split(_read_network_examples(spark, data_dir, "ridgenet"), key=KEY),
        KEY,
    )
    n_examples = examples.count()
    caps = [math.ceil(n_examples / 16), math.ceil(n_examples / 4), 0]
    curve = holdout.learning_curve(
        examples, KEY, caps, "LogisticRegression", **FAST_LINEAR_PARAMS
    )
    size_cols = ("images_per_class", "n_class0", "n_class1", "n_test")
    return curve.select("step", *size_cols, "accuracy", "auroc", "train_seconds")


def save_and_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model of each family, reload it using only its directory, and count the images whose scores differ."""
    examples = stage_examples(_read_network_examples(spark, data_dir, "edgenet"), KEY)
    model_dir = new_scratch_dir(spark, "models")
    featurizer = read_optional_network(spark, data_dir, "edgenet")
    params_by_family = {
        "LogisticRegression": FAST_LINEAR_PARAMS,
        "RandomForest": {"num_trees": 5},
        "DecisionTree": {},
        "LinearSVC": FAST_LINEAR_PARAMS,
    }

    def check_round_trip(family: str) -> DataFrame:
        classifier = fit_classifier(examples, family, **params_by_family[family])
        path = save_model(
            spark,
            Model("edgenet", family, CLASS_LABELS, classifier, featurizer),
            model_dir,
        )
        loaded_model = load_model(spark, path)
        metadata = {
            "model_name": loaded_model.name,
            "network": loaded_model.network,
            "family": loaded_model.family,
        }
        comparison = compare_classifiers(classifier, loaded_model.classifier, examples)
        return comparison.select(
            *(lit(value).alias(name) for name, value in metadata.items()), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, check_round_trip, params_by_family, len(params_by_family)
        ),
    )


def read_examples(
    spark: SparkSession, data_dir: str, networks: Sequence[str]
) -> DataFrame:
    """Read the images that have a valid vector for every given network, with a consistent label across them."""
    widths = {name: FEATURE_WIDTHS[name] for name in networks}
    return build_binary_examples(read_table(spark, data_dir, "feature_vectors"), widths)


def read_optional_network(
    spark: SparkSession, data_dir: str, name: str
) -> Network | None:
    """Read the network that produced the precomputed vectors, so it can be saved with a model.

    Returns ``None`` if ``data_dir`` has no ``networks`` table.
    """
    if not has_table(spark, data_dir, "networks"):
        return None
    return read_networks(read_table(spark, data_dir, "networks"), [name])[0]


def _read_network_examples(
    spark: SparkSession, data_dir: str, network: str
) -> DataFrame:
    return select_feature_set(read_examples(spark, data_dir, [network]), network)


def _fit(
    spark: SparkSession, data_dir: str, network: str, family: str, **params: float
) -> DataFrame:
    examples = stage_examples(
        stratified_split(_read_network_examples(spark, data_dir, network), key=KEY), KEY
    )
    return holdout.fit_and_classify(examples, family, **params)


def _select_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        KEY, "label", "side", col("probability")[1].alias("probability1"), "prediction"
    )
