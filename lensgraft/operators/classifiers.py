"""Training and inference for the four classifier families, all of which use distributed MLlib estimators."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import classification as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, size

from lensgraft.operators.sampling import DEFAULT_SEED
from lensgraft.session import materialize

# Minimum and maximum feature values per partition. Fitting runs a job per solver iteration, so overhead dominates below
# the minimum. Once there are enough partitions to saturate a cluster, they grow up to the maximum.
FEWEST_VALUES, MOST_VALUES = 1 << 20, 1 << 24
TARGET_PARTITIONS = 256


@dataclass(frozen=True)
class ClassifierFamily:
    """A classifier type. ``axes`` maps each tuned hyperparameter to the key of its search range in run settings."""

    word: str
    estimator: type[ml.Classifier]
    model: type[ml.ClassificationModel]
    axes: Mapping[str, str] = field(default_factory=dict)


# Families keyed by name, with their identifiers in run settings and their hyperparameters, slowest-varying first.
FAMILIES = {
    "LogisticRegression": ClassifierFamily(
        "logistic_regression",
        ml.LogisticRegression,
        ml.LogisticRegressionModel,
        {
            "max_iter": "logistic_max_iter",
            "reg_param": "logistic_reg_param",
            "elastic_net": "logistic_elastic_net",
        },
    ),
    "RandomForest": ClassifierFamily(
        "random_forest",
        ml.RandomForestClassifier,
        ml.RandomForestClassificationModel,
        {"num_trees": "forest_num_trees"},
    ),
    "DecisionTree": ClassifierFamily(
        "decision_tree", ml.DecisionTreeClassifier, ml.DecisionTreeClassificationModel
    ),
    "LinearSVC": ClassifierFamily(
        "linear_svc",
        ml.LinearSVC,
        ml.LinearSVCModel,
        {"max_iter": "svc_max_iter", "reg_param": "svc_reg_param"},
    ),
}

# Column types and MLlib names of the tuned hyperparameters.
PARAMETER_TYPES = {
    "max_iter": "int",
    "reg_param": "double",
    "elastic_net": "double",
    "num_trees": "int",
}
_MLLIB_PARAM_NAMES = {
    "max_iter": "maxIter",
    "reg_param": "regParam",
    "elastic_net": "elasticNetParam",
    "num_trees": "numTrees",
}


def get_family(name: str) -> ClassifierFamily:
    """Look up a classifier family by name, raising ``ValueError`` if it is unknown."""
    if name not in FAMILIES:
        raise ValueError(
            f"Unknown classifier family {name!r}; choose from {list(FAMILIES)}"
        )
    return FAMILIES[name]


def repartition_deterministically(
    examples: DataFrame, key: str, n_values: int, leading_sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition and sort the examples based only on the data. ``n_values`` is the total number of feature values.

    Bootstrap samples depend on partitioning and row order. This layout makes a random forest reproducible across
    clusters and configurations, and a partition recomputed after executor loss is identical to the original.
    """
    n_partitions = max(
        min(n_values / FEWEST_VALUES, TARGET_PARTITIONS), n_values / MOST_VALUES, 1
    )
    return examples.repartition(math.ceil(n_partitions), key).sortWithinPartitions(
        *leading_sort_cols, key
    )


def stage_examples(examples: DataFrame, key: str) -> DataFrame:
    """Materialize examples with ``features`` in a deterministic layout, since fitting makes many passes over them."""
    materialized = materialize(examples)
    return materialize(
        repartition_deterministically(
            materialized, key, materialized.agg(F.sum(size("features"))).first()[0] or 0
        )
    )


def feature_vector(df: DataFrame) -> Column:
    """Return ``features`` as an MLlib vector, converting from an array if needed."""
    return (
        col("features")
        if df.schema["features"].dataType == VectorUDT()
        else array_to_vector("features")
    )


def fit_classifier(
    examples: DataFrame,
    family: str,
    /,
    n_classes: int = 2,
    seed: int = DEFAULT_SEED,
    **params: object,
) -> ml.ClassificationModel:
    """Fit a classifier on ``features`` and the class index in ``label``.

    ``params`` accepts the tuned hyperparameters, or any other estimator parameter by its MLlib name. The rest keep
    their defaults: linear models standardize and fit an intercept; trees use Gini impurity, depth 5 and 32 bins.
    """
    estimator = get_family(family).estimator(
        **{_MLLIB_PARAM_NAMES.get(name, name): params[name] for name in params}
    )
    if estimator.hasParam("seed"):
        estimator.setSeed(seed)
    # Declaring the class count saves MLlib a pass over the data and preserves the index of a class with no examples.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    return estimator.fit(
        examples.select(label, feature_vector(examples).alias("features"))
    )


def classify(model: ml.ClassificationModel, df: DataFrame) -> DataFrame:
    """Score ``features``, adding ``prediction`` and the per-class arrays ``raw_prediction`` and ``probability``.

    ``probability`` is null if the model does not output probabilities.
    """
    column_params = {
        model.featuresCol: "_vector",
        model.rawPredictionCol: "_raw",
        model.predictionCol: "prediction",
    }
    probability = lit(None).cast("array<double>")
    if model.hasParam("probabilityCol"):
        column_params[model.probabilityCol] = "_probability"
        probability = vector_to_array("_probability")
    scored = model.transform(
        df.withColumn("_vector", feature_vector(df)), column_params
    )
    raw = vector_to_array("_raw")
    return scored.select(
        *df.columns,
        raw.alias("raw_prediction"),
        probability.alias("probability"),
        "prediction",
    )


def compare_classifiers(
    old_model: ml.ClassificationModel,
    new_model: ml.ClassificationModel,
    examples: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return one row with ``n_images``, ``n_changed`` (prediction or raw score differs) and the new ``accuracy``."""
    raw = col("raw_prediction")[1]
    old_raw = col("old_raw")
    prediction = col("prediction")
    baseline = classify(old_model, examples).select(
        "label", "features", raw.alias("old_raw"), prediction.alias("old")
    )
    is_changed = (prediction != col("old")) | ~raw.between(
        old_raw - tolerance, old_raw + tolerance
    )
    return classify(new_model, baseline).agg(
        count("*").alias("n_images"),
        count_if(is_changed).alias("n_changed"),
        avg((prediction == col("label")).cast("double")).alias("accuracy"),
    )
