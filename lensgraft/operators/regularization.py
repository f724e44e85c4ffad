"""Compute regularization paths by fitting linear classifiers to convergence at several penalties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    size,
)

from lensgraft.operators.classifiers import fit_classifier
from lensgraft.operators.search import DEFAULT_PARALLELISM
from lensgraft.operators.weights import LinearWeights, decision_scores
from lensgraft.session import run_concurrently, create_small_df

_SCHEMA = (
    "setting int, feature int, reg_param double, elastic_net double, n_images bigint, coefficient double,"
    " objective double"
)
# The hinge loss is smoothed around its kink over a margin range of about 1 / _HINGE_SHARPNESS.
_HINGE_SHARPNESS = 10_000.0
# Must be finite because MLlib multiplies each bound by the feature's standard deviation, which may be 0.
_UNBOUNDED = 1e30


def _logistic_loss(agreement: Column) -> Column:
    return greatest(-agreement, lit(0.0)) + log1p(exp(-F.abs(agreement)))


def _hinge_loss(agreement: Column) -> Column:
    return greatest(1 - agreement, lit(0.0))


def _fit_logistic(examples: DataFrame, width: int, **penalty: float) -> LinearWeights:
    model = fit_classifier(
        examples, "LogisticRegression", max_iter=2000, tol=1e-7, **penalty
    )
    return LinearWeights(model.coefficients.toArray(), model.intercept)


def _fit_hinge(examples: DataFrame, width: int, reg_param: float) -> LinearWeights:
    """Fit a linear SVM as the limiting case of a logistic regression.

    MLlib's LinearSVC can stall at a kink of the hinge loss, many percent above the minimum. For a signed label t
    and a large k, the logistic loss of k * (margin - t) is k times a smoothed hinge loss. This function therefore
    appends -t as an extra feature and fixes its coefficient at k.
    """
    neg_sign = (1 - 2 * col("label")).cast("double")
    augmented = examples.withColumn(
        "features", array_append(col("features").cast("array<double>"), neg_sign)
    )
    lower, upper = (
        Matrices.dense(1, width + 1, [*[bound] * width, _HINGE_SHARPNESS])
        for bound in (-_UNBOUNDED, _UNBOUNDED)
    )
    params = {
        "lowerBoundsOnCoefficients": lower,
        "upperBoundsOnCoefficients": upper,
        "max_iter": 2000,
        "tol": 1e-7,
    }
    model = fit_classifier(
        augmented,
        "LogisticRegression",
        reg_param=reg_param / _HINGE_SHARPNESS,
        **params,
    )
    return LinearWeights(
        model.coefficients.toArray()[:width] / _HINGE_SHARPNESS,
        model.intercept / _HINGE_SHARPNESS,
    )


# Each family's loss as a function of the signed margin, and the fit function that minimizes it.
_LOSSES = {"LogisticRegression": _logistic_loss, "LinearSVC": _hinge_loss}
_FIT_FUNCTIONS = {"LogisticRegression": _fit_logistic, "LinearSVC": _fit_hinge}


def regularization_path(
    examples: DataFrame,
    family: str,
    penalties: Sequence[Mapping[str, float]],
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Fit one model on the staged examples per penalty (a ``reg_param`` and an optional ``elastic_net`` ratio).

    The result has one row per penalty and feature, with feature -1 for the intercept. Coefficients are on the
    original feature scale. ``objective`` is the mean loss plus the penalty on the standardized coefficients.
    """
    if family not in _LOSSES:
        raise ValueError(
            f"Only {list(_LOSSES)} have a regularization path, not {family!r}"
        )
    agg_exprs = (count("*"), F.max(size("features")), F.min("label"), F.max("label"))
    n_images, width, min_label, max_label = examples.agg(*agg_exprs).first()
    if (min_label, max_label) != (0, 1):
        raise ValueError(
            "A regularization path needs examples of both class 0 and class 1"
        )

    def fit(penalty: Mapping[str, float]) -> LinearWeights:
        return _FIT_FUNCTIONS[family](examples, width, **penalty)

    models = run_concurrently(examples.sparkSession, fit, penalties, parallelism)
    stddevs, losses = _compute_stddevs_and_losses(examples, family, models)

    records = []
    for setting, (penalty, model, loss) in enumerate(zip(penalties, models, losses)):
        objective = loss + _elastic_net_penalty(model.coefficients * stddevs, **penalty)
        common_fields = {
            "setting": setting,
            **penalty,
            "n_images": n_images,
            "objective": objective,
        }
        for feature, coefficient in enumerate(
            [model.intercept, *model.coefficients], start=-1
        ):
            records.append(
                {**common_fields, "feature": feature, "coefficient": coefficient}
            )
    return create_small_df(examples.sparkSession, records, _SCHEMA)


def _compute_stddevs_and_losses(
    examples: DataFrame, family: str, models: Sequence[LinearWeights]
) -> tuple[np.ndarray, list[float]]:
    """Compute each feature's standard deviation and each model's mean loss in a single pass."""
    margins = decision_scores(
        examples.sparkSession,
        lit(family),
        col("features"),
        [(family, model) for model in models],
    )
    sign = 2 * col("label") - 1
    mean_losses = (
        avg(_LOSSES[family](sign * col("margins")[index]))
        for index in range(len(models))
    )
    scored = examples.withColumn("margins", margins)
    stddevs, *losses = scored.agg(
        Summarizer.std(array_to_vector("features")), *mean_losses
    ).first()
    return stddevs.toArray(), losses


def _elastic_net_penalty(
    standardized_coefs: np.ndarray, reg_param: float, elastic_net: float = 0.0
) -> float:
    lasso = np.abs(standardized_coefs).sum()
    ridge = np.square(standardized_coefs).sum() / 2
    return reg_param * (elastic_net * lasso + (1 - elastic_net) * ridge)
