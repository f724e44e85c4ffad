"""Compute metrics for many completed runs at once from their stored test and validation scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    dense_rank,
    get,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from lensgraft.functions.numeric import is_finite
from lensgraft.operators import curves
from lensgraft.operators.grid import with_candidate_params

# Spark's summation order is nondeterministic, so means within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def compute_reported_auc(scored: DataFrame) -> DataFrame:
    """Compute the ``auroc`` and ``aupr`` reported in each run's record, using the class 0 probability."""
    return curves.curve_areas(
        _build_curve_pairs(scored, [_score_and_target(0)]), ["run_id"]
    )


def compute_aupr(scored: DataFrame) -> DataFrame:
    """Compute ``aupr_class0`` and ``aupr_class1`` per run. ``n_scored`` counts the rows used for class 0."""
    pairs = _build_curve_pairs(scored, [_score_and_target(0), _score_and_target(1)])
    return (
        curves.curve_areas(pairs, ["run_id", "curve"])
        .groupBy("run_id")
        .agg(
            _value_for_curve(0, col("n_positive") + col("n_negative")).alias(
                "n_scored"
            ),
            _value_for_curve(0, col("aupr")).alias("aupr_class0"),
            _value_for_curve(1, col("aupr")).alias("aupr_class1"),
        )
    )


def compute_auroc(scored: DataFrame) -> DataFrame:
    """Compute each run's reported ``auroc`` (class 0 probability) and the ``auroc_raw`` used for ranking."""
    pairs = _build_curve_pairs(
        scored, [_score_and_target(0), (get("raw_prediction", 1), col("label") != 0)]
    )
    n_rows = col("n_positive") + col("n_negative")
    return (
        curves.area_under_roc(pairs, ["run_id", "curve"])
        .groupBy("run_id")
        .agg(
            _value_for_curve(0, n_rows).alias("n_scored"),
            _value_for_curve(0, col("auroc")).alias("auroc"),
            _value_for_curve(1, n_rows).alias("n_raw"),
            _value_for_curve(1, col("auroc")).alias("auroc_raw"),
        )
    )


def compute_fold_auroc(fold_predictions: DataFrame) -> DataFrame:
    """Compute AUROC per run, candidate and fold from labelled rows with finite scores. Only label 0 is negative."""
    valid_df = fold_predictions.filter(
        col("label").isNotNull() & is_finite(col("score"))
    )
    pairs = valid_df.withColumn("target", (col("label") != 0).cast("double"))
    return curves.area_under_roc(pairs, ["run_id", "candidate", "fold"])


def select_best_candidates(
    fold_predictions: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Select each run's best candidate by mean fold AUROC and add its parameters from the run's settings.

    Only candidates scored on all of their run's folds are eligible, so an interrupted search does not bias the
    result. The window functions process one row per fit, regardless of how many images were scored.
    """
    run_window = Window.partitionBy("run_id")
    candidates = (
        compute_fold_auroc(fold_predictions)
        .withColumn("_fold_place", dense_rank().over(run_window.orderBy("fold")))
        .groupBy("run_id", "candidate")
        .agg(
            avg("auroc").alias("mean_auroc"),
            count("*").alias("n_folds"),
            F.max("_fold_place").alias("_reached"),
        )
        .withColumn("_run_folds", F.max("_reached").over(run_window))
    )
    best_candidates = (
        candidates.filter("n_folds = _run_folds")
        .withColumns(
            {
                "_highest": F.max("mean_auroc").over(run_window),
                "n_competing": count("*").over(run_window),
            }
        )
        .filter(col("mean_auroc") >= col("_highest") - TIE_TOLERANCE)
        .groupBy("run_id", "n_folds", "n_competing")
        .agg(
            F.min("candidate").alias("candidate"),
            min_by("mean_auroc", "candidate").alias("mean_auroc"),
        )
        .select(
            "run_id",
            "candidate",
            "mean_auroc",
            col("n_folds").cast("int"),
            col("n_competing").cast("int"),
        )
    )
    return with_candidate_params(best_candidates, experiments)


def summarize_by_family(
    fold_predictions: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Summarize AUROC by featurizer and family across all searches, weighting each candidate equally."""
    means = (
        compute_fold_auroc(fold_predictions)
        .groupBy("run_id", "candidate")
        .agg(avg("auroc").alias("mean_auroc"))
    )
    return (
        with_candidate_params(means, experiments)
        .filter(col("family").isNotNull())
        .groupBy("featurizer", "family")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            count("*").alias("n_candidates"),
            avg("mean_auroc").alias("mean_auroc"),
            F.min("mean_auroc").alias("min_auroc"),
            F.max("mean_auroc").alias("max_auroc"),
        )
    )


def _score_and_target(positive_class: int) -> tuple[Column, Column]:
    return get("probability", positive_class), col("label") == positive_class


def _build_curve_pairs(
    scored: DataFrame, curve_specs: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Build score/target pairs in a single scan, with one numbered curve per ``(score, is_positive)`` spec."""
    structs = (
        struct(
            lit(curve).alias("curve"),
            score.alias("score"),
            is_positive.cast("double").alias("target"),
        )
        for curve, (score, is_positive) in enumerate(curve_specs)
    )
    return scored.select("run_id", inline(array(*structs)))


def _value_for_curve(curve: int, value: Column) -> Column:
    return F.max(when(col("curve") == curve, value))
