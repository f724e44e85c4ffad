"""Queries that compute metrics and curves from the test predictions of completed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lensgraft.operators import curves, metrics, past_runs
from lensgraft.sources.tables import read_table


def curve_sql(table: str, group_by: str, score_expr: str, is_positive: str) -> str:
    """Build SQL that computes each group's curve points, using a plain window partitioned by group."""
    return f"""
    SELECT {group_by}, row_number() OVER ranked AS step, threshold,
        (sum(positives) OVER ranked)::BIGINT AS tp, (sum(negatives) OVER ranked)::BIGINT AS fp,
        tp / (tp + fp) AS precision,
        coalesce(tp / nullif(sum(positives) OVER (PARTITION BY {group_by}), 0), 0) AS recall,
        coalesce(fp / nullif(sum(negatives) OVER (PARTITION BY {group_by}), 0), 0) AS fpr
    FROM (
        SELECT {group_by}, {score_expr} AS threshold,
            count(*) FILTER ({is_positive}) AS positives, count(*) FILTER (NOT ({is_positive})) AS negatives
        FROM {table} WHERE label IS NOT NULL AND isfinite({score_expr}) GROUP BY ALL
    )
    WINDOW ranked AS (PARTITION BY {group_by} ORDER BY threshold DESC)"""


def areas_sql(table: str, group_by: str, score_expr: str, is_positive: str) -> str:
    """Build SQL that computes class counts and trapezoidal AUROC and AUPR for each :func:`curve_sql` curve."""
    return f"""
    SELECT {group_by}, max(tp) AS n_positive, max(fp) AS n_negative,
        if(max(fp) = 0, 1, sum((fpr - last_fpr) * (recall + last_recall) / 2)) AS auroc,
        sum((recall - last_recall) * (precision + last_precision) / 2) AS aupr
    FROM (
        SELECT *, lag(fpr, 1, 0) OVER steps AS last_fpr, lag(recall, 1, 0) OVER steps AS last_recall,
            coalesce(lag(precision) OVER steps, precision) AS last_precision
        FROM ({curve_sql(table, group_by, score_expr, is_positive)})
        WINDOW steps AS (PARTITION BY {group_by} ORDER BY step)
    )
    GROUP BY ALL"""


def score_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and target of each valid prediction, with class 0 as the positive class.

    A prediction is valid if it has a label and a finite class 0 probability. The target is ``1 - label``.
    """
    return curves.score_label_pairs(_read_scored_images(spark, data_dir)).select(
        "run_id", "image_id", "score", "target"
    )


SCORE_LABEL_PAIRS_SQL = """
SELECT run_id, image_id, probability[1] AS score, 1 - label::DOUBLE AS target
FROM scored_images WHERE label IS NOT NULL AND isfinite(probability[1])
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix counts and the number of rows excluded from them.

    Rows are not deduplicated. Rows with a null label or a prediction other than 0 or 1 go into ``n_uncounted``.
    """
    run_metrics = metrics.binary_metrics(
        _read_scored_images(spark, data_dir), ["run_id"]
    )
    n_uncounted = (col("n_rows") - col("n_counted")).alias("n_uncounted")
    return run_metrics.select("run_id", "n_rows", *metrics.COUNTS, n_uncounted)


CONFUSION_COUNTS_SQL = """
SELECT run_id, count(*) AS n_rows,
    count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 0 AND label = 0) AS tn,
    count(*) FILTER (prediction = 1 AND label <> 1) AS fp, count(*) FILTER (prediction = 0 AND label <> 0) AS fn,
    n_rows - tp - tn - fp - fn AS n_uncounted
FROM scored_images GROUP BY run_id
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each run, with class 1 as the positive class."""
    return metrics.binary_metrics(
        _read_scored_images(spark, data_dir), ["run_id"]
    ).select("run_id", "n_counted", *metrics.RATIOS)


BINARY_METRICS_SQL = f"""
SELECT run_id, tp + tn + fp + fn AS n_counted, coalesce((tp + tn) / nullif(n_counted, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM ({CONFUSION_COUNTS_SQL})
"""


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's precision-recall curve for classes 0 and 1.

    Each class is evaluated one-vs-rest using its own probability. Both areas are 0 for a run without probabilities.
    """
    return past_runs.compute_aupr(_read_scored_images(spark, data_dir))


AREA_UNDER_PR_SQL = f"""
SELECT run_id, coalesce(a.n_positive + a.n_negative, 0) AS n_scored,
    coalesce(a.aupr, 0) AS aupr_class0, coalesce(b.aupr, 0) AS aupr_class1
FROM (SELECT DISTINCT run_id FROM scored_images)
LEFT JOIN ({areas_sql("scored_images", "run_id", "probability[1]", "label = 0")}) a USING (run_id)
LEFT JOIN ({areas_sql("scored_images", "run_id", "probability[2]", "label = 1")}) b USING (run_id)
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve from both probabilities and raw scores.

    Runs report the probability-based AUROC, while grid searches rank by the raw-score AUROC. The two differ for
    decision trees, whose raw scores are counts.
    """
    return past_runs.compute_auroc(_read_scored_images(spark, data_dir))


AREA_UNDER_ROC_SQL = f"""
SELECT run_id, coalesce(a.n_positive + a.n_negative, 0) AS n_scored, coalesce(a.auroc, 0) AS auroc,
    coalesce(b.n_positive + b.n_negative, 0) AS n_raw, coalesce(b.auroc, 0) AS auroc_raw
FROM (SELECT DISTINCT run_id FROM scored_images)
LEFT JOIN ({areas_sql("scored_images", "run_id", "probability[1]", "label = 0")}) a USING (run_id)
LEFT JOIN ({areas_sql("scored_images", "run_id", "raw_prediction[2]", "label <> 0")}) b USING (run_id)
"""


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves for plotting and threshold selection.

    Returns one row per distinct probability of class 0, the positive class. No endpoints are added.
    """
    return curves.curve_points(score_label_pairs(spark, data_dir), ["run_id"])


CURVE_POINTS_SQL = curve_sql("scored_images", "run_id", "probability[1]", "label = 0")


def approximate_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUROC and AUPR from fewer than 2,000 thresholds to avoid sorting very large runs.

    Class 0 is the positive class. Class counts are exact; ``auroc`` is accurate to within 0.005 and ``aupr`` to 0.01.
    """
    areas = curves.approximate_curve_areas(
        score_label_pairs(spark, data_dir), ["run_id"], key="image_id"
    )
    return areas.withColumn("n_thresholds", col("n_thresholds").cast("int"))


def _read_scored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_images")
