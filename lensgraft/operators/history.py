"""Reports over the imported run logs and prediction exports of earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from lensgraft.operators.ordering import OrderedGroups
from lensgraft.session import materialize


def build_leaderboard(records_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most accurate runs per ``images_per_class``, breaking ties by shortest training time."""
    window = Window.partitionBy("images_per_class").orderBy(
        desc("accuracy"), "train_seconds", "log_id", "line_no"
    )
    # Spark also applies the rank limit on the map side, so only each task's top rows are shuffled.
    return (
        _drop_incomplete_runs(records_df)
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= top_n)
    )


def summarize_training_time(records_df: DataFrame) -> DataFrame:
    """Aggregate training time (including the exact median) and mean accuracy by per-class cap and search size."""
    group_cols = ["images_per_class", "n_featurizers", "n_classifiers"]
    sizes = {
        "n_featurizers": _array_size_or_zero("featurizers"),
        "n_classifiers": _array_size_or_zero("classifiers"),
    }
    runs_df = materialize(
        _drop_incomplete_runs(records_df)
        .withColumns(sizes)
        .select(*group_cols, "train_seconds", "accuracy")
    )

    seconds = col("train_seconds")
    run_count = col("runs")
    duration_counts = OrderedGroups.cut(
        runs_df, group_cols, "train_seconds"
    ).merge_ties(count("*").alias("runs"), F.sum("accuracy").alias("accuracy"))

    def get_seconds_at(position: Column) -> Column:
        running_count = col("running_runs")
        return F.max(
            when(
                (running_count - run_count < position) & (position <= running_count),
                seconds,
            )
        )

    midpoint = (col("total_runs") + 1) / 2
    return (
        duration_counts.with_running_sums(["runs"])
        .groupBy(*group_cols)
        .agg(
            F.sum(run_count).alias("n_runs"),
            (F.sum(seconds * run_count) / F.sum(run_count)).alias("mean_seconds"),
            (
                (get_seconds_at(floor(midpoint)) + get_seconds_at(ceil(midpoint))) / 2
            ).alias("median_seconds"),
            F.max(seconds).alias("max_seconds"),
            (F.sum("accuracy") / F.sum(run_count)).alias("mean_accuracy"),
        )
    )


def recover_accuracy(counts_df: DataFrame) -> DataFrame:
    """Compute the accuracy of each binary export, using the class-to-index mapping that maximizes it.

    ``counts_df`` holds each export's ``n_lines`` per ``label`` and ``prediction``. On a tie, the class name that
    sorts first maps to 0.
    """
    n_lines = col("n_lines")
    prediction = col("prediction")
    label_counts_df = counts_df.groupBy("export_id", "label").agg(
        F.sum(n_lines).alias("lines"),
        F.sum(when(prediction == 0, n_lines).otherwise(0)).alias("as0"),
        F.sum(when(prediction == 1, n_lines).otherwise(0)).alias("as1"),
    )
    exports_df = label_counts_df.groupBy("export_id").agg(
        count("*").alias("n_names"),
        F.min("label").alias("first"),
        F.max("label").alias("second"),
        F.sum("lines").alias("n_rows"),
        F.sum(col("as0") + col("as1")).alias("n_binary"),
        (min_by("as0", "label") + max_by("as1", "label")).alias("right_in_order"),
    )
    n_rows = col("n_rows")
    n_correct_sorted = col("right_in_order")
    use_sorted_order = 2 * n_correct_sorted >= n_rows
    n_correct = greatest(n_correct_sorted, n_rows - n_correct_sorted)
    return exports_df.filter(
        (col("n_names") == 2) & (col("n_binary") == n_rows)
    ).select(
        "export_id",
        when(use_sorted_order, col("first")).otherwise(col("second")).alias("class0"),
        when(use_sorted_order, col("second")).otherwise(col("first")).alias("class1"),
        "n_rows",
        n_correct.alias("n_correct"),
        (n_correct / n_rows).alias("accuracy"),
    )


def _drop_incomplete_runs(records_df: DataFrame) -> DataFrame:
    return records_df.dropna(subset=["images_per_class", "accuracy", "train_seconds"])


def _array_size_or_zero(column: str) -> Column:
    return coalesce(array_size(column), lit(0))
