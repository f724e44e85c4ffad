"""ROC and precision-recall curves and their areas, computed for many groups of any size at once.

The input is a table of score-label *pairs*: the group columns, a ``score``, and a ``target`` above 0.5 for positive
rows. Pairs without a target or a finite score are ignored, but areas are still reported for their group.
An area is 0 if there are no positives, and 1 if there are positives but no negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from lensgraft.functions.numeric import constant_array, is_finite, safe_divide
from lensgraft.operators.ordering import OrderedGroups
from lensgraft.operators.sizing import join_lookup
from lensgraft.operators.slices import with_rank_in_array

# Approximate areas use this many quantiles of the positive scores, plus the intervals around them, as bins.
APPROXIMATE_CUTS = 999
MAX_THRESHOLDS = 2 * APPROXIMATE_CUTS + 1


def score_label_pairs(predictions: DataFrame, positive_class: int = 0) -> DataFrame:
    """Return the valid predictions with ``score`` and ``target`` columns for ``positive_class`` (0 or 1)."""
    label = col("label").cast("double")
    pair_cols = {
        "score": get("probability", positive_class),
        "target": label if positive_class else 1 - label,
    }
    return predictions.withColumns(pair_cols).filter(_is_valid_pair())


def curve_points(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one point per group and distinct score, highest first, predicting positive at or above that threshold."""
    counts = _count_by_score(pairs.filter(_is_valid_pair()), group_cols)
    cumulative = counts.with_running_sums(
        ["points", "positives", "negatives"], descending=True
    )
    tp = col("running_positives")
    fp = col("running_negatives")
    return cumulative.select(
        *group_cols,
        col("running_points").alias("step"),
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, col("total_positives")).alias("recall"),
        safe_divide(fp, col("total_negatives")).alias("fpr"),
    )


def area_under_roc(
    pairs: DataFrame, group_cols: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auroc``: the probability a positive outranks a negative.

    Pairwise wins are counted within each slice of a group and then across slices, which is cheaper than building the
    full curve that :func:`curve_areas` needs. Pass ``n_rows`` if the input row count is known.
    """
    positives = col("positives")
    negatives = col("negatives")
    counts = _count_by_score(pairs, group_cols, n_rows)
    negatives_below_in_slice = (
        F.sum(negatives).over(counts.within_part()) - negatives / 2
    )
    win_counts = counts.rows.withColumn("wins", positives * negatives_below_in_slice)
    if counts.is_cut:
        totals = (
            F.sum(name).alias(name) for name in ("positives", "negatives", "wins")
        )
        lower_slice_negatives = coalesce(
            F.sum(negatives).over(counts.earlier_slices()), lit(0.0)
        )
        win_counts = (
            win_counts.groupBy(*counts.parts)
            .agg(*totals)
            .withColumn("wins", col("wins") + positives * lower_slice_negatives)
        )
    return win_counts.groupBy(*group_cols).agg(
        *_class_total_aggs(), _auroc_from_wins(F.sum("wins"))
    )


def curve_areas(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``n_thresholds`` and the exact ``auroc`` and ``aupr`` per group."""
    counts = _count_by_score(pairs, group_cols)
    return _integrate_curves(
        counts.with_running_sums(["positives", "negatives"], descending=True),
        group_cols,
    )


def approximate_curve_areas(
    pairs: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Approximate :func:`curve_areas` with up to ``MAX_THRESHOLDS`` thresholds per group to avoid sorting large groups.

    A large group's scores are binned at quantiles of its *positive* scores, with a dedicated bin for each quantile.
    Bin counts are exact; only the order within the intervals between quantiles is lost. Each interval holds about 0.1%
    of the positives, which bounds the error of both areas even with heavy ties or rare positives. Small groups are
    exact. One pass builds the quantile sketches and another counts. ``key`` identifies a row within its group.
    """
    score = col("score")
    is_positive = col("target") > 0.5
    pairs = pairs.filter(_is_valid_pair()).select(*group_cols, key, "score", "target")

    fractions = constant_array(
        [i / (APPROXIMATE_CUTS - 1) for i in range(APPROXIMATE_CUTS)], "double"
    )
    quantiles = percentile_approx(
        when(is_positive, score), fractions, 5 * APPROXIMATE_CUTS
    )
    bin_edges = (
        pairs.groupBy(*group_cols)
        .agg(
            count("*").alias("_size"),
            coalesce(quantiles, array(F.max(score))).alias("_cuts"),
        )
        .filter(col("_size") > MAX_THRESHOLDS)
        .drop("_size")
    )

    with_edges = join_lookup(pairs, bin_edges, group_cols, "left", salt_by=key)
    ranked = with_rank_in_array(with_edges, "score", "_cuts", APPROXIMATE_CUTS, "_rank")
    is_on_edge = get("_cuts", col("_rank") - 1).eqNullSafe(score)
    bin_number = 2 * col("_rank") - is_on_edge.cast("int")
    counts = ranked.groupBy(
        *group_cols, coalesce(bin_number, score).alias("score")
    ).agg(*_label_count_aggs(is_positive))

    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(score.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": F.sum(name).over(running_window)
        for name in ("positives", "negatives")
    }
    return _integrate_curves(counts.withColumns(running_sums), group_cols)


def _is_valid_pair() -> Column:
    return col("target").isNotNull() & is_finite(col("score"))


def _label_count_aggs(is_positive: Column) -> list[Column]:
    return [
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    ]


def _count_by_score(
    pairs: DataFrame, group_cols: Sequence[str], n_rows: int | None = None
) -> OrderedGroups:
    """Count positives and negatives per group and distinct score. Ties are aggregated before sorting."""
    is_valid = _is_valid_pair()
    cleaned = pairs.select(
        *group_cols,
        when(is_valid, col("score")).otherwise(0.0).alias("score"),
        when(is_valid, col("target") > 0.5).alias("positive"),
    )
    groups = OrderedGroups.cut(cleaned, group_cols, "score", n_rows)
    return groups.merge_ties(
        lit(1).alias("points"), *_label_count_aggs(col("positive"))
    )


def _class_total_aggs() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def _auroc_from_wins(wins: Column) -> Column:
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        when(positives == 0, 0.0)
        .when(negatives == 0, 1.0)
        .otherwise(wins / positives / negatives)
        .alias("auroc")
    )


def _integrate_curves(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUROC and AUPR from each point's own and cumulative counts, which also determine the previous point."""
    positives = col("positives")
    negatives = col("negatives")
    tp = col("running_positives")
    fp = col("running_negatives")
    precision = safe_divide(tp, tp + fp)
    # The precision-recall curve starts at the precision of its first point.
    prev_precision = coalesce(
        try_divide(tp - positives, tp + fp - positives - negatives), precision
    )
    return points.groupBy(*group_cols).agg(
        *_class_total_aggs(),
        count_if(positives + negatives > 0).alias("n_thresholds"),
        _auroc_from_wins(F.sum(negatives * (tp - positives / 2))),
        safe_divide(
            F.sum(positives * (precision + prev_precision) / 2), F.sum(positives)
        ).alias("aupr"),
    )
