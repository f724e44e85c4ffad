"""Select files per class and deterministically assign them to train/test splits and folds."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from lensgraft.functions.numeric import seeded_uniform
from lensgraft.operators.ordering import OrderedGroups
from lensgraft.operators.sizing import join_lookup

DEFAULT_SEED = 1234
DEFAULT_WEIGHTS = (0.8, 0.2)

# Up to this many classes, a selection uses path range predicates that can be pushed down to the scan.
MAX_PUSHED_RANGES = 64
_NO_LIMIT = 2**62


def limit_per_class(
    files: DataFrame,
    count: int | Column,
    class_col: str = "class_name",
    key: str = "path",
) -> DataFrame:
    """Return the first ``count`` rows per class by ``key``, with ``class_position``. A count of 0 means no limit."""
    return OrderedGroups.cut(files, [class_col], key).with_position(
        "class_position", _zero_as_unlimited(count)
    )


def holdout_per_class(
    files: DataFrame,
    offset: int | Column,
    count: int | Column,
    class_col: str = "class_name",
    key: str = "path",
) -> DataFrame:
    """Return ``count`` rows per class after skipping the first ``offset``. A count of 0 returns no rows."""
    ranked = OrderedGroups.cut(files, [class_col], key).with_position(
        "class_position", offset + count
    )
    return ranked.filter(col("class_position") > offset)


def select_files(
    files: DataFrame,
    offset: int = 0,
    count: int | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Select the files at positions ``offset + 1`` to ``offset + count`` of each class, including their contents.

    To avoid shuffling the contents, only the paths are ranked, and ``files`` is then filtered by each class's
    selected path range. If ``count`` is None, all remaining files are selected. If ``files`` has several rows per
    path, pass a ``listing`` with one row per path.
    """
    if offset < 0 or (count is not None and count < 0):
        raise ValueError("The offset and the count of a selection cannot be negative")
    if offset == 0 and count is None:
        return files

    paths = (files if listing is None else listing).select("class_name", "path")
    selected = holdout_per_class(paths, offset, _NO_LIMIT if count is None else count)
    ranges = selected.groupBy("class_name").agg(
        F.min("path").alias("_first"), F.max("path").alias("_last")
    )
    collected_ranges = ranges.take(MAX_PUSHED_RANGES + 1)
    if len(collected_ranges) <= MAX_PUSHED_RANGES:
        predicates = (
            col("path").between(first, last) for _, first, last in collected_ranges
        )
        return files.filter(reduce(operator.or_, predicates, lit(False)))
    joined = join_lookup(files, ranges, ["class_name"], salt_by="path")
    return joined.filter(col("path").between(col("_first"), col("_last"))).select(
        *files.columns
    )


def train_fraction(weights: tuple[float, float]) -> float:
    """Return the training fraction for ``(train, test)`` weights, which need not sum to 1."""
    train, test = weights
    if not (math.isfinite(train + test) and train > 0 and test >= 0):
        raise ValueError(
            f"Split weights must be finite, the first positive and the second not negative: {weights}"
        )
    return train / (train + test)


def split_for_key(key: Column, weights: tuple[float, float], seed: int) -> Column:
    """Assign each key independently to ``train`` or ``test``."""
    return when(seeded_uniform(key, seed) < train_fraction(weights), "train").otherwise(
        "test"
    )


def fold_for_key(key: Column, folds: int, seed: int) -> Column:
    """Assign each key a fold from 0 to ``folds - 1``, independent of its train/test split for the same seed."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
    return floor(seeded_uniform(key, f"fold:{seed}") * folds).cast("int")


def stratified_split(
    df: DataFrame,
    weights: tuple[float, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str = "path",
) -> DataFrame:
    """Add the train/test split as ``side``. The same weights apply to every row, and therefore to every class."""
    return df.withColumn("side", split_for_key(col(key), weights, seed))


def assign_folds(
    df: DataFrame, folds: int, seed: int = DEFAULT_SEED, key: str = "path"
) -> DataFrame:
    """Add ``fold``, the validation fold of each row."""
    return df.withColumn("fold", fold_for_key(col(key), folds, seed))


def plan_dataset(
    files: DataFrame,
    fit_count: int | Column,
    score_count: int | Column,
    weights: tuple[float, float],
    folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each file a ``stage`` and, where applicable, the same ``side`` and ``fold`` that training assigns.

    The first ``fit_count`` files of a class (all of them if it is 0) are in the ``fit`` stage, the next
    ``score_count`` are in ``score``, and the rest are ``unused``.
    """
    path = col("path")
    holdout_position = col("class_position") - _zero_as_unlimited(fit_count)
    stage = when(holdout_position <= 0, "fit").when(
        holdout_position <= score_count, "score"
    )
    return (
        OrderedGroups.cut(files.select("path", "class_name"), ["class_name"], "path")
        .with_position("class_position")
        .select("path", "class_name", stage.otherwise("unused").alias("stage"))
        .withColumn(
            "side", when(col("stage") == "fit", split_for_key(path, weights, seed))
        )
        .withColumn(
            "fold", when(col("side") == "train", fold_for_key(path, folds, seed))
        )
    )


def _zero_as_unlimited(count: int | Column) -> Column:
    return when(lit(count) == 0, _NO_LIMIT).otherwise(count)
