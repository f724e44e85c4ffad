"""Tests for per-class sampling, train/test splits and fold assignment."""

import math
from collections import Counter

import pytest

from lensgraft.operators import sampling
from lensgraft.operators.manifest import label_by_name
from lensgraft.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.corpora import create_image_files_df

# When ordered by path, class "a b" sorts before "a", and "a0" sorts immediately after "a".
PATHS = ["a/9", "a/10", "a/B", "a/a", "a/é", "a b/1", "a b/2", "a b/3", "a0/1"]


@pytest.fixture
def files(spark):
    return label_by_name(create_image_files_df(spark, dict.fromkeys(PATHS, b"")))


def collect_paths(df):
    return sorted(row.path for row in df.collect())


@pytest.mark.parametrize("count, taken", [(2, 2), (0, 9), (9, 9)])
def test_limit_per_class_treats_zero_as_unlimited(files, count, taken):
    assert collect_paths(sampling.limit_per_class(files, count)) == sorted(
        plain.class_slice(PATHS, 0, taken)
    )


def test_select_files_pushes_down_filter_without_shuffle(spark, sample):
    plan = get_physical_plan(
        sampling.select_files(
            label_by_name(read_table(spark, sample.folder, "image_files")), 5, 10
        )
    )
    assert "Exchange" not in plan and "GreaterThanOrEqual(path" in plan


def test_splits_and_folds_are_balanced_independent_and_stable_across_partitioning(
    spark,
):
    def assign_splits_and_folds(df, seed=1234):
        return sampling.assign_folds(
            sampling.stratified_split(df, (3, 1), seed), 4, seed
        )

    df = spark.range(8000).selectExpr("concat('class/', id) as path")
    expected = assign_splits_and_folds(df).collect()
    assert_same_rows(
        assign_splits_and_folds(
            df.repartition(3).sortWithinPartitions("path", ascending=False)
        ),
        expected,
    )
    assert assign_splits_and_folds(df, seed=1).collect() != expected

    counts = Counter((row.side, row.fold) for row in expected)
    assert len(counts) == 8
    for (split, _), count in counts.items():
        expected_count = 1500 if split == "train" else 500
        assert abs(count - expected_count) < 4 * math.sqrt(expected_count)


@pytest.mark.parametrize("weights", [(0, 1), (1, -1), (math.nan, 1), (math.inf, 1)])
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="weights"):
        sampling.train_fraction(weights)
