"""Tests for choosing join strategies and partition counts based on input size."""

import re

import pytest

from lensgraft.operators import sizing
from tests.support.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    return spark.range(300).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 50, 7)) as key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(20).selectExpr("id as key", "string(id) as name")


def test_lookup_is_broadcast_when_measured_size_is_small(rows, lookup, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_PARTITION_BYTES", -1)
    joined_df = sizing.join_lookup(rows, lookup, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(lookup, "key").collect())


def test_spread_repartitions_only_small_compute_heavy_inputs(spark):
    small_df = spark.range(10_000, numPartitions=1)
    huge_df = spark.range(10**12)
    assert (
        sizing.spread(small_df, bytes_per_task=1).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert sizing.spread(small_df, bytes_per_task=1 << 20) is small_df
    assert sizing.spread(huge_df, bytes_per_task=1) is huge_df


def test_balance_repartitions_only_inputs_with_few_splits_and_long_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    few_splits_df = spark.range(cores * 2 * 10**7)
    huge_df = spark.range(10**13)
    assert (
        f"RoundRobinPartitioning({cores * sizing.TASKS_PER_CORE})"
        in get_physical_plan(sizing.balance(few_splits_df, 1000))
    )
    assert sizing.balance(few_splits_df, bytes_per_task=1 << 20) is few_splits_df
    assert sizing.balance(huge_df, bytes_per_task=1000) is huge_df
