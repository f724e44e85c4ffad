"""Tests that approximate queries stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from lensgraft.queries import evaluation, features
from tests.support import plain
from tests.support.compare import assert_columns, collect_dicts


@pytest.fixture
def pairs_by_run(tables):
    runs = defaultdict(list)
    for row in tables.rows("scored_images"):
        if (
            row["label"] is not None
            and row["probability"]
            and plain.is_finite(row["probability"][0])
        ):
            runs[row["run_id"]].append((row["probability"][0], row["label"] == 0))
    return runs


def assert_close_to_exact(result, pairs_by_run, **tolerances):
    rows = collect_dicts(result)
    assert sorted(row["run_id"] for row in rows) == sorted(pairs_by_run)
    for row in rows:
        pairs = pairs_by_run[row["run_id"]]
        n_positive = sum(is_positive for _, is_positive in pairs)
        assert (row["n_positive"], row["n_negative"]) == (
            n_positive,
            len(pairs) - n_positive,
        )
        for metric, tolerance in tolerances.items():
            assert abs(row[metric] - getattr(plain, metric)(pairs)) <= (
                tolerance if 0 < n_positive < len(pairs) else 0
            )


def test_approximate_curve_areas(spark, tables, pairs_by_run):
    result = evaluation.approximate_curve_areas(spark, tables.folder)
    assert_columns(
        result,
        "run_id bigint, n_positive bigint, n_negative bigint, n_thresholds int, auroc double, aupr double",
    )
    assert_close_to_exact(result, pairs_by_run, auroc=0.005, aupr=0.01)
    assert result.filter("n_thresholds not between 1 and 2000").isEmpty()


def test_feature_quantiles(spark, tables):
    result = features.feature_quantiles(spark, tables.folder)
    assert_columns(
        result, "network string, feature int, cut int, n_images bigint, value double"
    )
    rows_by_key = {
        (row["network"], row["feature"], row["cut"]): row
        for row in collect_dicts(result)
    }

    for network in tables.networks:
        for feature, values in enumerate(
            np.array([vector for _, vector in tables.vectors(network).values()]).T
        ):
            quantile_rows = [
                rows_by_key.pop((network, feature, cut)) for cut in range(1, 32)
            ]
            assert quantile_rows == sorted(quantile_rows, key=lambda row: row["value"])
            for row in quantile_rows:
                quantile, n = row["cut"] / 32, len(values)
                assert row["n_images"] == n and row["value"] in values
                assert np.sum(values < row["value"]) <= (quantile + 0.005) * n + 1
                assert np.sum(values <= row["value"]) >= (quantile - 0.005) * n - 1
    assert not rows_by_key
