"""Tests for metrics and areas under the ROC and PR curves, against a worked example, brute force and MLlib."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from lensgraft.operators import curves
from tests.support.scores import edge_case_runs


def create_pairs_df(spark, runs):
    records = [
        {"run": name, "key": key, "score": score, "target": float(is_positive)}
        for name, pairs in runs.items()
        for key, (score, is_positive) in enumerate(pairs)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.fixture
def worked_example(spark):
    labels = [0, 0, 1, 0, 1, 0, 1, 1, 1, 1]
    class0_scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.3, 0.2, 0.1]
    rows = [
        (1, label, [score, 1 - score], float(score < 0.5))
        for label, score in zip(labels, class0_scores)
    ]
    return spark.createDataFrame(
        rows, "run int, label int, probability array<double>, prediction double"
    )


@pytest.mark.parametrize("positive, aupr", [(0, 0.793750), (1, 0.917857)])
def test_positive_class_affects_aupr_but_not_auroc(worked_example, positive, aupr):
    areas = curves.curve_areas(
        curves.score_label_pairs(worked_example, positive), ["run"]
    ).first()
    assert (areas.auroc, areas.aupr) == pytest.approx((0.854167, aupr), abs=1e-6)


def test_exact_curve_areas_match_mllib(spark):
    # MLlib does not treat -0.0 and 0.0 as tied, so normalize to 0.0 here; the brute-force comparison covers both.
    pairs_df = create_pairs_df(
        spark,
        {
            "tied": [
                (score + 0.0, is_positive)
                for score, is_positive in edge_case_runs(400)["few values"]
            ]
        },
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", numBins=0
    )
    expected = [
        evaluator.setMetricName(name).evaluate(pairs_df)
        for name in ("areaUnderROC", "areaUnderPR")
    ]
    assert list(
        curves.curve_areas(pairs_df, ["run"]).select("auroc", "aupr").first()
    ) == pytest.approx(expected)
