"""Tests for model selection queries, checking parameter grids and held-out metrics."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from lensgraft.queries import training
from tests.support import plain
from tests.support.compare import assert_columns, collect_dicts

FAMILIES = ("LogisticRegression", "RandomForest", "DecisionTree", "LinearSVC")
TUNED_COLUMNS = "n_images bigint, min_auroc double, mean_auroc double, max_auroc double, is_best boolean"


def count_shared_examples(tables, networks):
    example_sets = (
        {(image_id, label) for image_id, (label, _) in tables.examples(name).items()}
        for name in networks
    )
    return len(set.intersection(*example_sets))


def assert_best_is_first_max(rows):
    best_candidate = max(rows, key=lambda row: (row["mean_auroc"], -row["candidate"]))[
        "candidate"
    ]
    assert all(row["is_best"] == (row["candidate"] == best_candidate) for row in rows)


def assert_tuned(result, param_grid, n_images, floors):
    rows = collect_dicts(result.orderBy("candidate"))
    expected_candidates = list(enumerate(itertools.product(*param_grid.values())))
    assert [
        (row["candidate"], tuple(row[name] for name in param_grid)) for row in rows
    ] == expected_candidates
    for row in rows:
        assert row["n_images"] == n_images
        assert row["min_auroc"] <= row["mean_auroc"] <= row["max_auroc"]
        assert row["mean_auroc"] >= floors[n_images >= 5000]
    assert_best_is_first_max(rows)


def test_tune_logistic_regression(spark, sample):
    result = training.tune_logistic_regression(spark, sample.folder)
    assert_columns(
        result,
        f"candidate int, max_iter int, reg_param double, elastic_net double, {TUNED_COLUMNS}",
    )
    param_grid = {
        "max_iter": (10, 20),
        "reg_param": (0.01, 0.1),
        "elastic_net": (0, 0.5),
    }
    assert_tuned(
        result, param_grid, len(sample.examples("grainnet")), floors=(0.87, 0.9)
    )


def test_tune_random_forest(spark, sample):
    result = training.tune_random_forest(spark, sample.folder)
    assert_columns(
        result, f"candidate int, network string, num_trees int, {TUNED_COLUMNS}"
    )
    param_grid = {"network": ("edgenet", "grainnet"), "num_trees": (5, 7, 10)}
    assert_tuned(
        result,
        param_grid,
        count_shared_examples(sample, param_grid["network"]),
        floors=(0.88, 0.92),
    )


def test_tune_linear_svc(spark, sample):
    result = training.tune_linear_svc(spark, sample.folder)
    assert_columns(
        result,
        f"candidate int, network string, max_iter int, reg_param double, {TUNED_COLUMNS}",
    )
    param_grid = {
        "network": ("edgenet", "grainnet"),
        "max_iter": (10, 20),
        "reg_param": (0.01, 0.1),
    }
    assert_tuned(
        result,
        param_grid,
        count_shared_examples(sample, param_grid["network"]),
        floors=(0.87, 0.9),
    )


def assert_shared_folds(rows, n_candidates, n_images):
    assert [(row["candidate"], row["fold"]) for row in rows] == list(
        itertools.product(range(n_candidates), range(3))
    )
    fold_sizes = {(row["fold"], row["n_validation"]) for row in rows}
    assert len(fold_sizes) == 3 and sum(size for _, size in fold_sizes) == n_images
    assert {row["n_images"] for row in rows} == {n_images}


def test_cross_validate_families(spark, sample):
    result = training.cross_validate_families(spark, sample.folder)
    assert_columns(
        result,
        """candidate int, fold int, network string, family string, n_images bigint, n_validation bigint,
        auroc double, mean_auroc double, is_best boolean""",
    )
    rows = collect_dicts(result.orderBy("candidate", "fold"))
    networks = ("edgenet", "ridgenet")
    assert_shared_folds(rows, 8, count_shared_examples(sample, networks))
    assert_best_is_first_max(rows)
    for candidate, (family, network) in enumerate(
        itertools.product(FAMILIES, networks)
    ):
        candidate_rows = rows[3 * candidate : 3 * candidate + 3]
        mean_auroc = np.mean([row["auroc"] for row in candidate_rows])
        for row in candidate_rows:
            assert (row["family"], row["network"], row["mean_auroc"]) == (
                family,
                network,
                pytest.approx(mean_auroc),
            )
        assert mean_auroc >= 0.88 or family == "DecisionTree"


def test_resume_model_search(spark, sample):
    result = training.resume_model_search(spark, sample.folder)
    assert_columns(
        result,
        "candidate int, fold int, family string, attempt int, n_images bigint, n_validation bigint, auroc double",
    )
    rows = collect_dicts(result.orderBy("candidate", "fold"))
    assert_shared_folds(rows, 3, len(sample.examples("grainnet")))
    assert [row["attempt"] for row in rows] == [1, 2, 2] * 3
    assert [row["family"] for row in rows] == ["LogisticRegression"] * 6 + [
        "DecisionTree"
    ] * 3
    assert min(row["auroc"] for row in rows[:6]) >= 0.85


@pytest.mark.parametrize(
    "query, networks, n_candidates",
    [
        (training.train_best_model, ("edgenet", "grainnet"), 10),
        (training.train_from_feature_table, ("edgenet", "grainnet", "ridgenet"), 3),
    ],
)
def test_training_job_reports_counts_and_metrics(
    spark, sample, query, networks, n_candidates
):
    result = query(spark, sample.folder)
    assert_columns(
        result,
        """n_class0 bigint, n_class1 bigint, n_rejected bigint, n_candidates int, n_test bigint,
        best_network string, best_family string, cv_auroc double, accuracy double, precision double,
        recall double, f1 double, aupr double, auroc double""",
    )
    (run,) = result.collect()
    class_counts = Counter(map(plain.class_of, sample.pictures))
    assert [run.n_class0, run.n_class1] == [
        class_counts[name] for name in sorted(class_counts)
    ]
    n_rejected = (
        len(sample.class_files) - class_counts.total()
        if query is training.train_best_model
        else None
    )
    assert (run.n_rejected, run.n_candidates) == (n_rejected, n_candidates)
    assert abs(run.n_test - 0.2 * class_counts.total()) <= 2 * math.sqrt(
        class_counts.total()
    )
    assert run.best_network in networks and run.best_family in FAMILIES
    assert (
        run.accuracy >= (0.84 if class_counts.total() >= 5000 else 0.75)
        and run.cv_auroc >= 0.85
    )
    assert run.f1 == pytest.approx(
        2 * run.precision * run.recall / (run.precision + run.recall)
    )
    assert (
        (run.aupr, run.auroc) == (0, 0)
        if run.best_family == "LinearSVC"
        else min(run.aupr, run.auroc) > 0.8
    )


def test_train_then_score(spark, sample):
    result = training.train_then_score(spark, sample.folder)
    assert_columns(
        result,
        "path string, label string, model_name string, prediction double, predicted_class string",
    )
    n_files = len(sample.class_files)
    rows = result.collect()
    holdout = sample.pictures.keys() & plain.class_slice(
        sample.class_files, math.ceil(n_files / 4), n_files
    )
    assert sorted((row.path, row.label) for row in rows) == sorted(
        (path, plain.class_of(path)) for path in holdout
    )
    assert {row.model_name for row in rows} in (
        {"ridgenet_LogisticRegression"},
        {"ridgenet_DecisionTree"},
    )

    classes = sorted(set(map(plain.class_of, sample.class_files)))
    assert all(row.predicted_class == classes[int(row.prediction)] for row in rows)
    assert np.mean([row.predicted_class == row.label for row in rows]) >= (
        0.84 if n_files >= 5000 else 0.75
    )
