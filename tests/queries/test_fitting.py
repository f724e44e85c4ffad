"""Tests for queries that fit a single classifier, checking held-out metrics and model-specific invariants."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lensgraft.operators.regularization import regularization_path
from lensgraft.queries import fitting
from lensgraft.session import create_small_df
from tests.support import plain
from tests.support.compare import assert_columns, collect_dicts


def collect_and_check_predictions(result, examples, score_col, threshold):
    """Collect predictions, checking the schema, labels, decision threshold and 80/20 train/test split."""
    assert_columns(
        result,
        f"image_id bigint, label int, side string, {score_col} double, prediction double",
    )
    rows = collect_dicts(result)
    labels = [(image_id, label) for image_id, (label, _) in examples.items()]
    assert sorted((row["image_id"], row["label"]) for row in rows) == sorted(labels)
    assert all(row["prediction"] == (row[score_col] > threshold) for row in rows)
    for label in (0, 1):
        splits = [row["side"] for row in rows if row["label"] == label]
        assert abs(splits.count("train") - 0.8 * len(splits)) <= 2 * math.sqrt(
            len(splits)
        )
    return rows


def held_out_accuracy(rows):
    return np.mean(
        [row["prediction"] == row["label"] for row in rows if row["side"] == "test"]
    )


def held_out_auroc(rows, score_col):
    return plain.auroc(
        (row[score_col], row["label"] == 1) for row in rows if row["side"] == "test"
    )


def assert_linear(rows, examples, values):
    design = np.array([[1, *examples[row["image_id"]][1]] for row in rows])
    assert design @ np.linalg.lstsq(design, values)[0] == pytest.approx(
        values, abs=1e-5
    )


def test_fit_logistic_regression(spark, sample):
    examples = sample.examples("ridgenet")
    rows = collect_and_check_predictions(
        fitting.fit_logistic_regression(spark, sample.folder),
        examples,
        "probability1",
        0.5,
    )
    min_accuracy, min_auroc = (0.84, 0.91) if len(rows) >= 5000 else (0.75, 0.85)
    assert (
        held_out_accuracy(rows) >= min_accuracy
        and held_out_auroc(rows, "probability1") >= min_auroc
    )
    assert_linear(
        rows,
        examples,
        [math.log(row["probability1"] / (1 - row["probability1"])) for row in rows],
    )


def test_fit_linear_svc(spark, sample):
    examples = sample.examples("grainnet")
    rows = collect_and_check_predictions(
        fitting.fit_linear_svc(spark, sample.folder), examples, "margin", 0
    )
    min_accuracy, min_auroc = (0.84, 0.91) if len(rows) >= 5000 else (0.75, 0.85)
    assert (
        held_out_accuracy(rows) >= min_accuracy
        and held_out_auroc(rows, "margin") >= min_auroc
    )
    assert_linear(rows, examples, [row["margin"] for row in rows])


def test_fit_random_forest(spark, sample):
    result = fitting.fit_random_forest(spark, sample.folder)
    rows = collect_and_check_predictions(
        result, sample.examples("ridgenet"), "probability1", 0.5
    )
    min_accuracy, min_auroc = (0.89, 0.92) if len(rows) >= 5000 else (0.8, 0.85)
    assert (
        held_out_accuracy(rows) >= min_accuracy
        and held_out_auroc(rows, "probability1") >= min_auroc
    )


def test_fit_decision_tree(spark, sample):
    result = fitting.fit_decision_tree(spark, sample.folder)
    rows = collect_and_check_predictions(
        result, sample.examples("edgenet"), "probability1", 0.5
    )
    assert held_out_accuracy(rows) >= (0.88 if len(rows) >= 5000 else 0.8)

    labels_by_leaf = defaultdict(list)
    for row in rows:
        labels_by_leaf[row["probability1"]] += (
            [row["label"]] if row["side"] == "train" else []
        )
    assert len(labels_by_leaf) <= 32
    assert list(labels_by_leaf) == pytest.approx(
        [np.mean(labels) for labels in labels_by_leaf.values()]
    )


def test_fit_many_classes(spark, sample):
    result = fitting.fit_many_classes(spark, sample.folder)
    assert_columns(
        result,
        """image_id bigint, class_name string, label int, side string, prediction double, predicted_class string,
        confidence double""",
    )
    class_by_image = {
        row["image_id"]: row["class_name"]
        for row, _ in sample.sound_images
        if row["class_name"] is not None
    }
    classes = sorted(set(class_by_image.values()))
    rows = collect_dicts(result)
    assert sorted((row["image_id"], row["class_name"]) for row in rows) == sorted(
        class_by_image.items()
    )
    for row in rows:
        assert (classes[row["label"]], classes[int(row["prediction"])]) == (
            row["class_name"],
            row["predicted_class"],
        )
        assert 1 / len(classes) <= row["confidence"] <= 1
    assert held_out_accuracy(rows) >= (0.77 if len(rows) >= 2500 else 0.6)


def standardize_examples(examples):
    """Return -1/+1 labels, features, their standard deviations, and a standardized design matrix (intercept first)."""
    signs = np.array([2 * label - 1 for label, _ in examples.values()])
    vectors = np.array([vector for _, vector in examples.values()])
    stddev = np.where(np.ptp(vectors, axis=0) > 0, vectors.std(axis=0, ddof=1), 0)
    standardized = (vectors - vectors.mean(axis=0)) / np.where(
        stddev > 0, stddev, np.inf
    )
    return signs, vectors, stddev, np.column_stack([np.ones(len(signs)), standardized])


def penalty(weights, reg_param, l1_ratio):
    return reg_param * (
        l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) / 2 * np.square(weights).sum()
    )


def logistic_loss(agreement):
    return np.logaddexp(0, -agreement)


def hinge_loss(agreement):
    return np.maximum(1 - agreement, 0)


def min_logistic_objective(examples, reg_param, l1_ratio):
    """Approximate the minimum logistic objective using accelerated proximal gradient descent."""
    signs, _, _, design = standardize_examples(examples)
    signed_design = design * signs[:, None]
    step_size = 4 * len(signs) / np.linalg.norm(design, 2) ** 2
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(4000):
        loss_gradients = (np.tanh(signed_design @ lookahead / 2) - 1) / 2
        new_weights = lookahead - step_size * signed_design.T @ loss_gradients / len(
            signs
        )
        thresholded = np.sign(new_weights[1:]) * np.maximum(
            np.abs(new_weights[1:]) - step_size * reg_param * l1_ratio, 0
        )
        new_weights[1:] = thresholded / (1 + step_size * reg_param * (1 - l1_ratio))
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return logistic_loss(signed_design @ weights).mean() + penalty(
        weights[1:], reg_param, l1_ratio
    )


def hinge_objective_lower_bound(examples, reg_param):
    """Return the SVM dual objective, a lower bound on the primal, using sequential minimal optimization (SMO)."""
    signs, _, _, design = standardize_examples(examples)
    vectors = design[:, 1:]
    signed_bounds = signs / (reg_param * len(signs))
    lower = np.minimum(signed_bounds, 0)
    upper = np.maximum(signed_bounds, 0)
    multipliers = np.zeros(len(signs))
    weights = np.zeros(vectors.shape[1])
    for _ in range(200_000):
        errors = signs - vectors @ weights
        i_up = np.where(multipliers < upper - 1e-12, errors, -np.inf).argmax()
        i_low = np.where(multipliers > lower + 1e-12, errors, np.inf).argmin()
        if errors[i_up] - errors[i_low] < 1e-4:
            break
        direction = vectors[i_up] - vectors[i_low]
        unclipped_step = (errors[i_up] - errors[i_low]) / max(
            direction @ direction, 1e-12
        )
        step_size = min(
            unclipped_step,
            upper[i_up] - multipliers[i_up],
            multipliers[i_low] - lower[i_low],
        )
        multipliers[[i_up, i_low]] += [step_size, -step_size]
        weights += step_size * direction
    return reg_param * (multipliers @ signs - weights @ weights / 2)


def collect_and_check_objectives(result, examples, loss_fn, penalties):
    """Return each setting's objective recomputed from its coefficients, checking it against the reported value."""
    signs, vectors, stddev, _ = standardize_examples(examples)
    rows = collect_dicts(result.orderBy("feature"))
    objectives = []
    for setting, (reg_param, l1_ratio) in enumerate(penalties):
        setting_rows = [row for row in rows if row["setting"] == setting]
        assert [row["feature"] for row in setting_rows] == list(range(-1, len(stddev)))
        intercept, *coefficients = (row["coefficient"] for row in setting_rows)
        assert not np.array(coefficients)[stddev == 0].any()
        mean_loss = loss_fn(signs * (vectors @ coefficients + intercept)).mean()
        objectives.append(
            mean_loss + penalty(coefficients * stddev, reg_param, l1_ratio)
        )
        for row in setting_rows:
            assert (row["reg_param"], row.get("elastic_net", 0), row["n_images"]) == (
                reg_param,
                l1_ratio,
                len(signs),
            )
            assert row["objective"] == pytest.approx(objectives[-1], rel=1e-9)
    return objectives


def test_logistic_regularization_path(spark, sample):
    result = fitting.logistic_regularization_path(spark, sample.folder)
    assert_columns(
        result,
        """setting int, feature int, reg_param double, elastic_net double, n_images bigint, coefficient double,
        objective double""",
    )
    examples = sample.examples("grainnet")
    penalties = [(0.01, 0), (0.01, 0.5), (0.1, 0), (0.1, 0.5)]
    minima = [min_logistic_objective(examples, *params) for params in penalties]
    assert collect_and_check_objectives(
        result, examples, logistic_loss, penalties
    ) == pytest.approx(minima, rel=1e-7)


def test_linear_svc_regularization_path(spark, sample):
    result = fitting.linear_svc_regularization_path(spark, sample.folder)
    assert_columns(
        result,
        "setting int, feature int, reg_param double, n_images bigint, coefficient double, objective double",
    )
    examples = sample.examples("edgenet")
    penalties = [(0.01, 0), (0.055, 0), (0.1, 0)]
    lower_bounds = [
        hinge_objective_lower_bound(examples, reg_param) for reg_param, _ in penalties
    ]
    assert collect_and_check_objectives(
        result, examples, hinge_loss, penalties
    ) == pytest.approx(lower_bounds, rel=0.002)


@pytest.mark.parametrize(
    "size, separable", [(30, False), (40, False), (90, False), (30, True)]
)
def test_hinge_objective_converges_on_small_datasets(spark, sample, size, separable):
    subset = random.Random(size).sample(
        sorted(sample.examples("edgenet").items()), size
    )
    examples = {
        image_id: (label, [*vector, 7.0, float(label * separable)])
        for image_id, (label, vector) in subset
    }
    records = (
        {"label": label, "features": vector} for label, vector in examples.values()
    )
    df = create_small_df(spark, records, "label int, features array<float>").coalesce(1)
    result = regularization_path(df, "LinearSVC", [{"reg_param": 0.01}]).drop(
        "elastic_net"
    )
    lower_bound = hinge_objective_lower_bound(examples, 0.01)
    assert collect_and_check_objectives(
        result, examples, hinge_loss, [(0.01, 0)]
    ) == pytest.approx([lower_bound], rel=0.005)


def test_learning_curve_by_cap(spark, sample):
    result = fitting.learning_curve_by_cap(spark, sample.folder)
    assert_columns(
        result,
        """step int, images_per_class bigint, n_class0 bigint, n_class1 bigint, n_test bigint, accuracy double,
        auroc double, train_seconds double""",
    )
    class_counts = Counter(label for label, _ in sample.examples("ridgenet").values())
    caps = [
        math.ceil(class_counts.total() / 16),
        math.ceil(class_counts.total() / 4),
        0,
    ]
    for row, cap in zip(collect_dicts(result.orderBy("step")), caps, strict=True):
        capped_counts = [min(class_counts[label], cap or math.inf) for label in (0, 1)]
        assert [row["images_per_class"], row["n_class0"], row["n_class1"]] == [
            cap,
            *capped_counts,
        ]
        assert abs(row["n_test"] - 0.2 * sum(capped_counts)) <= 2 * math.sqrt(
            sum(capped_counts)
        )
        assert row["accuracy"] >= (
            0.83
            if sum(capped_counts) >= 4000
            else 0.75 if sum(capped_counts) >= 800 else 0.5
        )
        assert row["auroc"] > 0.7 and row["train_seconds"] > 0


def test_save_and_load_models(spark, sample):
    result = fitting.save_and_load_models(spark, sample.folder)
    assert_columns(
        result,
        "model_name string, network string, family string, n_images bigint, n_changed bigint, accuracy double",
    )
    families = ("DecisionTree", "LinearSVC", "LogisticRegression", "RandomForest")
    for (*summary, accuracy), family in zip(
        sorted(result.collect()), families, strict=True
    ):
        assert summary == [
            f"edgenet_{family}",
            "edgenet",
            family,
            len(sample.examples("edgenet")),
            0,
        ]
        assert accuracy >= 0.8
