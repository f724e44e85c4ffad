"""Cross-validated hyperparameter searches on feature vectors, and the training job on images."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_entries, sort_array

from lensgraft.operators.candidates import Range, SearchSpace, list_candidates
from lensgraft.operators.featurize import Featurizer, Inference
from lensgraft.operators.manifest import label_by_name
from lensgraft.operators.metrics import RATIOS
from lensgraft.operators.models import Model
from lensgraft.operators.search import CrossValidation, SearchResult, stage_folds
from lensgraft.plans.features import build_feature_table
from lensgraft.plans.scoring import ScoringOutputs, score_holdout
from lensgraft.plans.training import (
    TrainingOutputs,
    TrainingSettings,
    run_experiment,
    run_experiment_on_features,
)
from lensgraft.queries.fitting import (
    CLASS_LABELS,
    KEY,
    FAST_LINEAR_PARAMS,
    read_optional_network,
    read_examples,
)
from lensgraft.session import new_scratch_dir
from lensgraft.sources.model_store import save_model
from lensgraft.sources.networks import NetworkTable, read_backbones, read_networks
from lensgraft.sources.tables import read_table

_LINEAR_RANGES = {"max_iter": Range(10, 20, 2), "reg_param": Range(0.01, 0.1, 2)}


def train_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all four model families on two networks and return one row with counts, best model and test metrics.

    Ten candidates are ranked by 3-fold cross-validation on the training set. The best one is refitted, saved and
    recorded before it is evaluated on the test set.
    """
    networks = read_networks(
        read_table(spark, data_dir, "networks"), ["edgenet", "grainnet"]
    )
    search_space = {
        "LogisticRegression": {"max_iter": 20, "reg_param": Range(0.01, 0.1, 2)},
        "RandomForest": {"num_trees": 10},
        "DecisionTree": {},
        "LinearSVC": FAST_LINEAR_PARAMS,
    }
    return _train_and_summarize(
        read_table(spark, data_dir, "image_files"),
        networks,
        TrainingSettings(search_space),
    )


def train_with_pretrained_backbones(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    inference: Inference = Inference(),
) -> DataFrame:
    """Train logistic regression and a random forest on the five ONNX backbones in ``model_folder``."""
    backbones = read_backbones(spark, model_folder, inference=inference)
    settings = TrainingSettings(
        {"LogisticRegression": FAST_LINEAR_PARAMS, "RandomForest": {"num_trees": 10}},
        folds=2,
    )
    return _train_and_summarize(
        read_table(spark, data_dir, "image_files"), backbones, settings
    )


def _train_and_summarize(
    files: DataFrame, featurizers: Sequence[Featurizer], settings: TrainingSettings
) -> DataFrame:
    """Run the training job and return the summary columns of its saved run record."""
    spark = files.sparkSession
    outputs = TrainingOutputs.under(new_scratch_dir(spark, "training"))
    return _select_summary_columns(
        run_experiment(spark, files, featurizers, settings, outputs).record
    )


def train_from_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute every network's features, then use them to select the best network for logistic regression."""
    networks = NetworkTable(read_table(spark, data_dir, "networks"))
    run_dir = new_scratch_dir(spark, "training")
    vectors = build_feature_table(
        read_table(spark, data_dir, "image_files"),
        networks.batches(),
        f"{run_dir}/features",
    )
    settings = TrainingSettings({"LogisticRegression": FAST_LINEAR_PARAMS}, folds=2)
    return _select_summary_columns(
        run_experiment_on_features(
            vectors, networks, settings, TrainingOutputs.under(run_dir)
        ).record
    )


def train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first files of each class, then score the holdout files using only the saved model directory.

    Each class is capped at a quarter of the corpus's total file count. Training selects between logistic regression
    and a decision tree on ridgenet features.
    """
    files = read_table(spark, data_dir, "image_files")
    run_dir = new_scratch_dir(spark, "train-then-score")
    n_files = label_by_name(files).count()
    max_per_class = math.ceil(n_files / 4)

    networks = read_networks(read_table(spark, data_dir, "networks"), ["ridgenet"])
    settings = TrainingSettings(
        {"LogisticRegression": FAST_LINEAR_PARAMS, "DecisionTree": {}},
        max_per_class,
        folds=2,
    )
    model_path = run_experiment(
        spark, files, networks, settings, TrainingOutputs.under(run_dir)
    ).model_path

    result = score_holdout(
        spark, files, model_path, max_per_class, n_files, ScoringOutputs.under(run_dir)
    )
    model_name = lit(result.model_name).alias("model_name")
    return result.predictions.select(
        "path", "label", model_name, "prediction", "predicted_class"
    )


def cross_validate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all four families on two networks, refit and save the best model, and return per-fold scores.

    All candidates use the same folds and images: those that have a vector with the same label for both networks.
    """
    search_space = {
        "LogisticRegression": FAST_LINEAR_PARAMS,
        "RandomForest": {"num_trees": 10},
        "DecisionTree": {},
        "LinearSVC": FAST_LINEAR_PARAMS,
    }
    result = _build_cross_validation(
        spark, data_dir, ["edgenet", "ridgenet"], search_space, folds=3
    ).run()
    _save_best_model(spark, data_dir, result)
    score_cols = ("n_images", "n_validation", "auroc", "mean_auroc", "is_best")
    return result.report().select(
        "candidate", "fold", col("featurizer").alias("network"), "family", *score_cols
    )


def resume_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first fold of a search, then resume it, skipping the fits whose scores are already checkpointed."""
    search_space = {
        "LogisticRegression": {"max_iter": 20, "reg_param": Range(0.01, 0.1, 2)},
        "DecisionTree": {},
    }
    checkpoint_dir = new_scratch_dir(spark, "searches")
    _build_cross_validation(spark, data_dir, ["grainnet"], search_space, folds=3).run(
        checkpoint_dir, folds=[0]
    )

    result = _build_cross_validation(
        spark, data_dir, ["grainnet"], search_space, folds=3
    ).run(checkpoint_dir)
    _save_best_model(spark, data_dir, result)
    return result.report().select(
        "candidate", "fold", "family", "attempt", "n_images", "n_validation", "auroc"
    )


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression over iterations, regularization and elastic-net mix."""
    search_space = {
        "LogisticRegression": {**_LINEAR_RANGES, "elastic_net": Range(0, 0.5, 2)}
    }
    search = _build_cross_validation(
        spark, data_dir, ["grainnet"], search_space, folds=3
    )
    return _summarize_by_candidate(search.run(), "max_iter", "reg_param", "elastic_net")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate random forests over networks and numbers of trees."""
    search_space = {"RandomForest": {"num_trees": Range(5, 10, 3)}}
    search = _build_cross_validation(
        spark, data_dir, ["edgenet", "grainnet"], search_space, folds=2
    )
    return _summarize_by_candidate(search.run(), "network", "num_trees")


def tune_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the linear support vector classifier over networks, iterations and regularization."""
    search = _build_cross_validation(
        spark, data_dir, ["edgenet", "grainnet"], {"LinearSVC": _LINEAR_RANGES}, folds=2
    )
    return _summarize_by_candidate(search.run(), "network", "max_iter", "reg_param")


def _select_summary_columns(run_record: DataFrame) -> DataFrame:
    sorted_counts = sort_array(map_entries("class_counts"))
    count_cols = [
        sorted_counts[label]["value"].alias(f"n_class{label}") for label in (0, 1)
    ]
    best_cols = (
        col("best_featurizer").alias("best_network"),
        "best_family",
        "cv_auroc",
    )
    return run_record.select(
        *count_cols,
        "n_rejected",
        "n_candidates",
        "n_test",
        *best_cols,
        *RATIOS,
        "aupr",
        "auroc",
    )


def _build_cross_validation(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[str],
    search_space: SearchSpace,
    folds: int,
) -> CrossValidation:
    examples = stage_folds(read_examples(spark, data_dir, networks), KEY, folds)
    return CrossValidation(
        examples, KEY, list_candidates(networks, search_space), folds
    )


def _save_best_model(spark: SparkSession, data_dir: str, result: SearchResult) -> None:
    network = result.winner.featurizer
    family = result.winner.family
    model = Model(
        network,
        family,
        CLASS_LABELS,
        result.refit(),
        read_optional_network(spark, data_dir, network),
    )
    save_model(spark, model, new_scratch_dir(spark, "models"))
    result.close()


def _summarize_by_candidate(result: SearchResult, *param_cols: str) -> DataFrame:
    report = result.report().withColumnRenamed("featurizer", "network")
    return report.groupBy("candidate", *param_cols, "n_images").agg(
        F.min("auroc").alias("min_auroc"),
        F.max("mean_auroc").alias("mean_auroc"),
        F.max("auroc").alias("max_auroc"),
        F.max("is_best").alias("is_best"),
    )
