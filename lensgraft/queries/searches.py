"""Queries for the search grids, fold scores, best candidates and reports of submitted training runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lensgraft.operators import grid, metrics, past_runs
from lensgraft.plans.reports import build_run_records
from lensgraft.queries.evaluation import (
    AREA_UNDER_PR_SQL,
    AREA_UNDER_ROC_SQL,
    BINARY_METRICS_SQL,
    CONFUSION_COUNTS_SQL,
    areas_sql,
)
from lensgraft.session import materialize, new_scratch_dir
from lensgraft.sources.run_table import append_runs, read_runs
from lensgraft.sources.tables import read_table

FIRST_REPORT_END = datetime(2025, 2, 15, tzinfo=UTC)


def expand_search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run's search grid into ordered candidates: backbone, classifier family and hyperparameters.

    Parameters that do not apply to a family are null. Iteration and tree counts are rounded down, and parameter
    values are deduplicated.
    """
    return grid.expand_grids(read_table(spark, data_dir, "experiments"))


EXPAND_SEARCH_GRID_SQL = """
WITH backbones AS (
    SELECT run_id, place AS backbone_place, MAP {
        'inception_v3': 'InceptionV3', 'vgg16': 'VGG16', 'vgg19': 'VGG19', 'xception': 'Xception',
        'resnet50': 'ResNet50'}[word] AS featurizer
    FROM (SELECT run_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT run_id, string_split(featurizer_names, ' ') AS words FROM experiments))
), families AS (
    SELECT run_id, place AS family_place, MAP {
        'logistic_regression': 'LogisticRegression', 'random_forest': 'RandomForest',
        'decision_tree': 'DecisionTree', 'linear_svc': 'LinearSVC'}[word] AS family
    FROM (SELECT run_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT run_id, string_split(classifier_names, ' ') AS words FROM experiments))
), steps AS (
    SELECT run_id, name, axis, greatest(floor(axis.num) - 1, 1) AS gaps, unnest(range(floor(axis.num)::INT)) AS step
    FROM (UNPIVOT experiments ON COLUMNS('^(?:logistic|forest|svc)_') INTO NAME name VALUE axis)
    WHERE isfinite(axis.min) AND isfinite(axis.max) AND isfinite(axis.num)
), axes AS (
    SELECT run_id, name, if(regexp_matches(name, 'iter|trees'), floor(exact + 1e-9), exact) AS value, min(step) AS step
    FROM (SELECT *, axis.min + step * (axis.max - axis.min) / gaps AS exact FROM steps) GROUP BY ALL
), settings AS (
    SELECT run_id, 'LogisticRegression' AS family, [a.step, b.step, c.step] AS steps,
        a.value::INT AS max_iter, b.value AS reg_param, c.value AS elastic_net, NULL::INT AS num_trees
    FROM axes a JOIN axes b USING (run_id) JOIN axes c USING (run_id)
    WHERE a.name = 'logistic_max_iter' AND b.name = 'logistic_reg_param' AND c.name = 'logistic_elastic_net'
    UNION ALL
    SELECT run_id, 'RandomForest', [step], NULL, NULL, NULL, value::INT FROM axes WHERE name = 'forest_num_trees'
    UNION ALL
    SELECT run_id, 'DecisionTree', [], NULL, NULL, NULL, NULL FROM experiments
    UNION ALL
    SELECT run_id, 'LinearSVC', [a.step, b.step], a.value::INT, b.value, NULL, NULL
    FROM axes a JOIN axes b USING (run_id) WHERE a.name = 'svc_max_iter' AND b.name = 'svc_reg_param'
)
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY family_place, backbone_place, steps) - 1)::INT AS candidate,
    featurizer, family, max_iter, reg_param, elastic_net, num_trees
FROM families JOIN settings USING (run_id, family) JOIN backbones USING (run_id)
WHERE featurizer IS NOT NULL
"""


def fold_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUROC for each run, candidate and validation fold.

    Rows without a label or a finite score are dropped, and folds with no valid rows are omitted.
    """
    return past_runs.compute_fold_auroc(read_table(spark, data_dir, "fold_predictions"))


FOLD_AUROC_SQL = f"""
SELECT * EXCLUDE (aupr) FROM ({areas_sql("fold_predictions", "run_id, candidate, fold", "score", "label <> 0")})
"""


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each search's best candidate by mean fold AUROC, with its backbone, family and hyperparameters.

    Only candidates scored on all of their run's folds are eligible, and ties are broken by lowest candidate index.
    The backbone, family and hyperparameters are null if the candidate is missing from the run's search grid.
    """
    return past_runs.select_best_candidates(
        *_read_tables(spark, data_dir, "fold_predictions", "experiments")
    )


BEST_CANDIDATE_SQL = f"""
WITH competing AS (
    SELECT run_id, candidate, avg(auroc) AS mean_auroc, count(*)::INT AS n_folds
    FROM (SELECT *, count(DISTINCT fold) OVER (PARTITION BY run_id) AS run_folds FROM ({FOLD_AUROC_SQL}))
    GROUP BY run_id, candidate HAVING count(*) = max(run_folds)
), leaders AS (
    SELECT *, (count(*) OVER (PARTITION BY run_id))::INT AS n_competing FROM competing
    QUALIFY mean_auroc >= max(mean_auroc) OVER (PARTITION BY run_id) - 1e-9
)
SELECT *
FROM (SELECT * FROM leaders QUALIFY candidate = min(candidate) OVER (PARTITION BY run_id))
LEFT JOIN ({EXPAND_SEARCH_GRID_SQL}) USING (run_id, candidate)
"""


def search_results_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AUROC by backbone and classifier family across past searches, to help narrow the next search.

    Each candidate's score is its mean AUROC over completed folds, even if the search was interrupted.
    """
    return past_runs.summarize_by_family(
        *_read_tables(spark, data_dir, "fold_predictions", "experiments")
    )


SEARCH_RESULTS_BY_FAMILY_SQL = f"""
SELECT featurizer, family, count(DISTINCT run_id) AS n_runs, count(*) AS n_candidates,
    avg(result) AS mean_auroc, min(result) AS min_auroc, max(result) AS max_auroc
FROM (SELECT run_id, candidate, avg(auroc) AS result FROM ({FOLD_AUROC_SQL}) GROUP BY ALL)
JOIN ({EXPAND_SEARCH_GRID_SQL}) USING (run_id, candidate)
GROUP BY ALL
"""


def append_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append completed runs to the run table and return their settings, six test metrics and best candidate.

    A run is complete once it has test predictions. Runs submitted before ``FIRST_REPORT_END`` are appended first,
    then all runs. The second append skips runs that are already in the table.
    """
    records = materialize(
        build_run_records(
            *_read_tables(
                spark, data_dir, "experiments", "scored_images", "fold_predictions"
            )
        )
    )
    path = new_scratch_dir(spark, "runs")
    append_runs(records.filter(col("submitted_at") < FIRST_REPORT_END), path)
    append_runs(records, path)
    config_cols = ("images_per_class", "train_ratio", "test_ratio", "n_candidates")
    metric_cols = ("n_test", *metrics.RATIOS, "aupr", "auroc")
    return read_runs(spark, path).select(
        "run_id",
        *config_cols,
        *metric_cols,
        "best_featurizer",
        "best_family",
        "cv_auroc",
    )


APPEND_RUN_REPORTS_SQL = f"""
SELECT run_id, images_per_class, train_ratio, test_ratio, coalesce(grid_size, 0)::INT AS n_candidates,
    n_rows AS n_test, accuracy, precision, recall, f1, aupr_class0 AS aupr, auroc,
    featurizer AS best_featurizer, family AS best_family, mean_auroc AS cv_auroc
FROM experiments
JOIN ({CONFUSION_COUNTS_SQL}) USING (run_id)
JOIN ({BINARY_METRICS_SQL}) USING (run_id)
JOIN ({AREA_UNDER_PR_SQL}) USING (run_id)
JOIN ({AREA_UNDER_ROC_SQL}) USING (run_id)
LEFT JOIN ({BEST_CANDIDATE_SQL}) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS grid_size FROM ({EXPAND_SEARCH_GRID_SQL}) GROUP BY ALL) USING (run_id)
"""


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
