"""Tests that queries with a SQL equivalent return the same schema and rows as DuckDB."""

import re

import pytest
from pyspark.sql.pandas.types import from_arrow_type

from lensgraft.queries import datasets, evaluation, features, history, searches
from tests.support.compare import assert_same_rows, get_physical_plan

REFERENCE_SQL = {
    datasets.list_class_files: datasets.LIST_CLASS_FILES_SQL,
    datasets.class_catalog: datasets.CLASS_CATALOG_SQL,
    datasets.label_by_index: datasets.LABEL_BY_INDEX_SQL,
    datasets.limit_per_class: datasets.LIMIT_PER_CLASS_SQL,
    datasets.holdout_per_class: datasets.HOLDOUT_PER_CLASS_SQL,
    datasets.stratified_split: datasets.STRATIFIED_SPLIT_SQL,
    datasets.assign_folds: datasets.ASSIGN_FOLDS_SQL,
    datasets.plan_dataset: datasets.PLAN_DATASET_SQL,
    evaluation.score_label_pairs: evaluation.SCORE_LABEL_PAIRS_SQL,
    evaluation.confusion_counts: evaluation.CONFUSION_COUNTS_SQL,
    evaluation.binary_metrics: evaluation.BINARY_METRICS_SQL,
    evaluation.area_under_pr: evaluation.AREA_UNDER_PR_SQL,
    evaluation.area_under_roc: evaluation.AREA_UNDER_ROC_SQL,
    evaluation.curve_points: evaluation.CURVE_POINTS_SQL,
    features.feature_scaling_stats: features.FEATURE_SCALING_STATS_SQL,
    history.import_run_log: history.IMPORT_RUN_LOG_SQL,
    history.run_leaderboard: history.RUN_LEADERBOARD_SQL,
    history.training_time_by_size: history.TRAINING_TIME_BY_SIZE_SQL,
    history.import_prediction_exports: history.IMPORT_PREDICTION_EXPORTS_SQL,
    history.recover_export_accuracy: history.RECOVER_EXPORT_ACCURACY_SQL,
    searches.expand_search_grid: searches.EXPAND_SEARCH_GRID_SQL,
    searches.fold_auroc: searches.FOLD_AUROC_SQL,
    searches.best_candidate: searches.BEST_CANDIDATE_SQL,
    searches.search_results_by_family: searches.SEARCH_RESULTS_BY_FAMILY_SQL,
    searches.append_run_reports: searches.APPEND_RUN_REPORTS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, tables, query):
    result = query(spark, tables.folder)
    expected = tables.sql(REFERENCE_SQL[query])

    assert result.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert expected.num_rows > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_same_rows(result, (row.values() for row in expected.to_pylist()))
