"""Tests for reports against hand-computed results, and with large numbers of models and networks."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lensgraft.queries import features, history, searches
from lensgraft.sources import networks
from tests.support.awkward import day
from tests.support.compare import assert_same_rows
from tests.support.corpora import make_two_class_corpus


@pytest.fixture
def folder_of(sample, tmp_path):
    """Return a function that writes rows by table name using the sample schemas. Missing columns are null."""

    def write_tables(**tables):
        for name, rows in tables.items():
            schema = pq.read_schema(f"{sample.folder}/{name}.parquet")
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_best_candidate_and_search_results_by_family(spark, folder_of):
    # Each fold has one negative and two positives. AUROC is 1, 0.5 or 0 when 2, 1 or 0 positives outrank the negative.
    n_concordant = {
        (0, 0): 2,
        (0, 1): 0,
        (1, 0): 2,
        (1, 1): 1,
        (2, 0): 1,
        (2, 1): 2,
        (3, 0): 2,
    }
    scores = [
        (1, *fit, n, min(n, 1), n if n <= k else -1)
        for fit, k in n_concordant.items()
        for n in range(3)
    ]
    settings = {
        "featurizer_names": "vgg16",
        "classifier_names": "decision_tree random_forest",
    }
    run = {
        "run_id": 1,
        **settings,
        "forest_num_trees": {"min": 10, "max": 30, "num": 3},
    }
    folder = folder_of(fold_predictions=scores, experiments=[run])

    expected_best = (1, 1, 0.75, 2, 3, "VGG16", "RandomForest", None, None, None, 10)
    assert_same_rows(searches.best_candidate(spark, folder), [expected_best])
    family_stats = [
        ("VGG16", "DecisionTree", 1, 1, 0.5, 0.5, 0.5),
        ("VGG16", "RandomForest", 1, 3, 2.5 / 3, 0.75, 1.0),
    ]
    assert_same_rows(searches.search_results_by_family(spark, folder), family_stats)


def test_leaderboard_and_training_times(spark, folder_of):
    header = "C1N,ExecutionTime(sec),Accuracy,Featurizers,Classifiers,best_featurizer"
    runs = ["5,30,0.5", "5,10,0.9", "5,20,0.5", "5,100,0.7", "5,1,nan", "0,7,0.1"]
    lines = [header, *(f"""{run},"['a', 'b']",['c'],a""" for run in runs)]
    folder = folder_of(
        run_log_lines=[(9, line_no, line) for line_no, line in enumerate(lines, 1)]
    )

    rankings = [
        (5, 1, 9, 3, 0.9, 10.0),
        (5, 2, 9, 5, 0.7, 100.0),
        (5, 3, 9, 4, 0.5, 20.0),
        (5, 4, 9, 2, 0.5, 30.0),
    ]
    rankings.append((0, 1, 9, 7, 0.1, 7.0))
    assert_same_rows(
        history.run_leaderboard(spark, folder), [(*row, "a", None) for row in rankings]
    )
    expected_times = [
        (5, 2, 1, 4, 40.0, 25.0, 100.0, 0.65),
        (0, 2, 1, 1, 7.0, 7.0, 7.0, 0.1),
    ]
    assert_same_rows(history.training_time_by_size(spark, folder), expected_times)


def test_recover_export_accuracy(spark, folder_of):
    files = {1: ["label,prediction", "a,1.0", "a,1.0", "a,0.0", "b,0.0", "b,"]}
    files |= {2: ["a,0.0", "B,0.0"], 3: ["a,0.0", "b,2.0"]}
    lines = [
        (export, "name", line_no, line)
        for export in files
        for line_no, line in enumerate(files[export], 1)
    ]
    expected = [(1, "b", "a", 4, 3, 0.75), (2, "B", "a", 2, 1, 0.5)]
    assert_same_rows(
        history.recover_export_accuracy(spark, folder_of(export_lines=lines)), expected
    )


def replicate_edgenet(sample, folder_of, n_networks):
    names = [f"net{index}" for index in range(n_networks)]
    families = ("LinearSVC", "DecisionTree")
    return folder_of(
        networks=[sample.networks["edgenet"] | {"network": name} for name in names],
        saved_models=[
            sample.models[f"edgenet_{family}"]
            | {
                "network": name,
                "model_name": f"{name}_{family}",
                "class_names": ["dark", "x"],
            }
            for name in names
            for family in families
        ],
        feature_vectors=[
            (image_id, name, image_id, [image_id] * 12)
            for name in names
            for image_id in (0, 1)
        ],
        image_files=[
            (path, None, day(0), content)
            for path, content in make_two_class_corpus(12).items()
        ],
    )


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (features.build_feature_table, 300 * 24),
        (features.feature_scaling_stats, 300 * 12),
        (features.feature_quantiles, 300 * 12 * 31),
    ],
)
def test_returns_all_rows_with_600_models_and_300_networks(
    spark, sample, folder_of, query, n_rows
):
    assert query(spark, replicate_edgenet(sample, folder_of, 300)).count() == n_rows
