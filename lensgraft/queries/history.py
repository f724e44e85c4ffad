"""Queries that import and report on the CSV logs and prediction exports of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from lensgraft.operators import history
from lensgraft.plans import reports
from lensgraft.session import new_scratch_dir
from lensgraft.sources import exports, run_logs
from lensgraft.sources.tables import read_table


def import_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import appended run logs with repeated, varying headers into one table and return its records.

    The table also stores each search range as a numeric array. Lines that match no header go to a rejects table.
    """
    output_dir = new_scratch_dir(spark, "run-log")
    lines = read_table(spark, data_dir, "run_log_lines")
    records = reports.import_run_logs(
        lines, f"{output_dir}/records", f"{output_dir}/rejected"
    )
    string_cols = {
        name: array_join(name, " ") for name in ("featurizers", "classifiers")
    }
    return records.withColumns(string_cols).drop(*run_logs.SEARCH_RANGE_FIELDS)


_LOG_RECORDS_SQL = """
split AS (
    SELECT log_id, line_no, starts_with(line, 'C1N,') AS is_header,
        [trim(cell, '"') FOR cell IN regexp_extract_all(line || ',', '("[^"]*"|[^,"]*|.*),', 1)] AS cells
    FROM run_log_lines WHERE line <> ''
), governed AS (
    SELECT *, last_value(if(is_header, cells, NULL) IGNORE NULLS) OVER (PARTITION BY log_id ORDER BY line_no) AS names,
        [if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS reals,
        [if(number = floor(number), try_cast(number AS INT), NULL) FOR number IN reals] AS wholes
    FROM split
), records AS (
    SELECT log_id, line_no,
        wholes[list_position(names, 'C1N')] AS images_per_class,
        reals[list_position(names, 'ExecutionTime(sec)')] AS train_seconds,
        reals[list_position(names, 'Accuracy')] AS accuracy,
        reals[list_position(names, 'Precision')] AS precision,
        reals[list_position(names, 'Recall')] AS recall,
        reals[list_position(names, 'F1-measure')] AS f1,
        reals[list_position(names, 'Aucpr')] AS aupr,
        reals[list_position(names, 'Auroc')] AS auroc,
        reals[list_position(names, 'TrainRatio')] AS train_ratio,
        reals[list_position(names, 'TestRatio')] AS test_ratio,
        regexp_extract_all(cells[list_position(names, 'Featurizers')], $$'([^']*)'$$, 1) AS featurizers,
        regexp_extract_all(cells[list_position(names, 'Classifiers')], $$'([^']*)'$$, 1) AS classifiers,
        cells[list_position(names, 'best_featurizer')] AS best_featurizer,
        cells[list_position(names, 'best_classifier')] AS best_classifier,
        wholes[coalesce(list_position(names, 'best_logistic_maxIter'), list_position(names, 'best_lSVC_maxIter'))]
            AS best_max_iter,
        reals[coalesce(list_position(names, 'best_logistic_regParam'), list_position(names, 'best_lSVC_regParam'))]
            AS best_reg_param,
        reals[list_position(names, 'best_logistic_elasticNetParam')] AS best_elastic_net,
        wholes[list_position(names, 'best_randomForest_numTrees')] AS best_num_trees
    FROM governed WHERE NOT is_header AND len(cells) = len(names)
), comparable AS (
    SELECT * FROM records WHERE images_per_class IS NOT NULL AND accuracy IS NOT NULL AND train_seconds IS NOT NULL
)"""

IMPORT_RUN_LOG_SQL = f"""
WITH {_LOG_RECORDS_SQL}
SELECT * REPLACE (array_to_string(featurizers, ' ') AS featurizers, array_to_string(classifiers, ' ') AS classifiers)
FROM records
"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 logged runs by accuracy for each ``images_per_class`` value.

    Ties are broken by shorter training time. Records without a parsable cap, accuracy or training time are excluded.
    """
    leaderboard = history.build_leaderboard(_read_log_records(spark, data_dir))
    result_cols = ("accuracy", "train_seconds", "best_featurizer", "best_classifier")
    return leaderboard.select(
        "images_per_class", "place", "log_id", "line_no", *result_cols
    )


RUN_LEADERBOARD_SQL = f"""
WITH {_LOG_RECORDS_SQL}
SELECT images_per_class, (row_number() OVER best_first)::INT AS place,
    log_id, line_no, accuracy, train_seconds, best_featurizer, best_classifier
FROM comparable
WINDOW best_first AS (PARTITION BY images_per_class ORDER BY accuracy DESC, train_seconds, log_id, line_no)
QUALIFY place <= 10
"""


def training_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged training time and accuracy by images per class and search size.

    Search size is the number of featurizers and the number of classifiers configured for a run. Duplicate log records
    are counted separately.
    """
    return history.summarize_training_time(_read_log_records(spark, data_dir))


TRAINING_TIME_BY_SIZE_SQL = f"""
WITH {_LOG_RECORDS_SQL}
SELECT images_per_class,
    coalesce(len(featurizers), 0)::INT AS n_featurizers, coalesce(len(classifiers), 0)::INT AS n_classifiers,
    count(*) AS n_runs, avg(train_seconds) AS mean_seconds, median(train_seconds) AS median_seconds,
    max(train_seconds) AS max_seconds, avg(accuracy) AS mean_accuracy
FROM comparable GROUP BY ALL
"""


def import_prediction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all exported predictions into one table and return them with their model name and image count.

    Repeated headers and empty lines are skipped, and malformed lines go to a rejects table. The model name and image
    count are parsed from the file name, so they are null for renamed files.
    """
    output_dir = new_scratch_dir(spark, "exports")
    lines = read_table(spark, data_dir, "export_lines")
    return reports.import_exports(
        lines, f"{output_dir}/predictions", f"{output_dir}/rejected"
    )


IMPORT_PREDICTION_EXPORTS_SQL = r"""
SELECT export_id, line_no, nullif(name.model, '') AS model_name, try_cast(name.count AS BIGINT) AS n_images,
    regexp_replace(cells.label, '^"(.*)"$', '\1', 's') AS label, cells.number::DOUBLE AS prediction
FROM (
    SELECT *, regexp_extract(file_name, '^run_(.+)_with([0-9]+)images\.csv$', ['model', 'count']) AS name,
        regexp_extract(line, '^("(?:[^"]|"")*"|[^,"][^,]*|),([0-9]+\.[0-9]+)$', ['label', 'number']) AS cells
    FROM export_lines
)
WHERE cells.number <> ''
"""


def recover_export_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each binary classification export by inferring its label mapping.

    Exports do not record the mapping from class name to index, so the one that maximizes accuracy is used. The result
    is therefore always at least 0.5.
    """
    return history.recover_accuracy(
        exports.count_predictions(read_table(spark, data_dir, "export_lines"))
    )


RECOVER_EXPORT_ACCURACY_SQL = f"""
WITH named AS (
    SELECT *, min(label) OVER (PARTITION BY export_id) AS first_name FROM ({IMPORT_PREDICTION_EXPORTS_SQL})
), counted AS (
    SELECT export_id, min(label) AS low, max(label) AS high, count(*) AS n_rows,
        count(*) FILTER ((label = first_name) = (prediction = 0)) AS in_order,
        count(*) FILTER ((label = first_name) = (prediction = 1)) AS reversed
    FROM named GROUP BY export_id HAVING count(DISTINCT label) = 2 AND bool_and(prediction IN (0, 1))
)
SELECT export_id, if(in_order >= reversed, low, high) AS class0, if(in_order >= reversed, high, low) AS class1,
    n_rows, greatest(in_order, reversed) AS n_correct, n_correct / n_rows AS accuracy
FROM counted
"""


def _read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_logs.parse_log_records(
        run_logs.with_header(read_table(spark, data_dir, "run_log_lines"))
    )
