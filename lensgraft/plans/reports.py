"""Jobs that normalize the outputs of earlier runs into tables with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    regexp_extract,
)

from lensgraft.operators import grid, metrics, past_runs
from lensgraft.operators.classifiers import PARAMETER_TYPES
from lensgraft.operators.sizing import join_lookup, spread
from lensgraft.session import materialize, run_concurrently
from lensgraft.sources import exports, run_logs, run_table, storage
from lensgraft.sources.text_lines import read_lines

# Exported lines compress well: this many stored bytes hold about 100,000 lines.
_EXPORT_BYTES_PER_TASK = 128 << 10


def build_run_records(
    experiments: DataFrame, scored: DataFrame, fold_predictions: DataFrame
) -> DataFrame:
    """Build a record of the settings, test metrics and best candidate for each run that has test predictions."""
    settings = grid.with_grid(experiments).withColumn(
        "search_space", grid.search_space_map()
    )
    metrics_df = metrics.binary_metrics(scored, ["run_id"]).withColumnRenamed(
        "n_rows", "n_test"
    )
    # Filter explicitly: the join would infer this for only one of the curve's two passes, preventing shuffle reuse.
    auc_df = past_runs.compute_reported_auc(scored.filter(col("run_id").isNotNull()))

    param_map = map_from_arrays(lit(list(PARAMETER_TYPES)), array(*PARAMETER_TYPES))
    best_candidates = past_runs.select_best_candidates(
        fold_predictions, experiments
    ).select(
        "run_id",
        col("featurizer").alias("best_featurizer"),
        col("family").alias("best_family"),
        map_filter(param_map, lambda _, value: value.isNotNull()).alias("best_params"),
        col("mean_auroc").alias("cv_auroc"),
    )
    return (
        settings.join(metrics_df, "run_id")
        .join(auc_df, "run_id", "left")
        .join(best_candidates, "run_id", "left")
    )


def record_finished_runs(
    experiments: DataFrame, scored: DataFrame, fold_predictions: DataFrame, path: str
) -> None:
    """Append finished runs that are missing from the run table, without recomputing metrics for recorded runs."""
    pending = run_table.unrecorded(experiments, path)
    scored, fold_predictions = (
        join_lookup(
            df, pending.select("run_id"), ["run_id"], "left_semi", salt_by="image_id"
        )
        for df in (scored, fold_predictions)
    )
    run_table.append_runs(build_run_records(pending, scored, fold_predictions), path)


def import_run_logs(
    lines: DataFrame, records_path: str, rejects_path: str
) -> DataFrame:
    """Load CSV run logs into one table and return it. Invalid lines are written to ``rejects_path``."""
    log_df = materialize(run_logs.with_header(lines))
    return _write_accepted_and_rejected(
        run_logs.parse_log_records(log_df),
        records_path,
        run_logs.rejected_log_lines(log_df),
        rejects_path,
    )


def import_log_files(spark: SparkSession, pattern: str, output_dir: str) -> DataFrame:
    """Import log files of any length into ``<output_dir>/records`` and ``<output_dir>/rejected``; return the records.

    A record may span ``n_lines`` lines. Its ``log_id`` is the file name if that is numeric, as in ``17.csv``,
    and otherwise a hash of the file path.
    """
    log_df = materialize(
        run_logs.with_header(
            materialize(
                run_logs.merge_wrapped_lines(read_lines(spark, pattern, "log_id"))
            )
        )
    )
    file_number = regexp_extract("file_name", r"\A(-?\d+)\.csv\z", 1).try_cast("bigint")
    keyed_df = log_df.withColumn("log_id", coalesce(file_number, "log_id")).drop(
        "file_name"
    )
    records = run_logs.parse_log_records(keyed_df)
    rejected = run_logs.rejected_log_lines(keyed_df)
    return _write_accepted_and_rejected(
        records, f"{output_dir}/records", rejected, f"{output_dir}/rejected"
    )


def import_exports(
    lines: DataFrame, predictions_path: str, rejects_path: str
) -> DataFrame:
    """Load exported predictions into one table and return it. Invalid lines are written to ``rejects_path``."""
    predictions = exports.parse_predictions(
        spread(lines, _EXPORT_BYTES_PER_TASK, "export_id", "line_no")
    )
    return _write_accepted_and_rejected(
        predictions,
        predictions_path,
        exports.rejected_export_lines(lines),
        rejects_path,
    )


def _write_accepted_and_rejected(
    accepted: DataFrame, accepted_path: str, rejected: DataFrame, rejected_path: str
) -> DataFrame:
    """Write both tables concurrently and return the accepted table, read back from storage."""
    writes = [(accepted, accepted_path), (rejected, rejected_path)]
    return run_concurrently(
        accepted.sparkSession,
        lambda write: storage.overwrite_table(*write),
        writes,
        len(writes),
    )[0]
