"""The standard input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lensgraft.sources import storage

_RANGE_TYPE = "struct<min double, max double, num double>"
_NODE_TYPE = (
    "struct<tree int, node int, feature int, threshold double, left_child int, right_child int,"
    " count0 double, count1 double>"
)

SCHEMAS = {
    "image_files": "path string, uploader string, modified_at timestamp, content binary",
    "image_uploads": (
        "upload_id bigint, path string, deleted boolean, changed_at timestamp, received_at timestamp,"
        " content binary"
    ),
    "decoded_images": (
        "image_id bigint, class_name string,"
        " image struct<origin string, height int, width int, nchannels int, mode int, data binary>"
    ),
    "folder_entries": "path string, is_dir boolean, size_bytes bigint",
    "networks": (
        "network string, input_size int, resize string, channel_order string, pixel_mean array<double>,"
        " pixel_scale double, kernels array<float>, biases array<float>, model_file binary"
    ),
    "saved_models": (
        "model_name string, network string, family string, class_names array<string>,"
        f" coefficients array<double>, intercept double, nodes array<{_NODE_TYPE}>"
    ),
    "feature_vectors": "image_id bigint, network string, label int, features array<float>",
    "experiments": (
        "run_id bigint, submitted_at timestamp, featurizer_names string, classifier_names string,"
        " images_per_class int, train_ratio double, test_ratio double, fold_num int,"
        f" logistic_max_iter {_RANGE_TYPE}, logistic_reg_param {_RANGE_TYPE}, logistic_elastic_net {_RANGE_TYPE},"
        f" forest_num_trees {_RANGE_TYPE}, svc_max_iter {_RANGE_TYPE}, svc_reg_param {_RANGE_TYPE}"
    ),
    "scored_images": (
        "run_id bigint, image_id bigint, label int, raw_prediction array<double>, probability array<double>,"
        " prediction double, scored_at timestamp"
    ),
    "fold_predictions": "run_id bigint, candidate int, fold int, image_id bigint, label int, score double",
    "run_log_lines": "log_id bigint, line_no bigint, line string",
    "export_lines": "export_id bigint, file_name string, line_no bigint, line string",
    "run_log_files": "log_id bigint, content binary",
    "photo_files": "path string, content binary",
    "classifier_files": "path string, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return storage.read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return storage.exists(spark, table_path(data_dir, name))
