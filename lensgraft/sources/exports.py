"""Parse prediction exports from earlier scoring runs, given as rows of ``(export_id, file_name, line_no, line)``.

Each export is a concatenation of CSV part files, so its header repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    regexp_extract,
    substring_index,
    when,
)

from lensgraft.functions.csv_cells import unquote

# Export format: the header, a data line (class name and class index), and the file name.
HEADER = "label,prediction"
_DATA_LINE_PATTERN = r'\A(?:"(?:[^"]++|"")*+"|(?!")[^,]*+),("?)[0-9]++\.[0-9]++\1\z'
_FILE_NAME_PATTERN = r"(?s)\Arun_(.+)_with[0-9]++images\.csv\z"


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Parse data lines into ``label`` and ``prediction``, adding the model and image count if in the file name."""
    data_lines = lines.filter(col("line").rlike(_DATA_LINE_PATTERN))
    lines_with_model = data_lines.withColumn(
        "model", regexp_extract("file_name", _FILE_NAME_PATTERN, 1)
    )
    has_valid_file_name = col("model") != ""
    n_images = substring_index(substring_index("file_name", "_with", -1), "images", 1)
    return _with_parsed_fields(lines_with_model).select(
        "export_id",
        "line_no",
        when(has_valid_file_name, col("model")).alias("model_name"),
        when(has_valid_file_name, n_images.try_cast("bigint")).alias("n_images"),
        "label",
        "prediction",
    )


def count_predictions(lines: DataFrame) -> DataFrame:
    """Count occurrences of each distinct data line per export, returning ``label``, ``prediction`` and ``n_lines``.

    A file has only a few distinct lines, so they are aggregated first and then parsed once each.
    """
    # A plain regex filter on the line would be pushed down below the aggregation.
    n_lines = when(col("line").rlike(_DATA_LINE_PATTERN), count("*")).alias("n_lines")
    line_counts = (
        lines.groupBy("export_id", "line")
        .agg(n_lines)
        .filter(col("n_lines").isNotNull())
    )
    return _with_parsed_fields(line_counts).select(
        "export_id", "label", "prediction", "n_lines"
    )


def rejected_export_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that are neither a header nor valid data."""
    line = col("line")
    return lines.filter(~line.isin("", HEADER) & ~line.rlike(_DATA_LINE_PATTERN))


def _with_parsed_fields(data_lines: DataFrame) -> DataFrame:
    """Split each line into its two fields at the last comma, since the numeric field cannot contain one."""
    line = col("line")
    prediction_text = col("number")
    return (
        data_lines.withColumn("number", substring_index(line, ",", -1))
        .withColumn("name", left(line, length(line) - length(prediction_text) - 1))
        .withColumns(
            {
                "label": unquote(col("name")),
                "prediction": unquote(prediction_text).cast("double"),
            }
        )
    )
