"""Read text files as a table of numbered lines, the import format for run logs and prediction exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    xxhash64,
)

from lensgraft.functions import paths
from lensgraft.operators.ordering import OrderedGroups
from lensgraft.session import materialize


def read_lines(spark: SparkSession, pattern: str, id_column: str) -> DataFrame:
    """Read each ``line`` of the files matching ``pattern``, with its 1-based ``line_no``, file name and file ID.

    The ID is a hash of the file path. Lines end with LF or CRLF. Large files are
    read in splits, so lines are ordered by split offset and then by position within the split.
    """
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("order")
    )
    lines = spark.read.text(pattern, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        paths.decode_uri_path(col("_metadata.file_name")).alias("file_name"),
        sort_key.alias("place"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    numbered_lines = OrderedGroups.cut(
        materialize(lines), ["file"], "place"
    ).with_position("line_no")
    return numbered_lines.select(
        col("file").alias(id_column), "file_name", "line_no", "line"
    )
