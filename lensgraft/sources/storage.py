"""Read and write Parquet tables and small files, using the same Hadoop connectors and credentials as Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lensgraft.session import new_scratch_dir, create_small_df

APPEND_COLUMN = "append_id"

_TRANSFER_BYTES = 16 << 20


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table. The explicit schema also keeps partition values such as ``class_name=007`` as strings."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def overwrite_table(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` with ``rows`` and read it back."""
    with computed_first(rows, path, options) as output_df:
        writer = output_df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **(options or {})
        )
        writer.partitionBy(*partition_by).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema).select(rows.columns)


@contextmanager
def computed_first(
    rows: DataFrame, path: str, options: Mapping[str, Any] | None = None
) -> Iterator[DataFrame]:
    """Yield the rows to overwrite ``path`` with, writing them to a staging directory first if ``path`` exists.

    Spark deletes the target before computing the new data, so bad input would otherwise destroy the last good output.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        yield rows
        return
    with temporary_folder(spark, "replacement") as new_temp_path:
        rows.write.options(**(options or {})).parquet(staging_path := new_temp_path())
        yield read_parquet(spark, staging_path, rows.schema)


def append_table(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the Parquet table at ``path`` as a new partition.

    Writes to the same directory share a staging area, so a later write would commit files left by a crashed one, and
    concurrent writes would conflict.
    """
    rows.write.mode("append").parquet(f"{path}/{APPEND_COLUMN}={uuid.uuid4()}")


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written or appended to ``path``. Return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_small_df(spark, [], schema)
    return read_parquet(spark, path, schema).drop(APPEND_COLUMN)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Callable[[], str]]:
    """Create a shared scratch directory, yield a factory for unique paths in it, and delete the directory on exit."""
    temp_dir = new_scratch_dir(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield lambda: f"{temp_dir}/{uuid.uuid4().hex}"
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    return _get_fs_and_path(spark, path)[1].toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the absolute form of ``path``."""
    return _get_fs_and_path(spark, path)[1].depth()


def require_disjoint_paths(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise ``ValueError`` if a target would overwrite ``source`` or be read as part of it by the next run."""
    for target in targets:
        shorter, longer = sorted(
            (qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)),
            key=len,
        )
        if longer.startswith(shorter):
            raise ValueError(f"The output {target} overlaps the input {source}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total bytes under ``path``, or ``(0, 0)`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a single model or metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_TRANSFER_BYTES)), b""))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single model or metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        for offset in range(0, len(content), _TRANSFER_BYTES):
            stream.write(content[offset : offset + _TRANSFER_BYTES])
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within the same file system. ``target`` must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}")


def has_part_files(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains Spark ``part-*`` files."""
    fs, pattern = _get_fs_and_path(spark, f"{escape_glob(path)}/part-*")
    return bool(fs.globStatus(pattern))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_segment(name: str) -> str:
    """Percent-encode a name as a single path segment, in the format Spark decodes from partition directories."""
    return re.sub(
        r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", name
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
