"""Staging tables on shared storage, which truncate the lineage of long jobs and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lensgraft.session import overridden, new_scratch_dir
from lensgraft.sources import storage

Stage = Callable[[DataFrame], DataFrame]

# Rows can be several megabytes, so the Parquet writer must check the row group size after every row.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep Arrow batches small: each is held both off-heap and in Python, and neither releases the memory promptly.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def materialize_table(
    df: DataFrame, path: str | None = None, compression: str = "snappy"
) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    path = path or new_scratch_dir(spark, "table")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF, True), overridden(
        spark, _ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES
    ):
        df.write.options(**_WIDE_ROW_OPTIONS).parquet(path, compression=compression)
    return storage.read_parquet(spark, path, df.schema)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like :func:`materialize_table` whose tables are deleted when the context exits."""
    with storage.temporary_folder(spark, purpose) as new_path:
        yield lambda df: materialize_table(df, new_path())
