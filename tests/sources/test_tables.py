"""Tests for append-only, keyed, exported and archived tables, and for reading text files as lines."""

import random
import re
import shutil

import pytest

from lensgraft.session import run_concurrently, create_small_df
from lensgraft.sources import storage
from tests.support.compare import assert_same_rows

SCHEMA = "key string, version int, deleted boolean, value string"


def create_df(spark, rows, schema=SCHEMA):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).coalesce(1)


def test_temporary_files_from_failed_append_are_never_committed(spark, tmp_path):
    storage.append_table(spark.range(3).coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("*/*.parquet")
    for folder in (tmp_path, tmp_path / f"{storage.APPEND_COLUMN}=crashed"):
        committed_task_dir = (
            folder / "_temporary" / "0" / "task_202501010000_0001_m_000000"
        )
        committed_task_dir.mkdir(parents=True)
        shutil.copy(part_file, committed_task_dir / "part-00000-crashed.parquet")

    storage.append_table(spark.range(3, 5), str(tmp_path))
    assert_same_rows(
        storage.read_appended(spark, str(tmp_path), "id bigint"),
        spark.range(5).collect(),
    )


def test_concurrent_appends_preserve_all_rows(spark, tmp_path):
    run_concurrently(
        spark,
        lambda n: storage.append_table(spark.range(n, n + 1), str(tmp_path)),
        range(6),
        6,
    )
    assert_same_rows(
        storage.read_appended(spark, str(tmp_path), "id bigint"),
        spark.range(6).collect(),
    )
