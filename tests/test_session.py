"""Tests for checkpoint locations, scratch directories and shuffle partition limits."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lensgraft import session


def test_materialize_checkpoints_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = session.materialize(spark.range(5).selectExpr("uuid() as drawn"))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.collect() == df.collect()
    assert Path(session.new_scratch_dir(spark, "anything")).parent == shared_dir


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_limit_shuffle_partitions_restores_setting_on_error(spark):
    with pytest.raises(OSError), session.limit_shuffle_partitions(spark, 2):
        assert session.get_shuffle_partitions(spark) == 2
        raise OSError("made-up failure")
    assert session.get_shuffle_partitions(spark) == 8
