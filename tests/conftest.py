"""Shared fixtures: a local Spark session and the datasets used to test the queries."""

import os
from pathlib import Path

import pytest
from py4j.java_gateway import JavaMember
from lensgraft.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry failed tasks, as on a cluster, so that tests can inject a failure into the first attempt.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def untyped_overload_first(spark, monkeypatch):
    """Return a new session simulating a JVM whose first matching overload is ``functions.udf(Object, DataType)``."""
    original_call = JavaMember.__call__

    def force_untyped_overload(member, *args):
        if member.name == "udf" and member.target_id.endswith(
            "org.apache.spark.sql.functions"
        ):
            args = (spark._jvm.java.lang.Object(), *args[1:])
        return original_call(member, *args)

    monkeypatch.setattr(JavaMember, "__call__", force_untyped_overload)
    return spark.newSession()


@pytest.fixture(scope="session")
def sample():
    """Return the sample tables, suitable for training models. Set TEST_TABLES to use another directory."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward(sample, tmp_path_factory):
    """Return a small version of every table, consisting mostly of edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, like=Path(sample.folder))
    return Tables(data_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
