"""Shared fixtures: the Spark session and the source table directories used by end-to-end query tests."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")

# The suite runs thousands of tiny jobs. These settings reduce per-job overhead without affecting query plans.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g -XX:+UseParallelGC -Xms2g -Xmn512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="comma-separated folders below TEST_DATA_DIR; awkward or awkward<seed> builds tables of odd rows",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--datasets").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session without the library's tuning, in a time zone with DST gaps, to expose reliance on either.

    Failed tasks are retried once, to mimic a cluster.
    """
    builder = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOW_OVERHEAD_SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    )
    # Start from a temp directory so that, as on a cluster, Python workers cannot import this package.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, test_data, tmp_path_factory):
    """Return the source table directory for each dataset selected with ``--datasets``."""
    if not request.param.startswith("awkward"):
        return str(test_data / request.param)
    seed = int(request.param.removeprefix("awkward") or 0)
    return write_tables(
        tmp_path_factory.mktemp(request.param), **awkward.generate_tables(seed)
    )


@pytest.fixture
def landed(tmp_path_factory):
    """Return a factory that writes source tables from lists of tuples; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("landed"), **tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(values):
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
