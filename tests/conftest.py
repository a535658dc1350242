"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import Inbox, settings
from tillflow.operators.joins import BROADCAST_LIMIT_SETTING
from tillflow.sources.lake import Lake

# The tests run thousands of tiny jobs, so code compilation and file creation dominate the runtime.
JAVA_OPTIONS = "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m"
LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = (
        f"-Dderby.stream.error.file={tmp_path_factory.mktemp('derby')}/derby.log"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", f"{JAVA_OPTIONS} {derby_log}")
        .config(map=LOW_OVERHEAD_CONF)
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: table.slice(0, 0) for name, table in odd_tables.TABLES.items()}
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def data_dir(request):
    """Return the dataset directory selected through indirect parametrisation."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def no_broadcast(spark):
    """Disable size-based broadcast joins."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield
