"""Shared fixtures: a local Spark session and the sample data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from crosstally.session import UNCHECKED_LOCAL_FILES, configure
from tests import event_log

ATTEMPTS_PER_TASK = 2

# Tests run many queries on small data, so favor fast JIT compilation over optimized code.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master(f"local[*,{ATTEMPTS_PER_TASK}]")
        .appName("tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=UNCHECKED_LOCAL_FILES)
        .config(map=event_log.build_spark_config(tmp_path_factory.mktemp("events")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    """Return the path to a sample dataset large enough to test approximate results."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
