"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marketlake.sources.lake import Lake
from tests.dirty_tables import write_dirty_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
    }
    session = (
        SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the exported tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small exported tables with a wide range of data quality issues."""
    tmp_dir = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)
