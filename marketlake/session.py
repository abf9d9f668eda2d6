"""Spark session helpers and default performance settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small batch still writes one file per date, so limit coalescing to keep the write parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    # Tasks that write without a shuffle sort their input by date, and rows take 10x their on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "32MB",
    # Unlike the legacy INT96 encoding, this one has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_LOCAL_DEFAULTS = {
    # In local mode, listing date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    # Opening a local file is cheap, and repeated polls compress so well that a small file holds millions of rows.
    "spark.sql.files.openCostInBytes": "512KB",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter("false")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the performance defaults that aren't already set on the session. None of them affects results."""
    for key, value in (
        _DEFAULTS | _LOCAL_DEFAULTS if is_local(spark) else _DEFAULTS
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session() -> SparkSession:
    """Get or create a UTC session. The master and resources are configured through ``spark-submit``."""
    builder = SparkSession.builder.appName("marketlake").config(
        "spark.sql.session.timeZone", "UTC"
    )
    return apply_defaults(builder.config("spark.ui.enabled", "false").getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    A failure doesn't cancel the other actions; it is raised once all of them have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread. On exit, wait for it and raise its exception if it failed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()
