"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import is_local
from marketlake.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    return files.create_unique_folder(
        spark, get_scratch_root(spark), label, until_exit=True
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written to shared storage, so it survives executor loss. Unlike a checkpoint, Parquet
    supports column pruning in later steps and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block and delete its files if the block succeeds."""
    with files.working_folder(
        rows.sparkSession, get_scratch_root(rows.sparkSession), "step"
    ) as folder:
        yield _write_and_reload(rows, folder)


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` returns true, materializing each result and deleting the previous one."""
    spark = rows.sparkSession
    previous_cleanup = ExitStack()
    parent = create_scratch_folder(spark, "loop")
    while not is_done(rows):
        current_cleanup = ExitStack()
        rows = _write_and_reload(
            step(rows),
            current_cleanup.enter_context(files.working_folder(spark, parent, "step")),
        )
        previous_cleanup.close()
        previous_cleanup = current_cleanup
    return rows


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    files.parquet_writer(rows).save(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block that runs several actions on it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
