"""File utilities for any storage that Spark can access. Small files are handled through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# At its fastest level, Zstandard writes as quickly as Snappy and stores repeated candles in half the space.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Building those dictionaries would take a third of the write time and save little space.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    return rows.write.format("parquet").options(**COMPRESSION, **encoding_options)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_path_without_checksum(spark: SparkSession, path: str):
    """Resolve a path, bypassing local checksums because a file and its checksum file can't be replaced atomically."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.getRawFileSystem()
        if file_system.getUri().getScheme() == "file"
        else file_system
    ), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, hadoop_path = _resolve_path_without_checksum(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file, so a crash leaves the old or new contents."""
    file_system, hadoop_path = _resolve_path_without_checksum(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        _rename_with_overwrite(spark, file_system, temp_path, hadoop_path)


def _rename_with_overwrite(spark: SparkSession, file_system, source, target) -> None:
    """Rename with overwrite, for file systems such as HDFS where a plain rename fails if the target exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(source, target, options)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_unique_folder(
    spark: SparkSession, parent: str, label: str, *, until_exit: bool = False
) -> str:
    """Create a uniquely named folder. If ``until_exit`` is set, it is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if until_exit:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a folder that is deleted if the ``with`` block succeeds and kept for recovery if it fails."""
    path = create_unique_folder(spark, parent, label)
    yield path
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
