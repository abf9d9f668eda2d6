"""The landing zone, where pollers write each API response as one line of JSON."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from marketlake.session import create_empty_df
from marketlake.sources import files
from marketlake.sources.schemas import RESPONSE_SCHEMAS, CORRUPT_RECORD_STATUS

# Spark's default format would truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CORRUPT_RECORD_COLUMN = "torn_line"
READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
    "recursiveFileLookup": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """JSON Lines files at any depth under ``<folder>/market``, ``<folder>/candle`` and ``<folder>/macro``."""

    spark: SparkSession
    folder: str

    def path(self, feed: str) -> str:
        return f"{self.folder}/{feed}"

    def land(self, feed: str, responses: DataFrame) -> None:
        """Append responses to the landing zone."""
        responses.write.mode("append").options(**WRITE_OPTIONS).json(self.path(feed))

    def list_files(self, feed: str) -> DataFrame:
        """List the ``path`` and ``length`` of the feed's files without opening them."""
        if not files.exists(self.spark, self.path(feed)):
            return create_empty_df(self.spark, "path string, length bigint")
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(feed))
        )
        return listing.select("path", "length")

    def read(self, feed: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read all of the feed's landed responses, or only those in ``paths`` if given."""
        if paths is None:
            paths = (
                [self.path(feed)] if files.exists(self.spark, self.path(feed)) else []
            )
        if not paths:
            return create_empty_df(self.spark, RESPONSE_SCHEMAS[feed])
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return _responses(
            self.spark.read.schema(_line_schema(feed))
            .options(**READ_OPTIONS)
            .json(escaped_paths)
        )

    def stream(self, feed: str) -> DataFrame:
        """Read the feed's responses as a streaming DataFrame."""
        files.ensure_folder(self.spark, self.path(feed))
        reader = self.spark.readStream.schema(_line_schema(feed)).options(
            **READ_OPTIONS
        )
        return _responses(reader.json(self.path(feed)))


def _line_schema(feed: str) -> str:
    return f"{RESPONSE_SCHEMAS[feed]}, {_CORRUPT_RECORD_COLUMN} string"


def _responses(records: DataFrame) -> DataFrame:
    """Convert each corrupt record into an invalid response so that it is quarantined downstream.

    Its body holds the file path and the record text, its timestamp is the file's modification time, and its ID is a
    negative hash.
    """
    record_text = coalesce(_CORRUPT_RECORD_COLUMN, to_json(struct(*records.columns)))
    body = concat_ws(": ", "_metadata.file_path", record_text)
    placeholders = {
        "response_id": xxhash64(body).bitwiseOR(lit(-(2**63))),
        "fetched_at": col("_metadata.file_modification_time"),
        "http_status": lit(CORRUPT_RECORD_STATUS),
        "body": body,
    }
    is_corrupt = expr(
        f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL OR response_id IS NULL OR fetched_at IS NULL"
    )
    columns = {
        name: when(is_corrupt, value).otherwise(col(name))
        for name, value in placeholders.items()
    }
    return records.withColumns(columns).drop(_CORRUPT_RECORD_COLUMN)
