"""Reader for a folder of exported Parquet tables: bronze history, new responses, lookups and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import apply_defaults
from marketlake.sources import schemas
from marketlake.sources.schemas import CANDLE, FEEDS, MACRO, MARKET

_HISTORY_TABLES = {MARKET: "market_raw", CANDLE: "candles_raw", MACRO: "macro_raw"}


class Dataset:
    """Reads ``<folder>/<table>.parquet``, a file or a folder of files, with an explicit schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")

    def history(self, feed: str) -> DataFrame:
        """Read the append-only bronze history of one feed."""
        return self._read(_HISTORY_TABLES[feed], schemas.HISTORY_SCHEMAS[feed])

    def bronze(self) -> dict[str, DataFrame]:
        """Read the bronze history of every feed, keyed by feed name."""
        return {feed: self.history(feed) for feed in FEEDS}

    def responses(self, feed: str) -> DataFrame:
        """Read a feed's API responses that haven't been ingested into bronze yet."""
        df = self._read(f"{feed}_responses", schemas.RESPONSE_SCHEMAS[feed])
        # A single row group can take a minute to parse, so an export with few files would leave cores idle.
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, "response_id")
            if len(df.inputFiles()) < parallelism
            else df
        )

    def labels(self) -> DataFrame:
        """Read the anomaly labels for individual snapshots."""
        return self._read("anomaly_labels", schemas.LABEL_SCHEMA)

    def pair_map(self) -> DataFrame:
        """Read the mapping from exchange pair to coin."""
        return self._read("pair_map", schemas.PAIR_MAP_SCHEMA)

    def series_map(self) -> DataFrame:
        """Read the mapping from each ingested macro series to its indicator name."""
        return self._read("series_map", schemas.SERIES_MAP_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
