"""Queries that ingest API responses into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake.operators import quality
from marketlake.operators.parsing import LINEAGE_COLUMNS
from marketlake.plans import ingestion, quarantine
from marketlake.plans.runs import Run
from marketlake.queries.inputs import create_landing_zone
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.lookups import DEFAULT_SERIES
from marketlake.sources.schemas import CANDLE, MACRO, MARKET


def ingest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load market responses into bronze as typed, timestamped snapshot rows, and return their known fields."""
    return _ingest_feed(Dataset(spark, data_dir), MARKET).drop("other_fields")


def ingest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candle responses of all pairs and intervals into bronze as named, typed columns."""
    return _ingest_feed(Dataset(spark, data_dir), CANDLE)


def ingest_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the macro responses of all mapped series into bronze, with missing values as null."""
    return _ingest_feed(Dataset(spark, data_dir), MACRO)


def ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job through the market load, resume it, and return ingestion counts per feed and day."""
    dataset = Dataset(spark, data_dir)
    run = Run(Lake.scratch(spark))
    landing_zone = create_landing_zone(dataset)
    ingestion.run_ingestion(run, landing_zone, dataset.series_map(), feeds=[MARKET])
    ingestion.run_ingestion(
        Run(run.lake, run.run_id), landing_zone, dataset.series_map()
    )
    return ingestion.ingestion_report(run.lake, landing_zone)


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses and elements quarantined during ingestion, so that they can be refetched or repaired."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    ingestion.run_ingestion(
        Run(lake), create_landing_zone(dataset), dataset.series_map()
    )
    return ingestion.quarantined(lake).select(
        "source", *LINEAGE_COLUMNS, "fetched_at", "reason"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load macro responses of the default series only, then replay the other mapped series from quarantine."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    initial_series_map = dataset.series_map().filter(
        col("series_id").isin(*DEFAULT_SERIES)
    )
    ingestion.load_responses(lake, MACRO, dataset.responses(MACRO), initial_series_map)
    quarantine.replay_mapped_series(lake, dataset.series_map())
    return quarantine.build_macro_ledger(lake)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the market payload's fields and JSON types over time, to detect new fields and type changes."""
    return quality.detect_schema_drift(Dataset(spark, data_dir).responses(MARKET))


def _ingest_feed(dataset: Dataset, feed: str) -> DataFrame:
    lake = Lake.scratch(dataset.spark)
    ingestion.load_responses(
        lake,
        feed,
        create_landing_zone(dataset, [feed]).read(feed),
        dataset.series_map() if feed == MACRO else None,
    )
    return lake.bronze(feed).read()
