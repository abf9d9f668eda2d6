"""Silver layer queries that clean and join the bronze feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import cleaning, enrichment, macro
from marketlake.operators.cleaning import SNAPSHOT_KEY
from marketlake.operators.enrichment import SILVER_COLUMNS, CandleMode
from marketlake.operators.macro import INDICATORS
from marketlake.plans.transform import build_silver
from marketlake.queries.inputs import read_market_history
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import CANDLE, MACRO, MARKET


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed snapshots with a valid price, deduplicated by coin and poll."""
    return cleaning.clean_snapshots(read_market_history(spark, data_dir))


def clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each hourly candle, with its trading pair mapped to a coin."""
    dataset = Dataset(spark, data_dir)
    return cleaning.clean_candles(dataset.history(CANDLE), dataset.pair_map())


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid value of each macro observation."""
    return cleaning.clean_observations(Dataset(spark, data_dir).history(MACRO))


def pivot_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three macro indicators into columns, with one row per observation date."""
    return enrichment.daily_macro(Dataset(spark, data_dir).history(MACRO))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with one row per snapshot and hourly candle polled that day, plus that day's macro values."""
    return _build_and_read_silver(Dataset(spark, data_dir), CandleMode.ALL)


def silver_latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with exactly one row per snapshot, joining only the latest candle polled that day."""
    return _build_and_read_silver(Dataset(spark, data_dir), CandleMode.LATEST)


def enrich_covering_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot's price to the hourly candle whose interval contains its timestamp."""
    prices = clean_snapshots(spark, data_dir).select(*SNAPSHOT_KEY, "current_price")
    return enrichment.attach_covering_candle(prices, clean_candles(spark, data_dir))


def enrich_macro_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join snapshots to each indicator's latest value, so that low-frequency series aren't mostly null."""
    enriched_df = macro.join_macro_asof(
        clean_snapshots(spark, data_dir), pivot_macro(spark, data_dir)
    )
    return enriched_df.select(
        *SNAPSHOT_KEY,
        *[column for name in INDICATORS for column in (name, f"{name}_date")],
    )


def enrich_macro_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the indicator values known at its timestamp, to avoid look-ahead bias in backtests."""
    dataset = Dataset(spark, data_dir)
    market = dataset.history(MARKET)
    timeline = macro.DAILY_POLL_TIMELINE.balanced_for(cleaning.typed_snapshots(market))
    enriched_df = macro.join_macro_point_in_time(
        cleaning.clean_snapshots(market), dataset.history(MACRO), timeline=timeline
    )
    return enriched_df.select(*SNAPSHOT_KEY, *INDICATORS)


def macro_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every published value of each observation with its validity period (SCD Type 2)."""
    lake = Lake.scratch(spark)
    lake.macro_revisions.replace(
        macro.build_revision_history(Dataset(spark, data_dir).history(MACRO))
    )
    return lake.macro_revisions.read()


def _build_and_read_silver(dataset: Dataset, mode: CandleMode) -> DataFrame:
    lake = Lake.scratch(dataset.spark)
    build_silver(lake, dataset.bronze(), dataset.pair_map(), mode)
    return lake.silver.read().select(*SILVER_COLUMNS)
