"""Queries for candles and price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import candles
from marketlake.operators.candles import CANDLE_SERIES
from marketlake.operators.cleaning import (
    candle_versions,
    clean_snapshots,
    current_candles,
)
from marketlake.queries.inputs import read_market_history
from marketlake.sources.dataset import Dataset
from marketlake.sources.schemas import CANDLE


def resample_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample snapshots into hourly price bars, so that coins without exchange candles also have bars."""
    return candles.price_bars(clean_snapshots(read_market_history(spark, data_dir)))


def rollup_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each pair's minute candles into hourly bars."""
    return candles.rollup_minutes(
        current_candles(_read_candle_history(spark, data_dir))
    )


def candle_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume spike ratios for minute and hourly candles, revealing bursts that 24-hour volumes smooth out."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset.history(CANDLE)
    timeline = CANDLE_SERIES.balanced_for(history_df)
    return candles.volume_spikes(
        current_candles(history_df), dataset.pair_map(), timeline=timeline
    )


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges with no closed candle, so that they can be backfilled."""
    history_df = _read_candle_history(spark, data_dir)
    return candles.find_candle_gaps(
        candle_versions(history_df), CANDLE_SERIES.balanced_for(history_df)
    )


def check_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current candles with invalid prices, volume or timestamps, one row per violation."""
    return candles.find_candle_violations(
        current_candles(_read_candle_history(spark, data_dir))
    )


def reconcile_candle_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each closed hourly candle's volume against the sum of its minute candles."""
    return candles.reconcile_intervals(
        current_candles(_read_candle_history(spark, data_dir))
    )


def _read_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).history(CANDLE)
