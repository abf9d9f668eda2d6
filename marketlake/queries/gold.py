"""Gold layer queries for individual features and full table builds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import features, smoothing
from marketlake.operators.cleaning import (
    SNAPSHOT_KEY,
    clean_snapshots_in_blocks,
    priced_snapshots,
)
from marketlake.operators.enrichment import SILVER_COLUMNS, CandleMode, daily_macro
from marketlake.operators.features import FEATURE_COLUMNS, coin_timeline
from marketlake.operators.macro import INDICATORS, join_daily_macro
from marketlake.plans.ingestion import import_history
from marketlake.plans.runs import Run
from marketlake.plans.transform import run_refresh
from marketlake.queries.inputs import (
    build_scratch_lake,
    create_landing_zone,
    read_market_history,
)
from marketlake.session import run_concurrently
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import MACRO, MARKET


def feature_volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each snapshot's volume to the coin's 30-day rolling mean."""
    features_df = features.build_snapshot_features(
        read_market_history(spark, data_dir), features.volume_spike()
    )
    return features_df.select(*SNAPSHOT_KEY, "total_volume", "vol_spike_ratio")


def spike_ratio_lookbacks(
    spark: SparkSession, data_dir: str, days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the volume spike ratio with one column per lookback window."""
    ratios = [
        features.volume_spike(lookback, f"ratio_{lookback}d") for lookback in days
    ]
    features_df = features.build_snapshot_features(
        read_market_history(spark, data_dir), *ratios
    )
    return features_df.select(*SNAPSHOT_KEY, *[ratio.name for ratio in ratios])


def feature_price_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change between each coin's consecutive snapshots, in percent per minute."""
    features_df = features.build_snapshot_features(
        read_market_history(spark, data_dir), features.price_velocity()
    )
    return features_df.select(*SNAPSHOT_KEY, "current_price", "price_velocity")


def feature_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's relative strength index (RSI) using 14-snapshot simple moving averages."""
    features_df = features.build_snapshot_features(
        read_market_history(spark, data_dir), features.rsi()
    )
    return features_df.select(*SNAPSHOT_KEY, "current_price", "rsi_14")


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI with Wilder's smoothing over each coin's full history."""
    market = read_market_history(spark, data_dir)
    return smoothing.compute_wilder_rsi(
        priced_snapshots(market), timeline=coin_timeline(market)
    )


def feature_macro_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in both interest rates from their latest values in the preceding seven days."""
    dataset = Dataset(spark, data_dir)
    market = dataset.history(MARKET)
    features_df = features.add_features(
        join_daily_macro(priced_snapshots(market), daily_macro(dataset.history(MACRO))),
        features.rate_change(),
        features.rate_change("treasury_10y", "treasury_delta"),
        timeline=coin_timeline(market),
        drop_repeats=True,
    )
    return features_df.select(
        *SNAPSHOT_KEY,
        "fed_funds_rate",
        "macro_delta_rate",
        "treasury_10y",
        "treasury_delta",
    )


def feature_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's share of the total market cap per poll."""
    features_df = features.add_dominance(
        clean_snapshots_in_blocks(read_market_history(spark, data_dir))
    )
    return features_df.select(*SNAPSHOT_KEY, "market_cap", "mcap_dominance_pct")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold with all candles. Features count every row produced by the candle join's fan-out."""
    return (
        build_scratch_lake(Dataset(spark, data_dir), CandleMode.ALL)
        .gold.read()
        .select(*SILVER_COLUMNS, *FEATURE_COLUMNS)
    )


def gold_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold with one row per snapshot, so that join fan-out doesn't distort the features."""
    return (
        build_scratch_lake(Dataset(spark, data_dir), CandleMode.LATEST)
        .gold.read()
        .select(*SILVER_COLUMNS, *FEATURE_COLUMNS)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the responses to the bronze history, rebuild and validate silver and gold, and return gold."""
    dataset = Dataset(spark, data_dir)
    run = Run(Lake.scratch(spark))
    landing, _ = run_concurrently(
        spark,
        lambda: create_landing_zone(dataset),
        lambda: import_history(run, dataset.bronze()),
    )
    run_refresh(run, landing, dataset.pair_map(), dataset.series_map())
    return run.lake.gold.read().select(
        *SNAPSHOT_KEY,
        "open_time",
        "ingestion_date",
        "current_price",
        "close",
        *INDICATORS,
        *FEATURE_COLUMNS,
    )
