"""Long-term market analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import daily, estimates, features, smoothing
from marketlake.operators.cleaning import (
    clean_snapshots_in_blocks,
    priced_snapshots,
    typed_snapshots,
)
from marketlake.operators.enrichment import daily_macro
from marketlake.operators.versions import build_value_versions
from marketlake.queries.inputs import read_market_history
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import MACRO, MARKET


def daily_coin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a summary of prices, spikes, RSI and dominance per coin and day."""
    market = read_market_history(spark, data_dir)
    lake = Lake.scratch(spark)
    features_df = features.build_snapshot_features(
        market, features.volume_spike(), features.rsi()
    )
    lake.daily_summary.replace(
        daily.coin_summary(
            features_df, features.add_dominance(clean_snapshots_in_blocks(market))
        )
    )
    return lake.daily_summary.read()


def top_coins_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten coins by market cap, with their previous day's rank."""
    return daily.top_coins(priced_snapshots(read_market_history(spark, data_dir)))


def market_and_macro_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of each coin's daily returns to bitcoin and the ten-year treasury rate."""
    dataset = Dataset(spark, data_dir)
    return daily.sensitivities(
        priced_snapshots(dataset.history(MARKET)), daily_macro(dataset.history(MACRO))
    )


def coin_symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coin's ticker history (SCD Type 2), to trace renamed coins across panels keyed by symbol."""
    market = read_market_history(spark, data_dir)
    return build_value_versions(
        priced_snapshots(market), "symbol", features.coin_timeline(market)
    )


def price_chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each coin's price history, staying within 1% of every original price."""
    market = read_market_history(spark, data_dir)
    timeline = smoothing.COIN_DAY_TIMELINE.balanced_for(typed_snapshots(market))
    return smoothing.downsample_prices(priced_snapshots(market), timeline=timeline)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market feed's distinct coin and poll counts per day and per 30 days."""
    return estimates.feed_coverage(read_market_history(spark, data_dir))
