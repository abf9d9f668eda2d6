"""Volume spike analyses over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import baselines, co_spiking, estimates, spikes
from marketlake.operators.cleaning import (
    clean_snapshots,
    final_labels,
    priced_snapshots,
)
from marketlake.operators.features import (
    coin_timeline,
    build_snapshot_features,
    volume_spike,
)
from marketlake.operators.panels import latest_instant
from marketlake.queries.inputs import read_market_history
from marketlake.sources.dataset import Dataset


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes, so that each surge is reported once."""
    market = read_market_history(spark, data_dir)
    timeline = coin_timeline(market)
    return spikes.find_spike_episodes(
        build_snapshot_features(market, volume_spike(), timeline=timeline), timeline
    )


def alert_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alerts by computing their 1-, 4- and 24-hour forward returns."""
    market = read_market_history(spark, data_dir)
    timeline = coin_timeline(market)
    features_df = build_snapshot_features(market, volume_spike(), timeline=timeline)
    return spikes.compute_forward_returns(
        features_df, latest_instant(priced_snapshots(market)), timeline=timeline
    )


def spike_heatmap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the spike heatmap that the dashboard would have shown at each hour."""
    return spikes.compute_heatmap_history(_load_spike_ratios(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert thresholds by alert count and agreement with the labels."""
    return spikes.sweep_thresholds(
        _load_spike_ratios(spark, data_dir),
        final_labels(Dataset(spark, data_dir).labels()),
    )


def spike_breadth_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spiking coins per hour, to distinguish market-wide surges from isolated ones."""
    return spikes.compute_hourly_breadth(_load_spike_ratios(spark, data_dir))


def co_spiking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of coins that repeatedly spike in the same hours, a sign of coordinated trading."""
    return co_spiking.co_spiking_groups(_load_spike_ratios(spark, data_dir))


def approx_spike_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each coin's spike ratio, to set per-coin thresholds."""
    return estimates.spike_quantiles(_load_spike_ratios(spark, data_dir))


def approx_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 30-day rolling median volume per coin and day, a baseline that is robust to earlier spikes."""
    return estimates.median_baseline(
        clean_snapshots(read_market_history(spark, data_dir))
    )


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's baseline volume by iteratively removing spikes until none remain."""
    return baselines.spike_free_baseline(
        clean_snapshots(read_market_history(spark, data_dir))
    )


def _load_spike_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_snapshot_features(read_market_history(spark, data_dir), volume_spike())
