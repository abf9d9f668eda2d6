"""Data quality checks and audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import quality
from marketlake.operators.cleaning import (
    clean_candles,
    clean_snapshots,
    clean_snapshots_in_blocks,
    current_candles,
    priced_snapshots,
)
from marketlake.operators.enrichment import CandleMode, attach_covering_candle
from marketlake.operators.features import coin_timeline
from marketlake.operators.panels import in_utc, latest_instant
from marketlake.plans.transform import check_tables
from marketlake.queries.inputs import build_scratch_lake, read_market_history
from marketlake.sources.dataset import Dataset
from marketlake.sources.schemas import CANDLE, FEEDS, MARKET


def table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, and return the results of the nine data quality checks on the stored tables."""
    dataset = Dataset(spark, data_dir)
    lake = build_scratch_lake(dataset, CandleMode.ALL)
    check_tables(lake, dataset.bronze())
    return lake.check_results.read()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that cleaning keeps or drops per feed and day, broken down by drop reason."""
    dataset = Dataset(spark, data_dir)
    return quality.cleaning_audit(dataset.bronze(), dataset.pair_map())


def check_silver_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where candle join fan-out duplicates snapshots and distorts dominance, which still sums to 100."""
    dataset = Dataset(spark, data_dir)
    candles = clean_candles(dataset.history(CANDLE), dataset.pair_map())
    return quality.audit_silver_grain(
        clean_snapshots_in_blocks(dataset.history(MARKET)), candles
    )


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile provider prices with exchange candles per coin and day, to detect erroneous or stale prices."""
    dataset = Dataset(spark, data_dir)
    market = dataset.history(MARKET)
    candles = clean_candles(dataset.history(CANDLE), dataset.pair_map())
    return quality.compute_price_divergence(
        attach_covering_candle(clean_snapshots(market), candles)
    )


def snapshot_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report feed freshness and completeness per coin at ``as_of``, which defaults to the latest snapshot timestamp."""
    market = read_market_history(spark, data_dir)
    as_of = in_utc(as_of or latest_instant(priced_snapshots(market)))
    return quality.compute_freshness(
        priced_snapshots(market), as_of, coin_timeline(market)
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts, throttling and errors per feed and day, to show when to reduce the polling rate."""
    dataset = Dataset(spark, data_dir)
    return quality.poll_health({feed: dataset.responses(feed) for feed in FEEDS})


def unmapped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List polled pairs excluded from silver because they have no coin mapping, to show which are worth mapping."""
    dataset = Dataset(spark, data_dir)
    return quality.unmapped_pairs(
        current_candles(dataset.history(CANDLE)), dataset.pair_map()
    )
