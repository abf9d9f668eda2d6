"""Queries that run each streaming job over a replay of the stored tables, including late data and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.cleaning import SNAPSHOT_KEY, clean_candles, snapshot_fields
from marketlake.operators.enrichment import (
    SILVER_COLUMNS,
    CandleMode,
    candles_by_day,
    daily_macro,
)
from marketlake.operators.features import FEATURE_COLUMNS
from marketlake.operators.macro import INDICATORS
from marketlake.operators.parsing import LINEAGE_COLUMNS
from marketlake.operators.relational import union_all
from marketlake.plans.live import LookupLoader
from marketlake.plans.scoring import prepare_scoring
from marketlake.plans.upserts import CURRENT_CANDLE_COLUMNS
from marketlake.session import create_empty_df, run_concurrently
from marketlake.sources import lookups
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import CANDLE, FEEDS, HISTORY_SCHEMAS, MACRO, MARKET
from marketlake.sources.scratch import materialize
from marketlake.sources.table import filter_by_dates
from marketlake.streaming import jobs
from marketlake.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses from all three feeds into bronze and return each row's entity and main measure."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        [dataset.responses(feed) for feed in FEEDS],
        lambda *streams: jobs.ingest_bronze(
            lake, dict(zip(FEEDS, streams)), dataset.series_map()
        ),
    )
    feed_columns = {
        MARKET: ("id", "current_price"),
        CANDLE: ("symbol", "volume"),
        MACRO: ("series_id", "value"),
    }

    def select_feed_columns(
        feed: str, entity_column: str, measure_column: str
    ) -> DataFrame:
        exprs = [
            f"{entity_column} AS entity",
            f"{measure_column} AS measure",
            "ingested_at",
            "ingestion_date",
        ]
        return (
            lake.bronze(feed)
            .read()
            .selectExpr(f"'{feed}' AS source", *LINEAGE_COLUMNS, *exprs)
        )

    return union_all(
        select_feed_columns(feed, *columns) for feed, columns in feed_columns.items()
    )


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and enrich snapshots as they arrive, appending each to silver once."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    load_lookups = _make_static_lookup_loader(
        dataset.history(CANDLE), dataset.pair_map(), dataset.history(MACRO)
    )
    replay(
        [_read_market_snapshots(dataset)],
        lambda market: jobs.enrich_silver(lake, market, load_lookups),
    )
    return lake.silver.read().select(*SILVER_COLUMNS)


def stream_current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of candle responses into the current candles table."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        [dataset.responses(CANDLE)],
        lambda responses: jobs.maintain_candles(lake, responses),
    )
    return lake.current_candles.read().select(*CURRENT_CANDLE_COLUMNS)


def stream_macro_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily macro table up to date as observations and their revisions arrive."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        [dataset.history(MACRO)], lambda macro: jobs.maintain_macro_daily(lake, macro)
    )
    return lake.macro_daily.read().select("date", *INDICATORS)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly price bars for the live chart from the snapshot stream."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        [_read_market_snapshots(dataset)],
        lambda market: jobs.maintain_price_bars(lake, market),
    )
    return lake.price_bars.read().drop("ingestion_date")


def stream_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five gold features from the snapshot stream, correcting them when late data arrives."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    load_lookups = _make_static_lookup_loader(
        create_empty_df(spark, HISTORY_SCHEMAS[CANDLE]),
        lookups.pair_map(spark),
        dataset.history(MACRO),
    )
    replay(
        [_read_market_snapshots(dataset)],
        lambda market: jobs.maintain_features(lake, market, load_lookups),
    )
    return lake.gold.read().select(*SNAPSHOT_KEY, *FEATURE_COLUMNS)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise amber and red volume alerts from the snapshot stream, at most one per snapshot."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        [_read_market_snapshots(dataset)],
        lambda market: jobs.raise_alerts(lake, market),
    )
    return lake.spike_alerts.read().drop("ingestion_date")


def stream_snapshot_candle_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the snapshot and candle streams, matching each snapshot to the closed hourly candle that covers it."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        [_read_market_snapshots(dataset), dataset.history(CANDLE)],
        lambda market, candles: jobs.match_candles(
            lake, market, candles, dataset.pair_map()
        ),
    )
    return lake.candle_matches.read().select(
        *SNAPSHOT_KEY, "open_time", "current_price", "close", "volume"
    )


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly landed snapshots continuously with the distance model fitted on the history."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    prepare_scoring(lake, dataset.history(MARKET))
    replay(
        [dataset.responses(MARKET)],
        lambda responses: jobs.score_anomalies(lake, responses),
    )
    return lake.anomaly_scores.read().drop("ingestion_date")


def _make_static_lookup_loader(
    candles: DataFrame, pair_map: DataFrame, macro: DataFrame
) -> LookupLoader:
    """Build a lookup loader for bronze data that is static while the stream runs, so it is cleaned only once."""
    daily_candles, macro_daily = run_concurrently(
        macro.sparkSession,
        lambda: materialize(
            candles_by_day(clean_candles(candles, pair_map), CandleMode.LATEST)
        ),
        lambda: materialize(daily_macro(macro)),
    )
    return lambda dates: (filter_by_dates(daily_candles, dates), macro_daily)


def _read_market_snapshots(dataset: Dataset) -> DataFrame:
    return snapshot_fields(dataset.history(MARKET))
