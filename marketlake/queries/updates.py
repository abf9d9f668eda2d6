"""Queries that build tables from the bronze history and then update them incrementally with new responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from marketlake.functions.times import utc_date
from marketlake.operators import parsing
from marketlake.operators.cleaning import SNAPSHOT_KEY
from marketlake.operators.enrichment import SILVER_COLUMNS, CandleMode
from marketlake.operators.features import FEATURE_COLUMNS
from marketlake.operators.relational import union_all
from marketlake.plans import incremental, upserts
from marketlake.plans.ingestion import import_history
from marketlake.plans.runs import Run
from marketlake.plans.transform import run_transform
from marketlake.queries.inputs import build_lake_for_update
from marketlake.session import create_empty_df, run_concurrently
from marketlake.sources import lookups
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.landing import LandingZone
from marketlake.sources.schemas import (
    CANDLE,
    FEEDS,
    HISTORY_SCHEMAS,
    MACRO,
    MARKET,
    RESPONSE_SCHEMAS,
)
from marketlake.sources.scratch import materialize, create_scratch_folder


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver, one row per snapshot, after rewriting only the date partitions affected by the responses."""
    dataset = Dataset(spark, data_dir)
    lake = build_lake_for_update(dataset, ["silver"])
    responses = {feed: dataset.responses(feed) for feed in FEEDS}
    incremental.update_silver(lake, responses, dataset.pair_map(), dataset.series_map())
    return lake.silver.read().select(*SILVER_COLUMNS)


def poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four scheduled updates over a growing landing zone and return the update log.

    The first run loads all but the last two days, the second loads the last day, the third loads the day before it
    as late data, and the fourth finds no new data.
    """
    dataset = Dataset(spark, data_dir)
    landing = LandingZone(spark, create_scratch_folder(spark, "landing"))
    lake = build_lake_for_update(dataset, ["silver"])
    poll_date = utc_date("fetched_at")
    max_date = (
        union_all(dataset.responses(feed).select("fetched_at") for feed in FEEDS)
        .agg(F.max(poll_date))
        .first()[0]
    )
    age_days = datediff(lit(max_date), poll_date)
    run_update = partial(
        incremental.run_cycle, lake, landing, dataset.pair_map(), dataset.series_map()
    )
    for in_batch in (age_days > 1, age_days == 0, age_days == 1):
        run_concurrently(
            spark,
            *[
                partial(landing.land, feed, dataset.responses(feed).filter(in_batch))
                for feed in FEEDS
            ],
        )
        run_update()
    run_update()
    return lake.update_log.read()


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold, one row per snapshot and without candles, after an update with new, late and revised rows."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    pair_map = lookups.pair_map(spark)
    feeds = (MARKET, MACRO)
    bronze = {feed: dataset.history(feed) for feed in feeds} | {
        CANDLE: create_empty_df(spark, HISTORY_SCHEMAS[CANDLE])
    }
    responses = {feed: dataset.responses(feed) for feed in feeds} | {
        CANDLE: create_empty_df(spark, RESPONSE_SCHEMAS[CANDLE])
    }
    run_concurrently(
        spark,
        lambda: import_history(Run(lake), bronze),
        lambda: run_transform(Run(lake), bronze, pair_map, CandleMode.LATEST),
    )
    incremental.update_silver(lake, responses, pair_map, dataset.series_map())
    incremental.update_gold(lake)
    return lake.gold.read().select(
        *SNAPSHOT_KEY,
        "ingestion_date",
        "current_price",
        "fed_funds_rate",
        *FEATURE_COLUMNS,
    )


def candles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into the current candles table and return each candle with its merge action."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    _, batch = run_concurrently(
        spark,
        lambda: upserts.merge_candles(lake, dataset.history(CANDLE), "history"),
        lambda: materialize(
            parsing.get_valid_rows(parsing.parse_candles(dataset.responses(CANDLE)))
        ),
    )
    upserts.merge_candles(lake, batch, "responses")
    return upserts.get_candles_with_merge_action(lake, "responses")
