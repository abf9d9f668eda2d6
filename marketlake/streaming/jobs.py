"""Structured Streaming job definitions.

Polls can be duplicated or arrive days late, and none may be dropped. A watermark would drop late data, and
without one Spark's state stores would grow unbounded. The jobs therefore keep their state in the lake's
date-partitioned tables, and each micro-batch touches only the affected partitions. Batch processing
is idempotent, which together with Spark's checkpoints gives every job exactly-once semantics.

Each job takes a ``trigger_interval`` such as ``"1 minute"``. Without one, the job processes all
available data and stops. The gold job includes the silver job, and the dashboard job
replaces the bronze, silver and gold jobs. No other two jobs share a table, so they can run
concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from marketlake.models.distance import DistanceModel
from marketlake.models.registry import ModelRegistry
from marketlake.operators import parsing
from marketlake.operators.cleaning import snapshot_fields
from marketlake.operators.relational import union_all
from marketlake.plans import incremental, live, matching, scoring, upserts
from marketlake.plans.dashboard import refresh_dashboard
from marketlake.plans.ingestion import load_responses
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import cached


def ingest_bronze(
    lake: Lake,
    responses: Mapping[str, DataFrame],
    series_map: DataFrame,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Load each feed's response stream into bronze and quarantine."""

    def process_batch(feed: str, batch_df: DataFrame, _: int) -> None:
        load_responses(lake, feed, batch_df, series_map)

    return [
        _start(
            lake,
            f"ingest_{feed}",
            stream,
            partial(process_batch, feed),
            trigger_interval,
        )
        for feed, stream in responses.items()
    ]


def feed_dashboard(
    lake: Lake,
    responses: Mapping[str, DataFrame],
    pair_map: DataFrame,
    series_map: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Process the three response streams through bronze, silver and gold, refreshing the dashboard after each batch.

    Tables from a batch rebuild are updated incrementally, and new candles and macro values also correct earlier snapshots.
    The feeds run in a single query, so each table has one writer and all feeds share one checkpoint.
    """
    combined_stream = union_all(
        stream.withColumn("feed", lit(feed)) for feed, stream in responses.items()
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            feeds = {
                feed: batch_df.filter(col("feed") == feed).select(
                    responses[feed].columns
                )
                for feed in responses
            }
            incremental.update_silver(lake, feeds, pair_map, series_map)
        incremental.update_gold(lake)
        refresh_dashboard(lake)

    return _start(
        lake, "feed_dashboard", combined_stream, process_batch, trigger_interval
    )


def enrich_silver(
    lake: Lake,
    market: DataFrame,
    lookups: live.LookupLoader,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated snapshots from a bronze market stream to silver. Lookups are loaded for every batch."""
    snapshots = snapshot_fields(market)
    return _start(
        lake,
        "enrich_silver",
        snapshots,
        lambda batch_df, _: live.append_to_silver(lake, batch_df, lookups),
        trigger_interval,
    )


def maintain_candles(
    lake: Lake, responses: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of candle responses into the current candles table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parsing.get_valid_rows(parsing.parse_candles(batch_df))) as candles:
            upserts.merge_candles(lake, candles, f"stream-{batch_id}")

    return _start(lake, "maintain_candles", responses, process_batch, trigger_interval)


def maintain_macro_daily(
    lake: Lake, macro: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the daily indicator table from a bronze macro stream."""
    return _start(
        lake,
        "maintain_macro_daily",
        macro,
        lambda batch_df, _: upserts.update_macro_daily(lake, batch_df),
        trigger_interval,
    )


def maintain_price_bars(
    lake: Lake, market: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update hourly price bars from a bronze market stream."""
    snapshots = snapshot_fields(market)
    return _start(
        lake,
        "maintain_price_bars",
        snapshots,
        lambda batch_df, _: live.update_price_bars(lake, batch_df),
        trigger_interval,
    )


def maintain_features(
    lake: Lake,
    market: DataFrame,
    lookups: live.LookupLoader,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append to silver like :func:`enrich_silver`, and update gold after every batch, correcting it for late data."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        live.append_to_silver(lake, batch_df, lookups)
        incremental.update_gold(lake)

    return _start(
        lake,
        "maintain_features",
        snapshot_fields(market),
        process_batch,
        trigger_interval,
    )


def raise_alerts(
    lake: Lake, market: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the volume alerts table from a bronze market stream."""
    snapshots = snapshot_fields(market)
    return _start(
        lake,
        "raise_alerts",
        snapshots,
        lambda batch_df, _: live.update_alerts(lake, batch_df),
        trigger_interval,
    )


def match_candles(
    lake: Lake,
    market: DataFrame,
    candles: DataFrame,
    pair_map: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join a bronze market stream with a bronze candle stream. Either side may arrive first.

    Both streams run in a single query so that they share one checkpoint.
    """
    streams = {"market": snapshot_fields(market), "candle": candles}
    combined_stream = union_all(
        stream.select(struct("*").alias(side)) for side, stream in streams.items()
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        join_inputs = [
            batch_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in streams
        ]
        matching.update_matches(lake, *join_inputs, pair_map)

    return _start(
        lake, "match_candles", combined_stream, process_batch, trigger_interval
    )


def score_anomalies(
    lake: Lake, responses: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Score snapshots from a market response stream with the active distance model.

    Call :func:`marketlake.plans.scoring.prepare_scoring` first to initialize the model and history.
    """
    model = ModelRegistry(lake).load(DistanceModel)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(parsing.get_valid_rows(parsing.parse_markets(batch_df))) as market:
            scoring.update_scores(lake, market, model)

    return _start(lake, "score_anomalies", responses, process_batch, trigger_interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
    # With a timeout, awaitTermination can return while a query is still shutting down and hasn't reported its error.
    for query in queries:
        query.awaitTermination()


def _start(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.queryName(lake.prefix + name)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{lake.root}/_progress/{name}").start()
