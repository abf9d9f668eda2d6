"""Scoring of new snapshots with the saved anomaly models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlake.models.classifier import AnomalyClassifier
from marketlake.models.distance import INPUTS, DistanceModel
from marketlake.models.evaluation import latest_date, mark_test_period
from marketlake.models.registry import ModelRegistry
from marketlake.operators.cleaning import SNAPSHOT_KEY, priced_snapshots
from marketlake.operators.features import (
    price_velocity,
    rsi,
    build_snapshot_features,
    volume_spike,
)
from marketlake.operators.relational import top_n_per_key
from marketlake.plans.snapshot_log import SnapshotLog
from marketlake.session import run_concurrently
from marketlake.sources.lake import Lake


def build_model_inputs(market_df: DataFrame) -> DataFrame:
    """Build the anomaly models' per-snapshot features and ``is_test`` flag from bronze market rows."""
    features_df, max_date = run_concurrently(
        market_df.sparkSession,
        lambda: build_snapshot_features(
            market_df, volume_spike(), price_velocity(), rsi()
        ),
        lambda: latest_date(priced_snapshots(market_df)),
    )
    return mark_test_period(features_df, max_date).select(
        *SNAPSHOT_KEY, "is_test", *INPUTS, "price_change_percentage_24h"
    )


def deploy_distance_model(lake: Lake, features_df: DataFrame) -> None:
    """Fit the distance model on the rows before the test period, and release it for serving."""
    ModelRegistry(lake).release(DistanceModel.fit(features_df.filter("NOT is_test")))


def prepare_scoring(lake: Lake, history_df: DataFrame) -> None:
    """Fit the model on exported history, and preload that history. It feeds later features but isn't scored."""
    run_concurrently(
        lake.spark,
        lambda: deploy_distance_model(lake, build_model_inputs(history_df)),
        lambda: _get_snapshot_log(lake).preload(history_df),
    )


def update_scores(lake: Lake, market_df: DataFrame, model: DistanceModel) -> None:
    """Score newly loaded market snapshots, and rescore existing snapshots whose features they change."""

    def score_ingested(features_df: DataFrame) -> DataFrame:
        scored_df = model.score(features_df.filter("response_id IS NOT NULL"))
        return scored_df.select(*SNAPSHOT_KEY, "score", "is_flagged", "ingestion_date")

    _get_snapshot_log(lake).follow(
        market_df,
        lake.anomaly_scores,
        [volume_spike(), price_velocity(), rsi()],
        score_ingested,
    )


def classify_gold(lake: Lake, dates: Sequence[date] | None = None) -> None:
    """Write each snapshot's anomaly probability, as predicted by the serving classifier.

    By default, this processes gold from the last classified date inclusive, since that partition may have new rows.
    """
    registry = ModelRegistry(lake)
    table = lake.anomaly_probabilities
    version = registry.serving_version(AnomalyClassifier)
    model = registry.load(AnomalyClassifier, version)
    if dates is None:
        start_date = max(table.dates(), default=date.min)
        dates = [day for day in lake.gold.dates() if day >= start_date]
    # Deduplicate: a snapshot has one row per candle, and only the first has a price velocity.
    scored_df = model.score(
        top_n_per_key(lake.gold.read(dates), SNAPSHOT_KEY, ["open_time"])
    )
    output_columns = (
        *SNAPSHOT_KEY,
        "probability",
        lit(version).alias("model_version"),
        "ingestion_date",
    )
    table.overwrite_dates(scored_df.select(*output_columns), dates)


def _get_snapshot_log(lake: Lake) -> SnapshotLog:
    return SnapshotLog(lake, "scores")
