"""Models trained on historical data, with the last 14 days held out as the test set.

Each model is saved with its evaluation metrics and deployed to ``lake``, which defaults to a scratch lake.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import drift, peers, retraining
from marketlake.models.classifier import AnomalyClassifier
from marketlake.models.detector import SurgeDetector, flag_top_scores
from marketlake.models.distance import DistanceModel
from marketlake.models.evaluation import evaluate_scores, latest_date, mark_test_period
from marketlake.models.forecast import VolumeForecast, daily_examples, forecast_errors
from marketlake.models.registry import ModelRegistry
from marketlake.operators import features
from marketlake.operators.cleaning import (
    COIN_DAY,
    SNAPSHOT_KEY,
    clean_snapshots,
    final_labels,
    poll_timeline,
    priced_snapshots,
)
from marketlake.operators.enrichment import daily_macro
from marketlake.operators.macro import join_daily_macro
from marketlake.plans.scoring import build_model_inputs, deploy_distance_model
from marketlake.queries.inputs import read_market_history
from marketlake.session import run_concurrently
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.schemas import MACRO, MARKET
from marketlake.sources.scratch import materialize


def anomaly_distance_scores(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Score each snapshot by squared Mahalanobis distance over spike ratio, price velocity and RSI."""
    lake = lake or Lake.scratch(spark)
    features_df = materialize(build_model_inputs(read_market_history(spark, data_dir)))
    deploy_distance_model(lake, features_df)
    return (
        ModelRegistry(lake)
        .load(DistanceModel)
        .score(features_df)
        .select(*SNAPSHOT_KEY, "is_test", "score", "is_flagged")
    )


def anomaly_detector(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Fit an unsupervised detector and flag the top 1% of scores. Labels are used only for evaluation."""
    dataset = Dataset(spark, data_dir)
    features_df = materialize(build_model_inputs(dataset.history(MARKET)))
    model = SurgeDetector.fit(features_df.filter("NOT is_test"))
    scored_df = model.score(features_df).select(*SNAPSHOT_KEY, "is_test", "score")
    test_df = scored_df.filter("is_test").join(
        final_labels(dataset.labels()), list(SNAPSHOT_KEY)
    )
    flagged_df, metrics = run_concurrently(
        spark,
        lambda: flag_top_scores(scored_df),
        lambda: evaluate_scores(test_df, "score"),
    )
    ModelRegistry(lake or Lake.scratch(spark)).release(model, metrics)
    return flagged_df


def anomaly_classifier(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train a classifier on labeled snapshots and predict each snapshot's probability of a harmful volume surge."""
    dataset = Dataset(spark, data_dir)
    labels = final_labels(dataset.labels())
    features_df = materialize(
        build_model_inputs(dataset.history(MARKET)).join(
            labels, list(SNAPSHOT_KEY), "left"
        )
    )
    model = AnomalyClassifier.fit(features_df.filter("NOT is_test"))
    scored_df = model.score(features_df).select(
        *SNAPSHOT_KEY, "is_test", "label", "probability"
    )
    metrics = evaluate_scores(
        scored_df.filter("is_test"), "probability", is_probability=True
    )
    ModelRegistry(lake or Lake.scratch(spark)).release(model, metrics)
    return scored_df


def anomaly_model_retraining(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, weeks: int = 3
) -> DataFrame:
    """Retrain the classifier at the end of each of the last ``weeks`` weeks and return each run's candidate models."""
    dataset = Dataset(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    market = dataset.history(MARKET)
    timeline_by_coin, timeline_by_poll = run_concurrently(
        spark, lambda: features.coin_timeline(market), lambda: poll_timeline(market)
    )
    silver = join_daily_macro(
        clean_snapshots(market, timeline_by_poll), daily_macro(dataset.history(MACRO))
    )
    gold = features.add_gold_features(silver, timeline_by_coin, timeline_by_poll)
    labeled_df = materialize(
        gold.join(final_labels(dataset.labels()), list(SNAPSHOT_KEY), "left_semi")
    )
    end_date = latest_date(priced_snapshots(market))
    for weeks_ago in reversed(range(weeks)):
        retraining.retrain(
            lake, labeled_df, dataset.labels(), end_date - timedelta(weeks=weeks_ago)
        )
    return lake.model_runs.read().drop("version")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in spike ratio, price velocity and RSI, to decide when to retrain.

    Each of the last 14 days is compared with the training period.
    """
    monitored_features = (
        features.volume_spike(),
        features.price_velocity(),
        features.rsi(),
    )
    features_df = features.build_snapshot_features(
        read_market_history(spark, data_dir), *monitored_features
    )
    features_df = materialize(
        features_df.select("ingestion_date", *drift.MONITORED_FEATURES)
    )
    return drift.daily_drift(features_df, latest_date(features_df))


def expected_volume_forecast(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Forecast each coin's daily volume in the test period using data available through the previous day."""
    market = read_market_history(spark, data_dir)
    daily_df, end_date = run_concurrently(
        spark,
        lambda: materialize(daily_examples(clean_snapshots(market))),
        lambda: latest_date(priced_snapshots(market)),
    )
    examples = mark_test_period(daily_df, end_date)
    model = VolumeForecast.fit(examples.filter("NOT is_test"))
    forecast = model.predict(examples.filter("is_test"))
    ModelRegistry(lake or Lake.scratch(spark)).release(model, forecast_errors(forecast))
    return forecast.select(
        *COIN_DAY, "actual_volume", "previous_volume", "predicted_volume"
    )


def coin_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into four clusters by size, volume and volatility."""
    return peers.peer_clusters(
        peers.coin_profiles(clean_snapshots(read_market_history(spark, data_dir)))
    )
