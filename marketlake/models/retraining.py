"""Retrains the anomaly classifier as labels accumulate, promoting a new model only if it beats the incumbent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.times import utc_date
from marketlake.models.classifier import (
    MARKET_SIGNALS,
    VOLUME_SIGNALS,
    AnomalyClassifier,
)
from marketlake.models.evaluation import evaluate_scores
from marketlake.models.registry import ModelRegistry
from marketlake.operators.cleaning import SNAPSHOT_KEY, final_labels
from marketlake.operators.relational import top_n_per_key
from marketlake.session import run_concurrently
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize

VALIDATION_DAYS = 7
INCUMBENT = "incumbent"
CANDIDATES = {
    "volume": VOLUME_SIGNALS,
    "market": MARKET_SIGNALS,
    "market_and_macro": (*MARKET_SIGNALS, "dominance", "rate_move"),
}

_RUN_SCHEMA = (
    "run_date date, candidate string, version string, validated_from date, labeled bigint, anomalies bigint, "
    "roc_auc double, brier double, is_serving boolean"
)


def retrain(
    lake: Lake,
    gold: DataFrame,
    labels: DataFrame,
    run_date: date,
    candidates: Mapping[str, Sequence[str]] = CANDIDATES,
    validation_days: int = VALIDATION_DAYS,
) -> None:
    """Retrain the classifier using only the labels available as of ``run_date``.

    Each candidate is fitted on the days before the validation period and evaluated on that period,
    alongside the serving model. The model with the lowest Brier score is promoted; a tie, or a period
    without labels, keeps the incumbent. All results are appended to the model runs table, and a run
    date that is already recorded there is skipped.
    """
    if (
        lake.model_runs.exists()
        and not lake.model_runs.read().filter(col("run_date") == run_date).isEmpty()
    ):
        return
    registry = ModelRegistry(lake)
    validation_start = run_date - timedelta(days=validation_days - 1)
    available_labels = final_labels(labels.filter(utc_date("labeled_at") <= run_date))
    labeled = gold.filter(col("ingestion_date") <= run_date).join(
        available_labels, list(SNAPSHOT_KEY)
    )
    # Snapshots are duplicated once per candle. Keep the first row, the only one with a price velocity.
    if "open_time" in gold.columns:
        labeled = top_n_per_key(labeled, SNAPSHOT_KEY, ["open_time"])
    examples = materialize(labeled)
    is_held_out = col("ingestion_date") >= validation_start

    def validate(model: AnomalyClassifier) -> dict:
        return evaluate_scores(
            model.score(examples.filter(is_held_out)),
            "probability",
            is_probability=True,
        )

    def train_candidate(name: str) -> dict:
        model = AnomalyClassifier.fit(examples.filter(~is_held_out), candidates[name])
        metrics = validate(model)
        return {"candidate": name, "version": registry.save(model, metrics), **metrics}

    def evaluate_incumbent(version: str) -> dict:
        return {
            "candidate": INCUMBENT,
            "version": version,
            **validate(registry.load(AnomalyClassifier, version)),
        }

    serving_version = registry.serving_version(AnomalyClassifier)
    incumbent_tasks = (
        [partial(evaluate_incumbent, serving_version)] if serving_version else []
    )
    results = run_concurrently(
        lake.spark,
        *incumbent_tasks,
        *[partial(train_candidate, name) for name in candidates],
    )
    best_result = min(results, key=lambda result: round(result["brier"] or 0.0, 9))
    registry.promote(AnomalyClassifier, best_result["version"])

    run_metadata = {"run_date": run_date, "validated_from": validation_start}
    records = [
        {**run_metadata, **result, "is_serving": result is best_result}
        for result in results
    ]
    lake.model_runs.append(
        lake.spark.createDataFrame(records, _RUN_SCHEMA).hint("rebalance")
    )
