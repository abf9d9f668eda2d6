"""Forecasts each coin's next-day volume as a baseline for detecting surges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    max_by,
    percentile,
)

from marketlake.models.signals import as_vector, weighted_sum
from marketlake.operators.cleaning import COIN_DAY
from marketlake.operators.daily import previous_day_value

_BASELINE_DAYS = 14
# The range of log values for which exp() returns a positive, finite double.
_LOG_RANGE = (-745.0, 709.78)

# Features known by the end of the previous day, relative to that day's volume so that one model fits all coins.
_TERMS = {
    "closing": "ln(previous_closing) - ln(previous_volume)",
    "lowest": "ln(previous_lowest) - ln(previous_volume)",
    "usual": "ln(usual_volume) - ln(previous_volume)",
    "weekend": "CASE weekday(ingestion_date) WHEN 5 THEN 1D WHEN 0 THEN -1D ELSE 0D END",
}


def daily_examples(snapshots: DataFrame) -> DataFrame:
    """Build one example with lagged features per coin and day, where that day and the previous one have volume."""
    daily_volumes = (
        snapshots.filter("total_volume > 0")
        .groupBy(*COIN_DAY)
        .agg(
            avg("total_volume").alias("volume"),
            max_by("total_volume", "ingested_at").alias("closing"),
            F.min("total_volume").alias("lowest"),
        )
    )
    baseline_window = (
        Window.partitionBy("coin_id")
        .orderBy("ingestion_date")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    examples = daily_volumes.select(
        *COIN_DAY,
        col("volume").alias("actual_volume"),
        *[
            previous_day_value(name).alias(f"previous_{name}")
            for name in ("volume", "closing", "lowest")
        ],
        percentile("volume", 0.5).over(baseline_window).alias("usual_volume"),
    )
    return examples.filter("previous_volume IS NOT NULL")


@dataclass(frozen=True)
class VolumeForecast:
    """A linear model of the day-over-day change in a coin's log volume."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> VolumeForecast:
        """Fit on all examples. If there are none, the model predicts the previous day's volume."""
        if not (num_rows := examples.count()):
            return cls(0.0, {})
        log_change = expr("ln(actual_volume) - ln(previous_volume) AS label")
        train_df = examples.select(log_change, as_vector(_TERMS, list(_TERMS)))
        # Part of the regularization acts as a fixed prior on the weights, so it weakens as examples accumulate.
        model = LinearRegression(solver="normal", regParam=0.01 + 1 / num_rows).fit(
            train_df
        )
        return cls(
            model.intercept, dict(zip(_TERMS, model.coefficients.toArray().tolist()))
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_volume``."""
        log_volume = ln("previous_volume") + weighted_sum(
            _TERMS, self.weights, self.intercept
        )
        log_min, log_max = map(lit, _LOG_RANGE)
        return examples.withColumn(
            "predicted_volume", exp(least(greatest(log_volume, log_min), log_max))
        )


def forecast_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error in log volume for the forecast and for the naive previous-day baseline."""
    errors = [
        f"avg(abs(ln({name}_volume) - ln(actual_volume))) AS {name}_error"
        for name in ("predicted", "previous")
    ]
    return predictions.selectExpr("count(*) AS days", *errors).first().asDict()
