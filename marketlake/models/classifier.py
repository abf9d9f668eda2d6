"""Supervised classifier that separates harmful anomalies from benign volume surges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from marketlake.models.signals import SIGNALS, as_vector, weighted_sum
from marketlake.sources.scratch import cached

VOLUME_SIGNALS = ("volume_surge", "surge_onset")
MARKET_SIGNALS = (
    *VOLUME_SIGNALS,
    "price_move",
    "surge_with_move",
    "price_speed",
    "rsi_extremity",
)


@dataclass(frozen=True)
class AnomalyClassifier:
    """A logistic regression on named signals."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, labeled: DataFrame, signals: Sequence[str] = MARKET_SIGNALS
    ) -> AnomalyClassifier:
        """Fit on rows with a non-null ``label``. Fall back to the smoothed base rate if either class is missing."""
        examples = labeled.filter("label IS NOT NULL").select(
            col("label").cast("double"), as_vector(SIGNALS, signals)
        )
        with cached(examples):
            num_rows, num_anomalies = examples.selectExpr(
                "count(*)", "count_if(label = 1)"
            ).first()
            if not 0 < num_anomalies < num_rows:
                return cls(
                    math.log((num_anomalies + 1) / (num_rows - num_anomalies + 1)), {}
                )
            # Newton's method converges in a few passes over the data, while gradient methods need dozens.
            # Regularization acts as a fixed prior on the weights, so it weakens as labels accumulate.
            model = GeneralizedLinearRegression(
                family="binomial", regParam=5 / num_rows, tol=1e-3
            ).fit(examples)
        return cls(
            model.intercept, dict(zip(signals, model.coefficients.toArray().tolist()))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` that a snapshot is an anomaly."""
        return df.withColumn(
            "probability",
            1 / (1 + exp(-weighted_sum(SIGNALS, self.weights, self.intercept))),
        )
