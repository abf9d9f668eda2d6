"""Unsupervised anomaly detection for snapshots."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, desc, expr, greatest, lit, stddev_pop

from marketlake.models.signals import SIGNALS
from marketlake.operators.cleaning import SNAPSHOT_KEY
from marketlake.operators.relational import with_global_rank

# Volume is the primary monitored signal, so it is weighted as much as the two price signals combined.
_WEIGHTS = {"volume_surge": 1.0, "price_move": 0.75, "price_speed": 0.25}
FLAGGED_FRACTION = Fraction(1, 100)


@dataclass(frozen=True)
class SurgeDetector:
    """An anomaly detector based on each signal's mean (``levels``) and standard deviation (``spreads``).

    A snapshot's score is the weighted sum of its signals' positive z-scores. Unlike a distance metric,
    this doesn't treat unusually low activity as an anomaly, and it doesn't discount a surge that
    coincides with a price move.
    """

    levels: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> SurgeDetector:
        signals = [expr(SIGNALS[name]) for name in _WEIGHTS]
        moments = train_df.agg(
            *[array(avg(signal), stddev_pop(signal)) for signal in signals]
        )
        # Floating-point sums depend on row order, so round them to make fits reproducible.
        means, stddevs = zip(
            *([round(value or 0.0, 9) for value in pair] for pair in moments.first())
        )
        return cls(dict(zip(_WEIGHTS, means)), dict(zip(_WEIGHTS, stddevs)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, which is finite, never null and higher for more anomalous snapshots."""
        weighted_zscores = [
            greatest(expr(SIGNALS[name]) - self.levels[name], lit(0.0))
            * (weight / (self.spreads[name] or 1.0))
            for name, weight in _WEIGHTS.items()
        ]
        return df.withColumn("score", sum(weighted_zscores))


def flag_top_scores(
    scored: DataFrame, fraction: Fraction = FLAGGED_FRACTION
) -> DataFrame:
    """Add ``is_flagged``, true for exactly the top ``fraction`` of snapshots by score, rounding the count up."""
    ranked = with_global_rank(scored, [desc("score"), *SNAPSHOT_KEY], "_place")
    return ranked.withColumn(
        "is_flagged", col("_place") <= math.ceil(ranked.count() * fraction)
    ).drop("_place")
