"""Scores snapshots by the Mahalanobis distance of their features from the training distribution."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, covar_pop, lit

INPUTS = ("vol_spike_ratio", "price_velocity", "rsi_14")
# 0.1% of normally distributed snapshots score higher (chi-squared, three degrees of freedom).
FLAG_THRESHOLD = 16.27
# A correlation matrix whose smallest eigenvalue is below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class DistanceModel:
    """The mean and population covariance of the inputs; both None if there were no usable training rows."""

    mean: list[float] | None
    covariance: list[list[float]] | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> DistanceModel:
        """Fit in a single pass, ignoring rows with missing inputs."""
        mean = array(*map(avg, INPUTS))
        covariance = array(
            *[array(*[covar_pop(row, column) for column in INPUTS]) for row in INPUTS]
        )
        num_rows, *moments = (
            train_df.dropna(subset=INPUTS).agg(count("*"), mean, covariance).first()
        )
        return cls(*moments) if num_rows else cls(None, None)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis distance as ``score``, and ``is_flagged``.

        The score is null for rows with a missing input, and for all rows if the covariance is singular.
        """
        squared_distance = lit(None).cast("double")
        if (whitening := self._whitening()) is not None:
            centered = [col(name) - mean for name, mean in zip(INPUTS, self.mean)]
            whitened = [
                sum(value * weight for value, weight in zip(centered, row))
                for row in whitening.tolist()
            ]
            squared_distance = sum(component * component for component in whitened)
        scored = df.withColumn("score", squared_distance)
        return scored.withColumn(
            "is_flagged", coalesce(col("score") > FLAG_THRESHOLD, lit(False))
        )

    def _whitening(self) -> np.ndarray | None:
        """Return the matrix that decorrelates the inputs and scales them to unit variance, or None if none exists."""
        if self.covariance is None:
            return None
        covariance = np.array(self.covariance)
        stddevs = np.sqrt(covariance.diagonal())
        if (
            not np.isfinite(covariance).all()
            or (stddevs <= _SINGULARITY_TOLERANCE * np.abs(self.mean)).any()
        ):
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        return (
            (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
            if eigenvalues.min() > _SINGULARITY_TOLERANCE
            else None
        )
