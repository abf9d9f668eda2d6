"""Snapshot features for the anomaly models. Each signal is finite, never null, and free of look-ahead."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from marketlake.functions.severity import AMBER_RATIO


def _finite_or_default(expr: str, default: float) -> str:
    return f"if(abs({expr}) < double('inf'), {expr}, {default}D)"


def _log_magnitude(expr: str) -> str:
    """Return SQL for the log-scaled magnitude, so that one outlier, such as a doubled price, doesn't dominate."""
    return f"log1p(abs({_finite_or_default(expr, 0)}))"


_PRICE_MOVE = _log_magnitude("price_change_percentage_24h")
_VOLUME_SURGE = f"ln(greatest({_finite_or_default('vol_spike_ratio', 1)}, 1D))"
_SURGE_ONSET = f"least({_VOLUME_SURGE}, ln({AMBER_RATIO}D))"

# SQL expression for each signal. Missing or non-finite features default to a neutral value.
SIGNALS = {
    "volume_surge": _VOLUME_SURGE,
    "surge_onset": _SURGE_ONSET,
    "price_move": _PRICE_MOVE,
    "surge_with_move": f"{_SURGE_ONSET} * {_PRICE_MOVE}",
    "price_speed": _log_magnitude("price_velocity"),
    "rsi_extremity": f"abs({_finite_or_default('rsi_14', 50)} - 50) / 50",
    "dominance": _log_magnitude("mcap_dominance_pct"),
    "rate_move": _log_magnitude("macro_delta_rate"),
}


def as_vector(feature_exprs: Mapping[str, str], names: Sequence[str]) -> Column:
    """Assemble the named SQL expressions into a Spark ML ``features`` vector column."""
    return array_to_vector(
        array(*[F.expr(feature_exprs[name]) for name in names])
    ).alias("features")


def weighted_sum(
    feature_exprs: Mapping[str, str], weights: Mapping[str, float], intercept: float
) -> Column:
    """Build a native column expression that evaluates a fitted linear model."""
    return sum(
        (F.expr(feature_exprs[name]) * weight for name, weight in weights.items()),
        lit(intercept),
    )
