"""Alert thresholds and severity levels for volume spike ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Exclusive thresholds for amber and red alerts, as multiples of the trailing mean volume.
AMBER_RATIO = 2.5
RED_RATIO = 5.0


def is_alert(ratio_col: str = "vol_spike_ratio") -> Column:
    """Check whether the ratio exceeds the amber threshold. Return null for a null ratio."""
    return col(ratio_col) > AMBER_RATIO


def severity(ratio_col: str = "vol_spike_ratio") -> Column:
    """Classify the ratio as ``red``, ``amber`` or ``none``. A null ratio maps to ``none``."""
    return (
        when(col(ratio_col) > RED_RATIO, "red")
        .when(is_alert(ratio_col), "amber")
        .otherwise("none")
    )
