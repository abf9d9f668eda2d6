"""Safe arithmetic that returns null for undefined results instead of NaN or an error."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import when


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. Uses a range check to allow Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return numerator / positive_or_null(denominator)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return ratio(part, total) * 100.0


def percent_change(before: Column, after: Column) -> Column:
    """Return the percentage change from ``before`` to ``after``, or null if ``before`` is not positive."""
    return percent_of(after - before, before)
