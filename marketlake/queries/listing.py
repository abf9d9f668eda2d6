"""Discovery of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.queries import (
    bronze,
    candles,
    dashboard,
    gold,
    markets,
    models,
    quality,
    silver,
    spikes,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze,
    silver,
    gold,
    dashboard,
    updates,
    quality,
    candles,
    spikes,
    markets,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the public query functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
