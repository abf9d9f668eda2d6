"""Spark pipelines for crypto market and macroeconomic time series in bronze, silver and gold tables."""

__version__ = "0.1.0"
