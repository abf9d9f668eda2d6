"""Lookup tables that define what is tracked: exchange pair to coin, and macro series to indicator."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.sources.schemas import PAIR_MAP_SCHEMA, SERIES_MAP_SCHEMA

# Tracked exchange pairs and their coin IDs, used when no lookup table is provided.
DEFAULT_PAIRS = {"BTCUSDT": "bitcoin", "ETHUSDT": "ethereum"}
# Ingested macro series and their indicator names, used when no lookup table is provided.
DEFAULT_SERIES = {
    "FEDFUNDS": "fed_funds_rate",
    "CPIAUCSL": "cpi",
    "DGS10": "treasury_10y",
}


def pair_map(
    spark: SparkSession, source: str | Mapping[str, str] = DEFAULT_PAIRS
) -> DataFrame:
    """Load the ``symbol`` to ``coin_id`` lookup from a Parquet path or a mapping."""
    return _build_lookup_df(spark, source, PAIR_MAP_SCHEMA)


def series_map(
    spark: SparkSession, source: str | Mapping[str, str] = DEFAULT_SERIES
) -> DataFrame:
    """Load the ``series_id`` to ``indicator`` lookup from a Parquet path or a mapping."""
    return _build_lookup_df(spark, source, SERIES_MAP_SCHEMA)


def _build_lookup_df(
    spark: SparkSession, source: str | Mapping[str, str], schema: str
) -> DataFrame:
    if isinstance(source, str):
        return spark.read.schema(schema).parquet(source)
    # Spark knows the size of an Arrow table, unlike that of a Python list, so it can broadcast the lookup in joins.
    columns = [
        pa.array(list(values), pa.string())
        for values in (source.keys(), source.values())
    ]
    return spark.createDataFrame(
        pa.table(columns, StructType.fromDDL(schema).names), schema
    )
