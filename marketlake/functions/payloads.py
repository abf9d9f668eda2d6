"""Strict parsing of JSON payloads and their numeric values."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rint,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

# Randomly generated on each run so that it can't collide with payload content.
_END_SENTINEL = uuid.uuid4().hex
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def parse_envelope(body: Column) -> Column:
    """Wrap the body in a ``[body, sentinel]`` JSON array and parse it.

    Spark's parser stops after the first JSON value and ignores trailing content. Finding the sentinel as
    the second element confirms that the body was exactly one well-formed value.
    """
    return try_parse_json(concat(lit("["), body, lit(f',"{_END_SENTINEL}"]')))


def is_well_formed(parsed_envelope: Column) -> Column:
    """Check whether the wrapped body was exactly one JSON value."""
    return text_at(parsed_envelope, "$[1]").eqNullSafe(_END_SENTINEL)


def array_at(parsed_envelope: Column, field: str | None = None) -> Column:
    """Extract the wrapped body, or one of its fields, as an array. Return null if it is not an array."""
    return try_variant_get(
        parsed_envelope, f"$[0].{field}" if field else "$[0]", "array<variant>"
    )


def text_at(value: Column, path: str) -> Column:
    """Extract the value at a JSON path as a string. Return null if it is missing or null."""
    return try_variant_get(value, path, "string")


def to_double(text: Column) -> Column:
    """Parse a decimal string, or return null. A plain cast would also accept ``1d``, ``0x1p3`` and ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_long(text: Column) -> Column:
    """Parse a decimal string that is exactly a 64-bit integer (``1000``, ``1000.0``, ``1e3``), or return null."""
    # The lambda keeps this rare case out of codegen; otherwise the generated code would be too large to compile.
    fallback = transform(array(text), _parse_integer)[0]
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).when(
        text.rlike(_DECIMAL_PATTERN), fallback
    )


def _parse_integer(text: Column) -> Column:
    def extract(pattern: str) -> Column:
        return regexp_extract(text, pattern, 1)

    # Scale is the position of the last nonzero digit relative to the decimal point, before applying the exponent.
    decimal_places = length(extract(r"\.(\d*[1-9])"))
    scale = when(decimal_places > 0, decimal_places).otherwise(
        -length(extract(r"\A[+-]?\d*[1-9](0*)"))
    )
    is_integer = scale <= zeroifnull(extract("[eE](.*)").try_cast("double"))
    is_zero = text.rlike(r"\A[+-]?[0.]+([eE]|\z)")
    in_range = F.abs(text.try_cast("double")) < 1e19
    return when(is_zero, 0).when(
        is_integer & in_range, text.try_cast("decimal(38, 0)").try_cast("long")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, classifying numbers as ``whole`` or ``fractional``."""
    spark_type = schema_of_variant(value)
    number = value.try_cast("double")
    is_integer = (
        (spark_type == "BIGINT")
        | spark_type.endswith(",0)")
        | ((spark_type == "DOUBLE") & (rint(number) == number))
    )
    return (
        when(coalesce(spark_type, lit("VOID")) == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "STRING", "string")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(is_integer, "whole")
        .otherwise("fractional")
    )
