"""Boilerplate removal by cross-site line deduplication.

Line frequency can't distinguish boilerplate from content repeated within one site, but the distinct site count can.
A HyperLogLog sketch per line estimates that count. Sketches support map-side aggregation, so a line that appears
on every page of a million sites costs one small sketch per task. Exact distinct counts are computed only for lines
whose estimate is within the error margin of the threshold. Everything runs as built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from marketlake.llm.frames import document_key, unused_column_names, let
from marketlake.operators.blocks import fits_broadcast
from marketlake.sources.scratch import materialize

MIN_SITES = 5
_TRIM_CHARS = " \t\x0b\x0c\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SAFE_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    site: str = "source",
    spare_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``, and add ``n_removed_lines``.

    Lines are split on line feeds, trimmed and compared by a 128-bit hash. With ``spare_first``, the document with
    the smallest id keeps the line, which preserves one copy of a syndicated article. Each sketch has
    ``2 ** sketch_bits`` registers; fewer registers require more exact counting but don't change the result.

    All rows are returned, including duplicates. Blank lines and null or empty texts are unchanged. A text becomes
    empty if all its lines are removed. Documents with a null site are treated as one site.
    """
    key_col, removed_col = unused_column_names(docs, "key", "removed")
    occurrences = materialize(_line_occurrences(docs, site))
    boilerplate = materialize(
        _find_cross_site_lines(occurrences, min_sites, sketch_bits)
    )
    matches = _filter_occurrences(boilerplate, occurrences)
    if spare_first:
        matches = matches.filter(col("document") != col("first_document"))
    removals = matches.groupBy(col("document").alias(key_col)).agg(
        collect_set("number").alias(removed_col)
    )

    line_numbers = col(removed_col)
    output_cols = {
        "text": when(line_numbers.isNull(), col("text")).otherwise(
            _remove_lines(col("text"), line_numbers)
        ),
        "n_removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("long"),
    }
    return (
        docs.withColumn(key_col, document_key())
        .join(removals, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, removed_col)
    )


def _line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line, with its ``document``, ``site``, ``number`` and hash (``line``)."""
    numbered_lines = posexplode(split("text", "\n")).alias("number", "line")
    lines = docs.select(
        document_key().alias("document"), col(site_col).alias("site"), "text"
    )
    lines = lines.select("document", "site", numbered_lines).withColumn(
        "line", btrim("line", lit(_TRIM_CHARS))
    )
    return lines.filter(col("line") != "").withColumn("line", unhex(md5("line")))


def _filter_occurrences(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Inner join ``occurrences`` to ``lines``, broadcasting ``lines`` if it is small enough.

    Otherwise, since both sides are materialized, adaptive query execution can split skewed partitions.
    """
    return occurrences.join(
        broadcast(lines) if fits_broadcast(lines) else lines, "line"
    )


def _find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs on at least ``min_sites`` sites, with its ``first_document``."""
    error_margin = math.ceil(
        min_sites * _SAFE_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits)).alias(
            "estimate"
        ),
        F.min("document").alias("first_document"),
    )
    candidates = materialize(
        estimates.filter(col("estimate") >= min_sites - error_margin)
    )
    high_confidence = candidates.filter(col("estimate") > min_sites + error_margin)
    borderline = candidates.filter(col("estimate") <= min_sites + error_margin)

    line_sites = (
        _filter_occurrences(borderline, occurrences)
        .select("line", "first_document", "site")
        .distinct()
    )
    confirmed = (
        line_sites.groupBy("line", "first_document")
        .count()
        .filter(col("count") >= min_sites)
    )
    return high_confidence.drop("estimate").unionByName(confirmed.drop("count"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
