"""Shared helpers for embedding operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, forall, lit

from marketlake.operators.relational import top_n_per_key


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one ``embedding`` per non-null ``vec_id``, keeping the greatest vector among duplicates."""
    with_ids = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull()
    )
    return top_n_per_key(with_ids, ["vec_id"], [desc("embedding")])


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite numbers. Never returns null."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )
