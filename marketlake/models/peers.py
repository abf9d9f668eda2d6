"""Clusters coins by size, volume and volatility, so that a coin can be compared with its peers.

Uses k-means with deterministic initialization: the best equal-sized split along a single measure.
The same coins therefore always give the same clusters, regardless of partitioning, and the result
is never worse than any of those splits. Spark ML's random initialization guarantees neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    ln,
    posexplode,
    struct,
    var_pop,
)

from marketlake.functions.numbers import positive_or_null
from marketlake.operators.relational import with_global_rank
from marketlake.sources.scratch import materialize

MEASURES = ("log_cap", "log_volume", "mean_abs_change")
CLUSTERS = 4

_ZSCORE_COLUMNS = tuple(f"{name}_z" for name in MEASURES)
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
_MIN_IMPROVEMENT = 0.01

Centroid = tuple[float, ...]


def coin_profiles(snapshots: DataFrame) -> DataFrame:
    """Compute the three clustering measures per coin, dropping coins with any missing."""
    profiles = snapshots.groupBy("coin_id").agg(
        ln(avg(positive_or_null(col("market_cap")))).alias("log_cap"),
        ln(avg(positive_or_null(col("total_volume")))).alias("log_volume"),
        avg(F.abs("price_change_percentage_24h")).alias("mean_abs_change"),
    )
    return profiles.dropna()


def peer_clusters(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Add ``cluster_no``. No cluster is empty as long as there are enough distinct coins."""
    materialized = materialize(profiles)
    points, num_points = _standardized(materialized)
    if not num_points:
        return materialized.withColumn("cluster_no", lit(0))
    centroids = _refine_centroids(
        points, _initial_centroids(points, num_points, num_clusters)
    )
    return points.select(
        *materialized.columns,
        _nearest_centroid(centroids)["cluster_no"].alias("cluster_no"),
    )


def _standardized(profiles: DataFrame) -> tuple[DataFrame, int]:
    moments = [
        f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
        for name in MEASURES
    ]
    num_points, *stats = profiles.selectExpr("count(*)", *moments).first()
    zscores = {
        z_col: (col(name) - mean) / stddev if stddev else lit(0.0)
        for z_col, name, (mean, stddev) in zip(_ZSCORE_COLUMNS, MEASURES, stats)
    }
    return profiles.withColumns(zscores), num_points


def _initial_centroids(
    points: DataFrame, num_points: int, num_clusters: int
) -> list[Centroid]:
    """Return the centroids of the equal-sized split along one measure with the lowest within-cluster variance."""
    stacked = points.select(
        "coin_id",
        *_ZSCORE_COLUMNS,
        posexplode(array(*MEASURES)).alias("measure", "value"),
    )
    ranked = with_global_rank(stacked, ["measure", "value", "coin_id"], "place")
    groups = (
        ranked.groupBy(
            "measure",
            expr(
                f"(place - 1 - measure * {num_points}L) * {num_clusters} div {num_points} AS part"
            ),
        )
        .agg(
            _centroid(),
            (count("*") * sum(map(var_pop, _ZSCORE_COLUMNS))).alias("spread"),
        )
        .collect()
    )
    groups.sort(key=lambda group: (group.measure, group.part))
    splits = [
        [group for group in groups if group.measure == measure]
        for measure in range(len(MEASURES))
    ]
    best_split = min(
        splits,
        key=lambda split: round(sum(group.spread for group in split) / num_points, 12),
    )
    return [tuple(group.centre) for group in best_split]


def _refine_centroids(points: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Run Lloyd's algorithm until the cost converges. No iteration increases the cost."""
    previous_cost = float("inf")
    while True:
        assigned = points.select(
            *_ZSCORE_COLUMNS, _nearest_centroid(centroids).alias("nearest")
        ).select(*_ZSCORE_COLUMNS, "nearest.*")
        outlier = F.max(struct("distance", *_ZSCORE_COLUMNS)).alias("outlier")
        clusters = (
            assigned.groupBy("cluster_no")
            .agg(_centroid(), F.sum("distance").alias("cost"), outlier)
            .collect()
        )
        means = {cluster.cluster_no: tuple(cluster.centre) for cluster in clusters}
        cost = sum(cluster.cost for cluster in clusters)
        max_distance, *farthest_point = max(cluster.outlier for cluster in clusters)

        empty_ids = [i for i in range(len(centroids)) if i not in means]
        if empty_ids and max_distance > 0:
            centroids = [
                tuple(farthest_point) if i == empty_ids[0] else centroid
                for i, centroid in enumerate(centroids)
            ]
        elif cost >= previous_cost * (1 - _MIN_IMPROVEMENT):
            return centroids
        else:
            centroids, previous_cost = [
                means.get(i, centroid) for i, centroid in enumerate(centroids)
            ], cost


def _centroid() -> Column:
    return array(*map(avg, _ZSCORE_COLUMNS)).alias("centre")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_no``."""
    candidates = []
    for cluster_no, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({z_col} - ({value!r}D), 2)"
            for z_col, value in zip(_ZSCORE_COLUMNS, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster_no} AS cluster_no)")
    return expr(f"array_min(array({', '.join(candidates)}))")
