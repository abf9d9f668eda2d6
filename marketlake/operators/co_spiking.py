"""Cluster coins whose alerts repeatedly occur in the same hours.

Two coins share an edge if the Jaccard similarity of their alert hours is at least 1/3. A market-wide
surge puts much of the market into one hour, so a naive self-join on the hour is infeasible.
Four exact optimizations reduce the number of comparisons and avoid skew:

1. Coins with identical sets of hours are collapsed into one node.
2. Prefix filtering: with each node's hours sorted by ascending frequency, similar nodes must have
   overlapping prefixes. The suffixes, which hold the market-wide hours, produce no candidates
   (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
3. In an hour that is still a hot key, each node is first compared with a single anchor node. Only
   connectivity matters, so nodes that end up in the hour's largest component are never paired with each other.
4. The remaining comparisons are split into tiles of bounded size and distributed across Spark tasks.

All steps operate on narrow rows. The hour arrays are joined only to the deduplicated candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    unix_seconds,
)

from marketlake.functions.severity import is_alert
from marketlake.functions.times import HOUR
from marketlake.operators.components import connected_components, with_root
from marketlake.operators.relational import attach, union_all
from marketlake.session import get_shuffle_partitions
from marketlake.sources.scratch import materialize

MIN_JACCARD = Fraction(1, 3)
_TILE_NODES = 256


def co_spiking_groups(
    snapshots: DataFrame,
    min_jaccard: Fraction = MIN_JACCARD,
    tile_nodes: int = _TILE_NODES,
) -> DataFrame:
    """Return each alerting coin's alert hour count, group ID (the group's smallest coin ID) and group size."""
    hour = floor(unix_seconds("ingested_at") / HOUR).cast("int")
    # The size of each coin's set is bounded by the time range, regardless of its alert count.
    hours = sort_array(collect_set(hour))
    coins = materialize(
        snapshots.filter(is_alert()).groupBy("coin_id").agg(hours.alias("hours"))
    )
    nodes = materialize(coins.groupBy("hours").agg(F.min("coin_id").alias("node")))

    components = connected_components(similarity_edges(nodes, min_jaccard, tile_nodes))
    members = with_root(
        attach(coins, nodes, ["hours"], "inner"), components
    ).selectExpr(
        "coin_id", "CAST(size(hours) AS bigint) AS alert_hours", "root AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return attach(members, group_sizes, ["group_id"], "inner").select(
        *members.columns, "group_size"
    )


def similarity_edges(
    nodes: DataFrame, min_jaccard: Fraction, tile_nodes: int
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as the full similarity graph."""
    prefixes = materialize(_prefix_filter_hours(nodes, min_jaccard))
    anchor = min_by("node", struct("length", "node"))
    hour_stats = prefixes.groupBy("hour").agg(
        count("*").alias("crowd"), anchor.alias("other")
    )
    anchors = hour_stats.filter(col("crowd") > tile_nodes)
    if anchors.isEmpty():
        return _verify_candidates(
            _candidate_pairs(prefixes, prefixes, min_jaccard, ["hour"]),
            nodes,
            min_jaccard,
        )

    components = connected_components(
        _verify_candidates(
            attach(prefixes, anchors, ["hour"], "inner"), nodes, min_jaccard
        )
    )
    labeled = with_root(prefixes, components)
    largest = (
        labeled.groupBy("hour", "root")
        .count()
        .groupBy("hour")
        .agg(F.max(struct("count", "root")).alias("top"))
    )
    flagged = attach(labeled, largest, ["hour"]).selectExpr(
        *prefixes.columns, "root = top.root AS is_inside"
    )
    flagged = materialize(flagged)
    inside = flagged.filter("is_inside")
    outside = flagged.filter("NOT is_inside")
    candidates = [
        _tiled_candidate_pairs(*sides, min_jaccard, tile_nodes)
        for sides in ((outside, flagged), (inside, outside))
    ]
    return union_all(
        [
            components.withColumnRenamed("root", "other"),
            _verify_candidates(union_all(candidates), nodes, min_jaccard),
        ]
    )


def _prefix_filter_hours(nodes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return one row per node and prefix hour. ``remain`` counts the node's hours from that position onward."""
    exploded = nodes.select(
        "node", size("hours").alias("length"), explode("hours").alias("hour")
    )
    # Small enough to broadcast: one row per calendar hour.
    hour_counts = broadcast(exploded.groupBy("hour").count())
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), desc("hour"))
    ranked = exploded.join(hour_counts, "hour").withColumn(
        "remain", row_number().over(frequency_window)
    )
    return ranked.filter(
        f"remain * {min_jaccard.denominator} >= length * {min_jaccard.numerator}"
    ).drop("count")


def _meets_jaccard_threshold(
    overlap: str, left_size: str, right_size: str, min_jaccard: Fraction
) -> Column:
    """Return whether two sets with ``overlap`` hours in common reach ``min_jaccard``, using integer arithmetic."""
    size_sum = f"({left_size} + {right_size})"
    return expr(
        f"{overlap} * {min_jaccard.numerator + min_jaccard.denominator} >= {size_sum} * {min_jaccard.numerator}"
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep the candidate pairs that meet the Jaccard threshold, deduplicating first so each is compared once."""
    pairs = attach(
        candidates.select("node", "other").distinct(), nodes, ["node"], "inner"
    )
    pairs = attach(
        pairs,
        nodes.selectExpr("node AS other", "hours AS other_hours"),
        ["other"],
        "inner",
    )
    is_similar = _meets_jaccard_threshold(
        "size(array_intersect(hours, other_hours))",
        "size(hours)",
        "size(other_hours)",
        min_jaccard,
    )
    return pairs.filter(is_similar).select("node", "other")


def _candidate_pairs(
    left: DataFrame, right: DataFrame, min_jaccard: Fraction, join_keys: list[str]
) -> DataFrame:
    """Pair ``left`` nodes with candidates in ``right`` that have fewer hours, or as many and a smaller node ID."""
    right_prefixes = right.filter(
        _meets_jaccard_threshold("remain", "length", "length", min_jaccard)
    ).selectExpr(
        *join_keys, "node AS other", "length AS other_length", "remain AS other_remain"
    )
    is_shorter = expr(
        "other_length < length OR (other_length = length AND other < node)"
    )
    can_meet_threshold = _meets_jaccard_threshold(
        "least(remain, other_remain)", "length", "other_length", min_jaccard
    )
    return (
        left.join(right_prefixes, join_keys)
        .filter(is_shorter & can_meet_threshold)
        .select("node", "other")
    )


def _tiled_candidate_pairs(
    left: DataFrame, right: DataFrame, min_jaccard: Fraction, tile_nodes: int
) -> DataFrame:
    """Like :func:`_candidate_pairs`, but split each hour's join into tiles of about ``tile_nodes`` nodes per side."""
    num_tiles = ceil(count("*") / tile_nodes)
    rows = left.groupBy("hour").agg(num_tiles.alias("rows"))
    columns = right.groupBy("hour").agg(num_tiles.alias("columns"))
    grid = broadcast(rows.join(columns, "hour"))
    tile_keys = ["hour", "row", "column"]
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def assign_tiles(
        prefixes: DataFrame, salt_axis: str, replicate_axis: str
    ) -> DataFrame:
        salted = prefixes.join(grid, "hour").selectExpr(
            *prefixes.columns,
            f"pmod(xxhash64(node), {salt_axis}s) AS {salt_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )
        # Tiles are small in bytes but expensive to compare, so AQE must not coalesce their partitions by size.
        return salted.repartition(num_partitions, *tile_keys)

    return _candidate_pairs(
        assign_tiles(left, "row", "column"),
        assign_tiles(right, "column", "row"),
        min_jaccard,
        tile_keys,
    )
