"""Connected components of a graph stored as a DataFrame of edges.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each iteration halves the length of a chain, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from marketlake.operators.relational import attach
from marketlake.sources.scratch import iterate_until, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``node`` and ``other``.

    The root is the smallest node of a component. Roots and isolated nodes have no output row.
    """
    directed_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    return iterate_until(
        materialize(directed_edges.distinct()),
        lambda links: _small_star(_large_star(links)),
        _is_star_forest,
    )


def with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return attach(df, components, ["node"]).withColumn("root", coalesce("root", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return attach(links, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = attach(links, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND any(points) AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
