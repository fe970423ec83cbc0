"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from stratafit.execution import materialize
from stratafit.operators.joins import join_lookup


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component_id``, its smallest reachable id.

    The smallest node of each component is omitted. The number of iterations is logarithmic in the
    length of the longest path, and each iteration is materialized to the shared folder.
    """
    endpoints = [col(name) for name in pairs_df.columns]
    ordered_df = pairs_df.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges_df = materialize(ordered_df.filter("high > low").distinct())
    while not (non_star_df := materialize(_find_non_star_nodes(edges_df))).isEmpty():
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, non_star_df)))
        )
    return edges_df.toDF("node", "component_id")


def _find_non_star_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their smallest neighbour."""
    adjacency_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    nodes_df = adjacency_df.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )
    return nodes_df.filter("least < node AND degree > 1").select("node", "least")


def _large_star(edges_df: DataFrame, non_star_df: DataFrame) -> DataFrame:
    """Reconnect the larger neighbours of each non-star node to its smallest neighbour."""
    joined_df = join_lookup(edges_df, non_star_df.toDF("low", "least"), ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(
        edges_df, edges_df.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()
