"""Cluster blocks of candidates into near-duplicate groups without materializing a table of pairs.

Both similarity joins operate on equivalence classes of identical rows. Each class has a content
hash (``digest``), a row count (``copies``) and its smallest row id (``node``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stratafit.execution import materialize
from stratafit.llm.components import connected_components
from stratafit.llm.frames import with_salt_buckets
from stratafit.operators.joins import join_lookup

PairFinder = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

_LINKS_SCHEMA = "digest binary, node long, root long, n_links long"


def link_blocks(
    members: DataFrame, find_pairs: PairFinder, weight: Column, capacity: int
) -> DataFrame:
    """Link similar classes within each ``block`` of ``members``, which is scanned twice.

    A block whose total weight exceeds ``capacity`` is split into salt buckets (the ``lane``
    column), and each bucket pair is processed in its own task. ``find_pairs`` returns the row
    indices of the linked pairs within one bucket pair, and must report each pair in only one block.
    Each bucket pair yields one row per linked class, with the ``root`` of its local component and
    ``n_links``, its number of links to rows of other classes.
    """
    salted = with_salt_buckets(members, "block", weight, capacity, by="digest")
    return _link_bucket_pairs(
        salted, expr("sequence(0, n_lanes - 1)"), _cross_bucket_finder(find_pairs)
    )


def connect_blocks(
    members: DataFrame, find_pairs: PairFinder, weight: Column, capacity: int
) -> DataFrame:
    """Return links with the same components as :func:`link_blocks`, but inexact ``n_links``.

    A block's salt buckets are first paired along the edges of a binary tree, which takes linear
    work and connects most of a large near-duplicate cluster. After that, only members outside the
    block's largest component by weight can change the result, so only their buckets are compared
    with all others. ``find_pairs`` may report the same pair in multiple blocks.
    """
    salted = with_salt_buckets(members, "block", weight, capacity, by="digest")
    tree_neighbours = (
        "filter(array(div(lane - 1, 2), 2 * lane + 1, 2 * lane + 2), x -> x < n_lanes)"
    )
    links = _link_bucket_pairs(salted, expr(tree_neighbours), find_pairs)
    large_blocks = salted.filter("n_lanes > 2")
    if large_blocks.isEmpty():
        return links
    links = materialize(links)
    components = connected_components(links.select("node", "root"))

    def with_root(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, components, ["node"], "left")
        return joined.withColumn("root", coalesce("component_id", "node"))

    remaining_links = _link_across_roots(
        with_root(large_blocks), find_pairs, weight, capacity
    )
    return with_root(links).select(*links.columns).union(remaining_links)


def with_components(df: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``df``, which must have ``id`` and ``digest`` columns.

    A row with a null digest belongs to no class and forms a singleton component.
    """
    duplicate_links = classes.filter("copies > 1").select(
        "digest", "node", "node", col("copies") - 1
    )
    links = materialize(links.union(duplicate_links))
    link_counts = links.groupBy("digest", "node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("node", "root"))
    class_components = link_counts.join(components, "node", "left")
    return join_lookup(df, class_components, ["digest"], "left").select(
        *df.columns,
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "node", "id").alias("component_id"),
    )


def _link_across_roots(
    members: DataFrame, find_pairs: PairFinder, weight: Column, capacity: int
) -> DataFrame:
    """Link the members of each block, skipping comparisons within its largest component.

    Members of the ``root`` with the highest total weight are salted into "inner" buckets, which are
    never paired with each other. All other members go into "outer" buckets.
    """
    root_loads = members.groupBy("block", "root").agg(
        (F.sum(weight) / capacity).alias("load")
    )
    block_loads = root_loads.groupBy("block").agg(
        F.max(struct("load", "root")).alias("heaviest"), F.sum("load").alias("load")
    )
    bucket_counts = block_loads.selectExpr(
        "block",
        "heaviest.root AS inner_root",
        "ceil(heaviest.load) AS n_inner",
        "ceil(load - heaviest.load) AS n_outer",
    )
    salt = xxhash64("digest")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    is_inner = col("root") == col("inner_root")
    bucket = when(is_inner, n_outer + pmod(salt, n_inner)).otherwise(
        pmod(salt, n_outer)
    )
    n_paired_buckets = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    salted = join_lookup(
        members, bucket_counts.filter("n_outer > 0"), ["block"]
    ).withColumn("lane", bucket)
    return _link_bucket_pairs(
        salted, sequence(lit(0), n_paired_buckets - 1), _cross_bucket_finder(find_pairs)
    )


def _link_bucket_pairs(
    salted: DataFrame, paired_buckets: Column, find_pairs: PairFinder
) -> DataFrame:
    """Group each salt bucket of a block with each of its ``paired_buckets`` and link their rows."""

    def link_group(group: pa.Table) -> pa.Table:
        left, right = find_pairs(group)
        copies = group["copies"].to_numpy()
        nodes = group["node"].to_numpy()
        n_links = np.zeros(len(group), np.int64)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = _local_connected_components(nodes, left, right)
        columns = {
            "digest": group["digest"],
            "node": nodes,
            "root": roots,
            "n_links": n_links,
        }
        return pa.table(columns).filter(n_links > 0)

    return (
        salted.withColumn("other", explode(paired_buckets))
        .withColumns({"low": least("lane", "other"), "high": greatest("lane", "other")})
        .groupBy("block", "low", "high")
        .applyInArrow(link_group, _LINKS_SCHEMA)
    )


def _cross_bucket_finder(find_pairs: PairFinder) -> PairFinder:
    """Wrap ``find_pairs`` to report same-bucket pairs only when a bucket is paired with itself."""

    def find_filtered_pairs(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        (left, right), buckets = find_pairs(group), group["lane"].to_numpy()
        keep_mask = (buckets[left] != buckets[right]) | (
            group["low"][0] == group["high"][0]
        )
        return left[keep_mask], right[keep_mask]

    return find_filtered_pairs


def _local_connected_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest id in its component, within a single task.

    Uses vectorized union-find with path compression.
    """
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, parents, nodes)
    return min_node_ids[parents]
