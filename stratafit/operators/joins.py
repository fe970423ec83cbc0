"""Join strategies for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, pmod

from stratafit.execution import ScratchTable, create_local_df

ROWS_PER_SALT_BUCKET = 500_000
MAX_HOT_KEYS = 4096
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20


class JoinStrategy(Protocol):
    def __call__(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to a lookup table with few rows per key. ``on[0]`` may be skewed."""


def broadcast_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a lookup table already known to be within ``MAX_BROADCAST_ROWS``."""
    return rows.join(broadcast(lookup_df), list(on), how)


@dataclass(frozen=True)
class SaltedJoin:
    """A :class:`JoinStrategy` that salts hot keys and replicates their lookup rows per salt bucket.

    ``hot_keys`` holds at most ``MAX_HOT_KEYS`` keys, so it is safe to broadcast. Any key dropped by
    that limit has less than ``1 / MAX_HOT_KEYS`` of the rows. It is None if there are no hot keys.
    """

    hot_keys: DataFrame | None

    @classmethod
    def for_key(
        cls, rows: DataFrame, key: str, rows_per_lane: int = ROWS_PER_SALT_BUCKET
    ) -> SaltedJoin:
        """Detect the hot keys of ``rows`` in a single aggregation."""
        return cls.from_counts(rows.groupBy(key).count(), key, rows_per_lane)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, key: str, rows_per_lane: int = ROWS_PER_SALT_BUCKET
    ) -> SaltedJoin:
        """Detect hot keys from a DataFrame with a precomputed ``count`` per key."""
        skewed_keys_df = counts.select(key, "count").filter(
            col("count") > rows_per_lane
        )
        hot_key_counts = (
            skewed_keys_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
        )
        if not hot_key_counts:
            return cls(None)
        buckets_per_key = [
            (value, math.ceil(count / rows_per_lane)) for value, count in hot_key_counts
        ]
        ddl = f"_key {dict(counts.dtypes)[key]}, _lanes int"
        return cls(create_local_df(counts.sparkSession, buckets_per_key, ddl))

    def __call__(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        if self.hot_keys is None:
            return rows.join(lookup_df, list(on), how)
        salted_df = self._with_lanes(rows, on[0]).select(
            *rows.columns, pmod(F.hash(*rows.columns), col("_lanes")).alias("_lane")
        )
        replicated_df = self._with_lanes(lookup_df, on[0]).select(
            *lookup_df.columns, explode(expr("sequence(0, _lanes - 1)")).alias("_lane")
        )
        return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")

    def _with_lanes(self, rows: DataFrame, key: str) -> DataFrame:
        bucket_counts_df = broadcast(self.hot_keys.withColumnRenamed("_key", key))
        return rows.join(bucket_counts_df, key, "left").fillna({"_lanes": 1})


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of unknown size, materializing it first to choose a join strategy.

    A small lookup is broadcast. A large one is shuffled, with the hot keys of ``rows`` salted.
    """
    lookup_table = ScratchTable(lookup_df)
    if (
        lookup_table.n_bytes() <= MAX_BROADCAST_BYTES
        and lookup_table.rows.count() <= MAX_BROADCAST_ROWS
    ):
        return broadcast_join(rows, lookup_table.rows, on, how)
    return SaltedJoin.for_key(rows, on[0])(rows, lookup_table.rows, on, how)
