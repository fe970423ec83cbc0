"""Box plot statistics per feature and class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    first,
    floor,
    greatest,
    percentile_approx,
    posexplode,
    when,
)

from stratafit.execution import materialize
from stratafit.functions.columns import decode_label, is_finite
from stratafit.functions.vectors import as_vector
from stratafit.operators.ranking import ValueRanges, with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-12

_GROUP_KEYS = ["position", "target"]


def compute_class_profile(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per feature and ``target``.

    Quartiles are linearly interpolated from cumulative counts of distinct values, because Spark's
    exact ``percentile`` would aggregate an entire class in a single task.
    """
    counts_df = materialize(
        _unpivot_finite_values(df, feature_cols).groupBy(*_GROUP_KEYS, "value").count()
    )
    cumulative_df = with_running_totals(
        counts_df, _GROUP_KEYS, ["value"], ["count"], ValueRanges.of(counts_df, "value")
    )
    quartiles_df = cumulative_df.groupBy(*_GROUP_KEYS).agg(
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        )
    )
    value = col("value")
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    distance_past_fence = greatest(
        col("q1") - fence_offset - value, value - (col("q3") + fence_offset)
    )
    is_inlier = distance_past_fence <= FENCE_TOLERANCE
    # The quartiles are safe to broadcast: one row per feature and class.
    profile_df = (
        counts_df.join(broadcast(quartiles_df), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("count").alias("n"),
            *(first(name).alias(name) for name in QUARTILES),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
        )
    )
    return _with_feature_names(profile_df, feature_cols)


def compute_approx_class_profile(
    df: DataFrame, feature_cols: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max in a single scan."""
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    profile_df = (
        _unpivot_finite_values(df, feature_cols)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )
    return _with_feature_names(profile_df, feature_cols)


def _unpivot_finite_values(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    values = posexplode(as_vector(feature_cols)).alias("position", "value")
    return df.select("target", values).filter(is_finite("value"))


def _with_feature_names(
    profile_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    feature_name = decode_label("position", feature_cols)
    return profile_df.select(feature_name.alias("feature"), *profile_df.columns[1:])


def _interpolate_quantile(quantile: float) -> Column:
    """Return an aggregate that interpolates the sorted values at position (n - 1) * quantile."""
    position = (col("count_total") - 1) * quantile
    lower, upper = (
        F.max(when(col("count_before") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * first(position - floor(position))
