"""Exact search for each feature's best split threshold, over all pairs of adjacent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, min_by, struct

from stratafit.operators.ranking import ROWS_PER_RANGE, ValueRanges, with_running_totals

GAIN_DECIMALS = 12


def find_best_thresholds(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return the best split of each group that has at least two distinct values.

    The result has the ``threshold``, its Gini ``gain``, ``n_left`` and ``n_right``.
    ``counts_df`` holds the ``neg`` and ``pos`` row counts of each distinct ``value``, and is
    scanned more than once. Gains are compared at ``GAIN_DECIMALS`` decimal places, and ties go to
    the smaller threshold.
    """
    ranges = ValueRanges.of(counts_df, "value", rows_per_range)
    # Each value bounds two candidate splits: it is the largest value on the left of one, and the
    # smallest on the right of the previous one.
    boundaries_df = with_running_totals(
        counts_df, group_cols, ["value"], ["neg", "pos"], ranges
    ).selectExpr(
        *group_cols,
        "value",
        "neg_total",
        "pos_total",
        "stack(2, neg_before + neg, pos_before + pos, neg_before, pos_before) AS (neg, pos)",
    )
    weighted_gini = "2D * ({0}) * ({1}) / ({0} + {1})".format
    impurity_decrease = " - ".join(
        [weighted_gini("neg_total", "pos_total"), weighted_gini("neg", "pos")]
        + [weighted_gini("neg_total - neg", "pos_total - pos")]
    )
    candidates_df = (
        boundaries_df.filter("neg + pos BETWEEN 1 AND neg_total + pos_total - 1")
        .groupBy(*group_cols, "neg", "pos", "neg_total", "pos_total")
        .agg(avg("value").alias("threshold"))
        .selectExpr(
            *group_cols,
            "threshold",
            f"({impurity_decrease}) / (neg_total + pos_total) AS gain",
            "neg + pos AS n_left",
            "neg_total + pos_total - neg - pos AS n_right",
        )
        .withColumn("gain", expr(f"if(gain < 1e-{GAIN_DECIMALS}, 0, gain)"))
    )
    sort_key = struct(-F.round("gain", GAIN_DECIMALS), "threshold")
    best_split = min_by(struct("threshold", "gain", "n_left", "n_right"), sort_key)
    return (
        candidates_df.groupBy(*group_cols)
        .agg(best_split.alias("best"))
        .select(*group_cols, "best.*")
    )
