"""Skew-resistant ranks and running totals that avoid shuffling a large group to a single task.

The sort column is split into ranges with roughly equal row counts. Window functions run within
each range, and a small table of per-range sums provides the offset from preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, when

from stratafit.functions.columns import double_array

ROWS_PER_RANGE = 50_000
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class ValueRanges:
    """Ascending range boundaries, 2**k - 1 in total. Empty ``bounds`` means a single range."""

    bounds: tuple[float, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, column: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> ValueRanges:
        """Split the finite values of a column into ranges with roughly equal row counts.

        As in range partitioning, the bounds are estimated from a sample of limited size. They only
        affect which task processes a row, never the result.
        """
        n_rows = df.count()
        if n_rows <= rows_per_range:
            return cls()
        n_ranges = min(1 << math.ceil(math.log2(n_rows / rows_per_range)), MAX_RANGES)
        fraction = min(n_ranges * SAMPLES_PER_RANGE / n_rows, 1.0)
        sample = np.sort(df.select(column).sample(fraction, seed=0).toArrow()[column])
        return cls(tuple(sample[np.arange(1, n_ranges) * len(sample) // n_ranges]))

    def number(self, column: str) -> Column:
        """Return the index of the range containing each value, using binary search."""
        if not self.bounds:
            return lit(0)
        bounds = double_array(self.bounds)
        steps = lit(
            [1 << bit for bit in reversed(range(len(self.bounds).bit_length()))]
        )
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                bounds[acc + step - 1] < col(column), acc + step
            ).otherwise(acc),
        )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    ranges: ValueRanges,
) -> DataFrame:
    """Add ``X_before`` (sum of preceding rows) and ``X_total`` (group sum) per X in ``sum_cols``.

    Each group is sorted ascending by ``order_cols``; ``ranges`` partitions the first of them.
    """
    group_window = Window.partitionBy(*group_cols)

    def build_total_exprs(order_cols: Sequence[str]) -> list[Column]:
        preceding_sums = [
            sum_preceding(name, group_cols, order_cols).alias(f"{name}_before")
            for name in sum_cols
        ]
        return preceding_sums + [
            F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols
        ]

    if not ranges.bounds:
        return df.select("*", *build_total_exprs(order_cols))
    partition_cols = [*group_cols, "_range"]
    bucketed_df = df.withColumn("_range", ranges.number(order_cols[0]))
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *(col(key).alias(f"_of_{key}") for key in partition_cols),
            *build_total_exprs(["_range"]),
        )
    )
    join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in partition_cols]
    return (
        bucketed_df.withColumns(
            {
                f"_{name}": sum_preceding(name, partition_cols, order_cols)
                for name in sum_cols
            }
        )
        .join(offsets_df, join_condition)
        .withColumns(
            {f"{n}_before": col(f"{n}_before") + col(f"_{n}") for n in sum_cols}
        )
        .drop(
            "_range",
            *(f"_of_{key}" for key in partition_cols),
            *(f"_{name}" for name in sum_cols),
        )
    )


def sum_preceding(
    column: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Sum ``column`` over the preceding rows of each group. Callers must keep the groups small."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(running_window) - col(column)


def with_global_row_number(
    df: DataFrame, sort_key: Column, tie_breaker: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number by ascending ``sort_key``. ``df`` is scanned more than once."""
    keyed_df = df.withColumns({"_value": sort_key, "one": lit(1)})
    ranges = ValueRanges.of(keyed_df, "_value")
    numbered_df = with_running_totals(
        keyed_df, [], ["_value", tie_breaker], ["one"], ranges
    )
    return numbered_df.select(*df.columns, (col("one_before") + 1).alias(output_col))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``output_col``.

    Spark also applies the limit before the shuffle, so a skewed group sends ``k`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)
