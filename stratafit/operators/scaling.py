"""Feature scalers, fitted on each task's train rows and applied to any rows of that task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    concat,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from stratafit.execution import collect_bounded, create_local_df
from stratafit.functions.arrays import safe_divide, split_batch_by
from stratafit.functions.columns import double_array
from stratafit.functions.vectors import as_vector

MAX_SCALED_COLUMNS = 20_000


@dataclass(frozen=True)
class LinearScaler:
    """Scales each column as (value - center) / scale, with statistics per task and column."""

    columns: Sequence[str]
    statistics: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values. Tasks with no train rows are unchanged."""
        scale_expr = (
            "transform(_raw, (x, i) -> (x - nvl(centers[i], 0)) / nvl(scales[i], 1))"
        )
        column_exprs = {
            name: f"_scaled[{i}] AS `{name}`" for i, name in enumerate(self.columns)
        }
        return (
            df.withColumn("_raw", as_vector(self.columns))
            .join(broadcast(self.statistics), "task", "left")
            .withColumn("_scaled", expr(scale_expr))
            .selectExpr(*(column_exprs.get(name, f"`{name}`") for name in df.columns))
        )

    def table(self, center_col: str = "center", scale_col: str = "scale") -> DataFrame:
        """Return the fitted statistics, with one row per task and feature."""
        entries = arrays_zip(lit(list(self.columns)), "centers", "scales")
        return self.statistics.select(
            "task", inline(entries).alias("feature", center_col, scale_col)
        )


def fit_standard_scaler(train_df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Fit a scaler to zero mean and unit population standard deviation.

    A constant column is scaled to exactly 0.
    """
    center_expr = "if(min(value) < max(value), avg(value), min(value))"
    return _fit_linear_scaler(
        train_df,
        columns,
        center_expr,
        "if(min(value) < max(value), stddev_pop(value), 0)",
    )


def fit_minmax_scaler(train_df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Fit a scaler that maps the train minimum to 0 and the train maximum to 1."""
    return _fit_linear_scaler(
        train_df, columns, "min(value)", "max(value) - min(value)"
    )


def fit_maxabs_scaler(train_df: DataFrame, columns: Sequence[str]) -> LinearScaler:
    """Fit a scaler that maps train values to [-1, 1], preserving signs and zeros."""
    return _fit_linear_scaler(train_df, columns, "0D", "max(abs(value))")


@dataclass(frozen=True)
class QuantileScaler:
    """Maps each value to its position in [0, 1] among evenly spaced train quantiles."""

    columns: Sequence[str]
    knots: Mapping[str, np.ndarray]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values. Tasks with no train rows are unchanged."""

        def scale_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for task, task_batch in split_batch_by(batch, "task"):
                    columns = dict(zip(task_batch.schema.names, task_batch.columns))
                    for name, knots in zip(self.columns, self.knots.get(task, ())):
                        columns[name] = _interpolate_quantile_positions(
                            knots, np.asarray(task_batch[name])
                        )
                    yield pa.record_batch(columns)

        return df.mapInArrow(scale_batches, df.schema)


def fit_quantile_scaler(
    train_df: DataFrame, columns: Sequence[str], n_intervals: int = 500
) -> QuantileScaler:
    """Fit a scaler on approximate train quantiles.

    The position error is at most 1.5 / ``n_intervals``; the minimum and maximum are exact.
    """
    probabilities = double_array(np.arange(1, n_intervals) / n_intervals)
    inner_quantiles = percentile_approx("value", probabilities, 2 * n_intervals)
    knots = concat(array(F.min("value")), inner_quantiles, array(F.max("value")))
    return QuantileScaler(columns, _collect_column_stats(train_df, columns, knots))


def _interpolate_quantile_positions(
    knots: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Interpolate linearly between knots. A value equal to repeated knots gets their midpoint."""
    last = len(knots) - 1
    left = np.searchsorted(knots, values)
    right = np.searchsorted(knots, values, "right")
    lower = np.clip(left - 1, 0, last - 1)
    interpolated = lower + safe_divide(
        values - knots[lower], knots[lower + 1] - knots[lower]
    )
    position = np.where(right > left, (left + right - 1) / 2, interpolated) / last
    return np.select([values <= knots[0], values >= knots[last]], [0.0, 1.0], position)


def _fit_linear_scaler(
    train_df: DataFrame, columns: Sequence[str], center_expr: str, scale_expr: str
) -> LinearScaler:
    stats_by_task = _collect_column_stats(
        train_df,
        columns,
        expr(f"array({center_expr}, nvl(nullif({scale_expr}, 0), 1))"),
    )
    records = [(task, *stats.T) for task, stats in stats_by_task.items()]
    schema = "task string, centers array<double>, scales array<double>"
    return LinearScaler(
        columns, create_local_df(train_df.sparkSession, records, schema)
    )


def _collect_column_stats(
    train_df: DataFrame, columns: Sequence[str], agg_expr: Column
) -> dict[str, np.ndarray]:
    """Collect a matrix of statistics for each task, with one row per column.

    ``agg_expr`` must produce an array of aggregates over ``value``.
    """
    stats_df = (
        train_df.select(
            "task", posexplode(as_vector(columns)).alias("position", "value")
        )
        .groupBy("task", "position")
        .agg(agg_expr)
    )
    stats_by_task = defaultdict(list)
    for task, _, values in sorted(
        collect_bounded(stats_df, MAX_SCALED_COLUMNS, "features")
    ):
        stats_by_task[task].append(values)
    return {task: np.array(values) for task, values in stats_by_task.items()}
