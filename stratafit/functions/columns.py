"""Scalar column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    create_map,
    exp,
    get,
    isnan,
    lit,
    split,
    try_element_at,
    when,
)

DECISION_THRESHOLD = 0.5

# Means are rounded to this many decimals for ranking, so that summation order cannot break ties.
RANKING_DECIMALS = 9


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array from a single string literal, avoiding one expression per value."""
    return split(lit(",".join(repr(float(x)) for x in values)), ",").cast(
        "array<double>"
    )


def is_finite(column: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(column) < float("inf")


def finite_or_null(column: Column | str) -> Column:
    return when(is_finite(column), as_column(column))


def nan_to_null(column: Column | str) -> Column:
    return when(~isnan(column), as_column(column))


def encode_label(column: Column | str, codes: Mapping[str, int | str]) -> Column:
    """Map a label to its code by exact match. Unknown labels map to null."""
    lookup = create_map(*(lit(item) for pair in codes.items() for item in pair))
    return try_element_at(lookup, as_column(column)) if codes else lit(None)


def decode_label(code: Column | str, names: Sequence[str]) -> Column:
    """Map a zero-based code to its label in ``names``. Null codes map to null."""
    return get(split(lit("\n".join(names)), "\n"), as_column(code).cast("int"))


def predicted_class(
    score: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Predict class 1 for scores strictly above the threshold, so a tied vote gives class 0."""
    return (as_column(score) > threshold).cast("int")


def logistic(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def round_for_ranking(column: Column | str) -> Column:
    return F.round(column, RANKING_DECIMALS)


def format_fold_label(fold: Column | str) -> Column:
    """Format a fold number as a label, e.g. ``Fold #3``."""
    return concat(lit("Fold #"), as_column(fold).cast("string"))


def format_layers_label(layer_sizes: Column | str) -> Column:
    """Format layer sizes as a label, e.g. ``10|5`` for ``[10, 5]``. Null sizes are skipped."""
    return array_join(as_column(layer_sizes).cast("array<string>"), "|")
