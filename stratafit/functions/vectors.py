"""Distances and kernels between ``array<double>`` columns.

Sums use higher-order functions. Unrolling them term by term would make the generated method too
large for the JVM to JIT-compile, which is several times slower still.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    tanh,
    try_divide,
)


def as_vector(columns: Iterable[str]) -> Column:
    """Assemble the named numeric columns into a single ``array<double>`` column."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def dot_product(a: str, b: str) -> Column:
    return expr(
        f"aggregate(zip_with(`{a}`, `{b}`, (x, y) -> x * y), 0D, (s, p) -> s + p)"
    )


def squared_distance(a: str, b: str) -> Column:
    return expr(
        f"aggregate(zip_with(`{a}`, `{b}`, (x, y) -> x - y), 0D, (s, d) -> s + d * d)"
    )


def vector_distance(a: str, b: str, metric: str) -> Column:
    """Compute the Euclidean or cosine distance between two vector columns.

    Cosine distance is clipped to [0, 2], and is 1 if either vector is zero.
    """
    if metric == "euclidean":
        return sqrt(squared_distance(a, b))
    if metric != "cosine":
        raise ValueError(f"Unknown metric {metric!r}.")
    norm_product = sqrt(dot_product(a, a)) * sqrt(dot_product(b, b))
    cosine = coalesce(try_divide(dot_product(a, b), norm_product), lit(0.0))
    return least(greatest(1 - cosine, lit(0.0)), lit(2.0))


def polynomial_kernel(dot: Column, gamma: float, coef0: float, degree: int) -> Column:
    return F.pow(gamma * dot + coef0, degree)


def sigmoid_kernel(dot: Column, gamma: float, coef0: float) -> Column:
    return tanh(gamma * dot + coef0)


def rbf_kernel(squared_dist: Column, gamma: float) -> Column:
    return exp(-gamma * squared_dist)


def scale_gamma(n_features: int, variance: float | None) -> float:
    """Compute the kernel gamma from the feature count and the variance of all feature values."""
    return 1 / (n_features * variance) if variance and variance > 0 else 1.0
