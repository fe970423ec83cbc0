"""Utilities for ragged arrays, stored as flat values plus offsets like Arrow list arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list independently, so adjacent lists cannot affect its floating-point rounding."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    totals = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning zero-based codes and one occurrence's index per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = np.asarray(encoded.indices)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with its sorted indices. Expects small non-negative integers."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    sort_order = np.argsort(downcast, kind="stable")
    starts = find_run_starts(downcast[sort_order])
    return zip(downcast[sort_order[starts]].tolist(), np.split(sort_order, starts[1:]))


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column that contains no nulls."""
    lengths = np.asarray(pc.list_value_length(column), np.int64)
    return np.asarray(pc.list_flatten(column)), lengths
