"""Exact AUC for many trials, shuffling scores as sorted runs instead of individual rows.

A sweep produces one score per trial and row, hundreds of times the size of the input table. Each
task sorts the scores of a trial, subset (train or test) and class into a run of distinct scores and
their counts. A subset that is too large for one task is range-partitioned by score, and the pairs
that span ranges are counted from the per-range totals.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from stratafit.execution import BatchMap, ScratchTable
from stratafit.operators.metrics import CONFUSION_CELLS
from stratafit.operators.ranking import sum_preceding

MAX_BUFFERED_SCORES = 1 << 22
SAMPLES_PER_RANGE = 32

_SUBSET_KEYS = ["trial", "tested"]
_METRIC_COLUMNS = ("pos", "neg", "wins", "squared_error", *CONFUSION_CELLS)
_KEY_FIELDS = {"trial": pa.int32(), "tested": pa.bool_(), "range": pa.int32()}
_RUN_SCHEMA = pa.schema(
    {**_KEY_FIELDS, "label": pa.int32(), "scores": pa.binary(), "counts": pa.binary()}
)
_SAMPLED_RUN_SCHEMA = _RUN_SCHEMA.append(pa.field("marks", pa.list_(pa.float64())))
_TOTALS_SCHEMA = pa.schema(
    _KEY_FIELDS
    | dict.fromkeys(_METRIC_COLUMNS, pa.int64())
    | dict.fromkeys(_METRIC_COLUMNS[2:4], pa.float64())
)
_PARQUET_OPTIONS = {"parquet.enable.dictionary": False, "parquet.block.size": 16 << 20}


def compute_subset_metrics(
    scores: DataFrame | BatchMap, threshold: float, rows_per_range: int | None
) -> DataFrame:
    """Compute ``auc``, ``brier`` and confusion counts at ``threshold`` per ``trial`` and ``tested``.

    Each task ranks about ``rows_per_range`` scores of a subset, or the whole subset if it is None.
    If ``scores`` is a :class:`BatchMap`, the runs are built in the Python worker that computes the
    scores.
    """
    if isinstance(scores, DataFrame):
        scores = BatchMap(
            scores.select(*_SUBSET_KEYS, "label", "score"), lambda batches: batches
        )
    if rows_per_range is None:
        runs_df = (
            scores.then(partial(_build_sorted_runs, 0.0))
            .frame(from_arrow_schema(_SAMPLED_RUN_SCHEMA))
            .drop("marks")
        )
    else:
        runs_df = _range_partition_runs(scores, rows_per_range)
    cross_range_wins = col("pos").cast("double") * sum_preceding(
        "neg", _SUBSET_KEYS, ["range"]
    )
    return (
        runs_df.groupBy(*_KEY_FIELDS)
        .applyInArrow(
            lambda table: _compute_range_totals(table, threshold),
            from_arrow_schema(_TOTALS_SCHEMA),
        )
        .withColumn("wins", col("wins") + cross_range_wins)
        .groupBy(*_SUBSET_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        .selectExpr(
            *_SUBSET_KEYS,
            "try_divide(wins, 1D * pos * neg) AS auc",
            "squared_error / (pos + neg) AS brier",
            *CONFUSION_CELLS,
        )
    )


def _range_partition_runs(scores: BatchMap, rows_per_range: int) -> DataFrame:
    """Split runs at randomly sampled range bounds, which only affect which task ranks a score."""
    n_samples = min(SAMPLES_PER_RANGE, rows_per_range)
    sampled_runs_df = scores.then(
        partial(_build_sorted_runs, n_samples / rows_per_range)
    ).frame(from_arrow_schema(_SAMPLED_RUN_SCHEMA))
    runs_df = ScratchTable(sampled_runs_df, _PARQUET_OPTIONS).rows
    bounds_expr = f"filter(sort_array(flatten(collect_list(marks))), (mark, i) -> (i + 1) % {n_samples} = 0)"
    bounds_df = runs_df.groupBy(*_SUBSET_KEYS).agg(expr(bounds_expr).alias("bounds"))
    runs_with_bounds_df = runs_df.drop("marks").join(broadcast(bounds_df), _SUBSET_KEYS)
    return runs_with_bounds_df.mapInArrow(_split_runs, from_arrow_schema(_RUN_SCHEMA))


def _build_sorted_runs(
    marked_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(0)
    for buffer in _buffer_scores(batches):
        runs = []
        for key in list(buffer):
            scores, counts = np.unique(
                np.concatenate(buffer.pop(key)), return_counts=True
            )
            samples = rng.choice(
                scores, math.floor(len(scores) * marked_share + rng.random())
            )
            runs.append(
                (
                    key >> 2,
                    bool(key & 2),
                    0,
                    key & 1,
                    *_serialize_run(scores, counts),
                    samples,
                )
            )
        yield pa.record_batch(list(zip(*runs)), _SAMPLED_RUN_SCHEMA)


def _buffer_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[int, list[np.ndarray]]]:
    """Yield bounded buffers of scores, keyed by an integer that packs trial, subset and class."""
    buffer, n_buffered = defaultdict(list), 0
    for batch in filter(len, batches):
        trial, is_test, label = (
            np.asarray(batch[name]) for name in (*_SUBSET_KEYS, "label")
        )
        keys = 4 * trial + 2 * is_test + label
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        keys = keys[order]
        scores = np.asarray(batch["score"])[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        for key, chunk in zip(keys[starts].tolist(), np.split(scores, starts[1:])):
            buffer[key].append(chunk)
        if (n_buffered := n_buffered + len(batch)) >= MAX_BUFFERED_SCORES:
            yield buffer
            buffer, n_buffered = defaultdict(list), 0
    if buffer:
        yield buffer


def _serialize_run(scores: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize a run to bytes, omitting the counts if they are all 1."""
    return scores.tobytes(), (
        counts.astype(np.int32).tobytes() if counts.max() > 1 else b""
    )


def _deserialize_run(run: dict) -> tuple[np.ndarray, np.ndarray]:
    scores = np.frombuffer(run["scores"])
    counts = np.frombuffer(run["counts"], np.int32)
    return scores, counts if len(counts) else np.ones(len(scores), np.int32)


def _split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sub_runs = []
        for run in batch.to_pylist():
            scores, counts = _deserialize_run(run)
            offsets = np.array(
                [0, *scores.searchsorted(run["bounds"], "right"), len(scores)]
            )
            for range_id in np.flatnonzero(np.diff(offsets)).tolist():
                range_slice = slice(offsets[range_id], offsets[range_id + 1])
                serialized = _serialize_run(scores[range_slice], counts[range_slice])
                sub_runs.append(
                    (run["trial"], run["tested"], range_id, run["label"], *serialized)
                )
        yield pa.record_batch(list(zip(*sub_runs)), _RUN_SCHEMA)


def _merge_runs(runs: list[dict], label: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs of one class and return its scores in ascending order with their counts."""
    class_runs = [_deserialize_run(run) for run in runs if run["label"] == label]
    scores, counts = map(
        np.concatenate, zip((np.empty(0), np.empty(0, int)), *class_runs)
    )
    order = scores.argsort()
    return scores[order], counts[order]


def _compute_range_totals(table: pa.Table, threshold: float) -> pa.Table:
    """Aggregate one score range. ``wins`` counts concordant pairs, with ties counted as half."""
    runs = table.to_pylist()
    (neg_scores, neg_counts), (pos_scores, pos_counts) = _merge_runs(
        runs, 0
    ), _merge_runs(runs, 1)
    neg_cumsum = np.append(0, neg_counts.cumsum())
    neg_below = (
        sum(
            neg_cumsum[neg_scores.searchsorted(pos_scores, side)]
            for side in ("left", "right")
        )
        / 2
    )
    tn = neg_counts[neg_scores <= threshold].sum()
    fn = pos_counts[pos_scores <= threshold].sum()
    totals = {
        **{name: runs[0][name] for name in _KEY_FIELDS},
        "pos": pos_counts.sum(),
        "neg": neg_counts.sum(),
        "wins": (pos_counts * neg_below).sum(),
        "squared_error": (pos_counts * (1 - pos_scores) ** 2).sum()
        + (neg_counts * neg_scores**2).sum(),
        "tn": tn,
        "fp": neg_counts.sum() - tn,
        "fn": fn,
        "tp": pos_counts.sum() - fn,
    }
    return pa.Table.from_pylist([totals], _TOTALS_SCHEMA)
