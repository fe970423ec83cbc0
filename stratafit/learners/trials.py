"""Shared learner utilities: trials, blocks of examples, and scoring with fitted models.

A trial is one hyperparameter setting fitted on one split. A learner trains all trials of a sweep
together in shared scans, so a sweep costs about as many Spark jobs as a single fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Generic, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stratafit.execution import BatchMap, materialize, ensure_min_partitions
from stratafit.functions.arrays import (
    apply_tiled,
    iter_slices,
    split_batch_by,
    to_matrix,
)
from stratafit.functions.columns import DECISION_THRESHOLD, encode_label
from stratafit.operators.blocks import CachedBlocks, Sums, estimate_num_partitions
from stratafit.operators.draws import sampling_key, key_at_quantile
from stratafit.operators.ranking import top_k_per_group
from stratafit.operators.splits import FIT, TEST, UNUSED, VALIDATE, Resampling, Split
from stratafit.sources.schemas import to_ddl

Setting = TypeVar("Setting")

BLOCK_ROWS = 4096
EXAMPLE_BYTES = 512

# Minimum workload that justifies another core, counting each row once per split of its task.
MIN_ROW_USES_PER_CORE = 2000

SCORES_SCHEMA = "trial int, tested boolean, text_id bigint, label int, score double"


@dataclass(frozen=True)
class Trial(Generic[Setting]):
    split: Split
    setting: Setting


class Model(Protocol):
    def score(self, features: np.ndarray) -> np.ndarray:
        """Return one score per column of ``features``; higher scores indicate class 1."""


@dataclass(frozen=True)
class Fits:
    """The results of fitting a sequence of trials.

    ``scores`` has one row per trial (identified by index) and training or test row. ``details``
    maps each name to one value per trial. Scores above ``threshold`` predict class 1.
    ``scoring`` is the transformation that computes the scores, or None once they are materialized.
    """

    trials: Sequence[Trial]
    scores: DataFrame
    details: Mapping[str, Sequence[float]] = field(default_factory=dict)
    threshold: float = DECISION_THRESHOLD
    scoring: BatchMap | None = None

    @classmethod
    def of(cls, trials: Sequence[Trial], scoring: BatchMap, **kwargs: object) -> Fits:
        return cls(trials, scoring.frame(SCORES_SCHEMA), scoring=scoring, **kwargs)

    def stored(self) -> Fits:
        """Return a copy with materialized scores, so that consumers do not recompute them."""
        return replace(self, scores=materialize(self.scores), scoring=None)


Learner = Callable[[Resampling, Sequence[Trial]], Fits]


@dataclass(frozen=True)
class ExampleBlock:
    """A block of examples from one task. The matrices have one column per example.

    ``state`` lets a learner keep per-example values between scans.
    """

    task: str
    ids: np.ndarray
    targets: np.ndarray
    features: np.ndarray
    roles: np.ndarray
    state: np.ndarray | None = None

    @classmethod
    def of(cls, task: str, rows: pa.RecordBatch | pa.Table) -> ExampleBlock:
        matrices = (
            np.ascontiguousarray(to_matrix(rows[name]).T)
            for name in ("features", "roles")
        )
        ids = np.asarray(rows["text_id"])
        targets = np.asarray(rows["target"], np.int8)
        return cls(task, ids, targets, *matrices)

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> Iterator[ExampleBlock]:
        for task, rows in split_batch_by(batch, "task"):
            yield from (
                cls.of(task, rows[chunk])
                for chunk in iter_slices(len(rows), BLOCK_ROWS)
            )

    @classmethod
    def joined(cls, blocks: Sequence[ExampleBlock]) -> ExampleBlock:
        """Concatenate blocks of the same task, dropping their state."""
        columns = zip(*((b.ids, b.targets, b.features, b.roles) for b in blocks))
        return cls(blocks[0].task, *map(np.hstack, columns))

    def take(self, indices: np.ndarray) -> ExampleBlock:
        """Select examples by index, dropping their state."""
        columns = (self.ids, self.targets, self.features, self.roles)
        return ExampleBlock(
            self.task, *(column.take(indices, axis=-1) for column in columns)
        )

    def fitted(
        self, splits: np.ndarray | int, validates: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return each split's training mask, including validation rows unless ``validates``."""
        roles = self.roles[splits]
        return (roles == FIT) | (
            (roles == VALIDATE) & ~np.asarray(validates)[..., None]
        )


def _is_fit_row() -> Column:
    return expr(f"arrays_overlap(roles, array({FIT}Y, {VALIDATE}Y))")


def collect_first_fit_rows(
    resampling: Resampling, n_rows: int
) -> dict[str, ExampleBlock]:
    """Collect each task's first ``n_rows`` by sampling key, among rows any split trains on."""
    # Keys are uniform, so a cutoff for the first rows can be estimated and applied before ranking.
    sort_key = sampling_key("landmark")
    n_candidates = 2 * n_rows + 100
    cutoffs = {
        task: key_at_quantile(n_candidates / max(n, 1))
        for task, n in resampling.fit_sizes.items()
    }
    candidates_df = resampling.rows.filter(
        _is_fit_row() & (sort_key < encode_label("task", cutoffs))
    )
    sample = top_k_per_group(
        candidates_df, ["task"], [sort_key], n_rows, "place"
    ).toArrow()
    by_task = split_batch_by(sample.sort_by("place"), "task")
    return {task: ExampleBlock.of(task, rows) for task, rows in by_task}


def build_example_blocks(
    resampling: Resampling, state_bytes: int = 0, include_test_rows: bool = False
) -> CachedBlocks[ExampleBlock]:
    """Cache the rows that any split trains on as blocks, reserving ``state_bytes`` extra per row.

    A task with no training rows keeps its other rows, so that its trials get sums of zero.
    """
    df = resampling.rows
    row_bytes = EXAMPLE_BYTES + state_bytes
    if not include_test_rows:
        untrainable_tasks = [
            task for task, n_fit in resampling.fit_sizes.items() if not n_fit
        ]
        df = df.filter(_is_fit_row() | col("task").isin(untrainable_tasks))
    n_tasks = len(resampling.fit_sizes)
    n_splits = max(len(resampling.splits), 1)
    min_rows = 1 + MIN_ROW_USES_PER_CORE * n_tasks // n_splits
    n_partitions = estimate_num_partitions(
        df.sparkSession, resampling.n_rows, row_bytes, min_rows
    )
    return CachedBlocks(df, ExampleBlock.from_batch, n_partitions, ["task", "text_id"])


@dataclass(frozen=True)
class Moments:
    """Row count, positive class fraction, and per-feature mean and variance of a set of rows."""

    n_rows: float
    positive_share: float
    mean: np.ndarray
    variance: np.ndarray


def compute_fit_moments(
    blocks: CachedBlocks[ExampleBlock],
    trials: Sequence[Trial],
    uses_validation: Sequence[bool],
) -> list[Moments]:
    """Compute the moments of each trial's training rows in a single scan."""
    keys = [
        (t.split.task, t.split.index, flag) for t, flag in zip(trials, uses_validation)
    ]

    def compute_partial_sums(block: ExampleBlock) -> Sums:
        ones = np.ones_like(block.targets)
        terms = np.vstack([ones, block.targets, block.features, block.features**2])
        return {
            key: terms @ block.fitted(*key[1:])
            for key in set(keys)
            if key[0] == block.task
        }

    moments = {}
    for key, sums in blocks.sum(compute_partial_sums).items():
        means = sums[1:] / max(sums[0], 1)
        mean, mean_square = np.split(means[1:], 2)
        moments[key] = Moments(
            sums[0], means[0], mean, np.maximum(mean_square - mean**2, 0)
        )
    return [moments[key] for key in keys]


def group_indices_by(
    items: Iterable, key: Callable[..., Hashable]
) -> dict[Hashable, list[int]]:
    """Map each key to the indices of the items that have it."""
    indices_by_key = defaultdict(list)
    for index, item in enumerate(items):
        indices_by_key[key(item)].append(index)
    return dict(indices_by_key)


def build_score_batch(
    trial_index: int,
    ids: np.ndarray,
    targets: np.ndarray,
    roles: np.ndarray,
    scores: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``SCORES_SCHEMA`` batch for one trial, excluding the rows that it does not use."""
    is_used = roles != UNUSED
    return pa.record_batch(
        {
            "trial": np.full(is_used.sum(), trial_index, np.int32),
            "tested": roles[is_used] == TEST,
            "text_id": ids[is_used],
            "label": targets[is_used].astype(np.int32),
            "score": scores[is_used],
        }
    )


def score_trials(
    resampling: Resampling, trials: Sequence[Trial], models: Sequence[Model]
) -> DataFrame:
    """Score the training and test rows of every trial with its model in a single scan."""
    return build_scoring_map(resampling, trials, models).frame(SCORES_SCHEMA)


def build_scoring_map(
    resampling: Resampling,
    trials: Sequence[Trial],
    models: Sequence[Model],
    test_rows_only: bool = False,
) -> BatchMap:
    """Build the batch map for :func:`score_trials`. ``test_rows_only`` skips training rows."""
    trials_by_task = group_indices_by(trials, lambda trial: trial.split.task)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in ExampleBlock.from_batch(batch)
        ):
            for i in trials_by_task.get(block.task, ()):
                split, subset = trials[i].split.index, block
                if test_rows_only:
                    subset = block.take(np.flatnonzero(block.roles[split] == TEST))
                if len(subset.ids):
                    scores = apply_tiled(models[i].score, subset.features)
                    yield build_score_batch(
                        i, subset.ids, subset.targets, subset.roles[split], scores
                    )

    return BatchMap(ensure_min_partitions(resampling.rows), score_batches)


def predict(df: DataFrame, models: Mapping[int, Model], key_col: str) -> DataFrame:
    """Return one row per model and input row, with ``key_col``, the input columns and ``score``.

    ``key_col`` holds the model id. ``features`` is dropped, and null features give a null score.
    """
    passthrough = dict(df.drop("features").dtypes)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_valid = np.asarray(batch["features"].is_valid())
            features = (
                to_matrix(batch["features"].drop_null()).T.copy()
                if is_valid.any()
                else None
            )
            for model_id, model in models.items():
                scores = np.zeros(len(batch))
                if features is not None:
                    scores[is_valid] = apply_tiled(model.score, features)
                keyed = batch.select(list(passthrough)).add_column(
                    0, key_col, np.full(len(batch), model_id)
                )
                yield keyed.append_column("score", pa.array(scores, mask=~is_valid))

    return df.mapInArrow(
        score_batches, to_ddl({key_col: "bigint", **passthrough, "score": "double"})
    )
