"""Model selection for any learner: cross-validation, grid search, learning curves and reports.

These differ only in how the data is split: folds for cross-validation, repeated splits for a
learning curve, and training samples for a holdout report.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, when

from stratafit.execution import create_local_df
from stratafit.functions.columns import DECISION_THRESHOLD
from stratafit.learners.score_runs import compute_subset_metrics
from stratafit.learners.trials import Fits, Model, Setting, Trial, predict
from stratafit.operators.metrics import CONFUSION_CELLS, accuracy, auc_from_counts
from stratafit.operators.ranking import ValueRanges
from stratafit.operators.splits import Resampling
from stratafit.sources.schemas import to_ddl

ROWS_PER_TASK = 250_000

_SUBSET_KEYS = ["trial", "tested"]


def build_param_grid(base: Setting, **param_values: Iterable) -> list[Setting]:
    """Return a copy of ``base`` for every combination of the given hyperparameter values."""
    combinations = itertools.product(*param_values.values())
    return [replace(base, **dict(zip(param_values, values))) for values in combinations]


def build_trials(
    resampling: Resampling, settings: Mapping[str, Sequence[Setting]]
) -> list[Trial]:
    """Create a trial for every combination of a task's splits and hyperparameter settings."""
    return [
        Trial(split, setting)
        for split in resampling.splits
        for setting in settings.get(split.task, ())
    ]


def describe_trials(
    spark: SparkSession,
    trials: Sequence[Trial],
    label_types: Mapping[str, str],
    details: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Return one metadata row per trial with its index, task, labels, split sizes and details.

    ``label_types`` maps the names of split labels and setting attributes to their column types.
    """
    details = details or {}

    def get_label(trial: Trial, name: str) -> object:
        split_labels = trial.split.labels
        return (
            split_labels[name] if name in split_labels else getattr(trial.setting, name)
        )

    records = [
        (
            trial_id,
            trial.split.task,
            *(get_label(trial, name) for name in label_types),
            trial.split.n_fit,
            trial.split.n_test,
            *(float(values[trial_id]) for values in details.values()),
        )
        for trial_id, trial in enumerate(trials)
    ]
    columns = {
        "trial": "int",
        "task": "string",
        **label_types,
        "n_fit": "bigint",
        "n_test": "bigint",
    }
    return create_local_df(
        spark, records, to_ddl(columns | dict.fromkeys(details, "double"))
    )


def evaluate_trials(
    fits: Fits, label_types: Mapping[str, str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each trial's metadata, train and test AUC, and test confusion counts.

    Train and test Brier scores are included when the scores are probabilities.
    """
    trials_df = describe_trials(
        fits.scores.sparkSession, fits.trials, label_types, fits.details
    )
    is_large = any(
        max(t.split.n_fit, t.split.n_test) > rows_per_task for t in fits.trials
    )
    scores = fits.scoring or fits.scores
    metrics_df = compute_subset_metrics(
        scores, fits.threshold, rows_per_task if is_large else None
    )
    return _join_subset_metrics(trials_df, metrics_df, fits.threshold)


def compute_test_aucs(fits: Fits) -> list[float | None]:
    """Return the test AUC of each trial."""
    is_large = any(trial.split.n_test > ROWS_PER_TASK for trial in fits.trials)
    test_df = fits.scores.filter("tested")
    rows_per_range = ROWS_PER_TASK if is_large else None
    auc_df = compute_subset_metrics(test_df, fits.threshold, rows_per_range).select(
        "trial", "auc"
    )
    return list(map(dict(auc_df.collect()).get, range(len(fits.trials))))


def evaluate_from_counts(
    trials_df: DataFrame, counts_df: DataFrame, ranges: ValueRanges, threshold: float
) -> DataFrame:
    """Like :func:`evaluate_trials`, but from class counts per trial, subset and distinct score."""
    prediction = f"int(score > {threshold})"
    metric_exprs = {
        "tn": f"neg * (1 - {prediction})",
        "fp": f"neg * {prediction}",
        "fn": f"pos * (1 - {prediction})",
        "tp": f"pos * {prediction}",
        "squared_error": "pos * pow(1 - score, 2) + neg * pow(score, 2)",
    }
    terms_df = counts_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )
    brier = F.expr("squared_error / (n_pos + n_neg)")
    metrics_df = auc_from_counts(
        terms_df, _SUBSET_KEYS, ranges, list(metric_exprs)
    ).withColumn("brier", brier)
    return _join_subset_metrics(trials_df, metrics_df, threshold)


def _join_subset_metrics(
    trials_df: DataFrame, metrics_df: DataFrame, threshold: float
) -> DataFrame:
    metric_names = ["auc", "brier"] if threshold == DECISION_THRESHOLD else ["auc"]
    pivoted_df = metrics_df.groupBy("trial").agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE tested = {is_test}) AS {subset}_{name}")
            for name in metric_names
            for subset, is_test in (("train", False), ("test", True))
        ),
        *(
            F.expr(f"max({cell}) FILTER (WHERE tested) AS {cell}")
            for cell in CONFUSION_CELLS
        ),
    )
    return (
        trials_df.join(pivoted_df, "trial", "left")
        .fillna(0, list(CONFUSION_CELLS))
        .drop("trial")
    )


def mean_over_splits(
    metrics_df: DataFrame, by: Sequence[str], count_col: str, **extra_cols: str
) -> DataFrame:
    """Average the AUCs and any extra columns over the splits that have both train and test AUC.

    The number of such splits is returned in the column named by ``count_col``.
    """
    has_both_aucs = col("train_auc").isNotNull() & col("test_auc").isNotNull()
    mean_cols = {"train_auc": "train_auc", "test_auc": "test_auc", **extra_cols}
    return metrics_df.groupBy(*by).agg(
        count_if(has_both_aucs).cast("int").alias(count_col),
        *(
            avg(when(has_both_aucs, col(source))).alias(name)
            for name, source in mean_cols.items()
        ),
    )


def build_holdout_report(fits: Fits, label_types: Mapping[str, str]) -> DataFrame:
    """Report split sizes, both AUCs and holdout confusion counts per trial on a training sample."""
    return evaluate_trials(fits, label_types).selectExpr(
        "task",
        *label_types,
        "n_fit",
        "n_test AS n_holdout",
        "train_auc",
        "test_auc AS holdout_auc",
        *CONFUSION_CELLS,
    )


def compute_accuracies(df: DataFrame, models: Mapping[int, Model]) -> dict[int, float]:
    """Compute each model's accuracy against the ``target`` column."""
    scores_df = predict(df.selectExpr("target AS label", "features"), models, "model")
    return dict(scores_df.groupBy("model").agg(accuracy()).collect())


def get_test_predictions(fits: Fits, label_types: Mapping[str, str]) -> DataFrame:
    """Return the score and predicted class of each test row, with its trial's task and labels."""
    trials_df = describe_trials(fits.scores.sparkSession, fits.trials, label_types)
    return (
        fits.scores.filter("tested")
        .join(broadcast(trials_df), "trial")
        .selectExpr(
            "task",
            *label_types,
            "text_id",
            "label AS target",
            "score",
            f"int(score > {fits.threshold}) AS prediction",
        )
    )
