"""Cross-validation, learning curve and holdout experiments shared by all classifier families."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stratafit.execution import new_scratch_path
from stratafit.functions.columns import encode_label
from stratafit.learners.selection import (
    get_test_predictions,
    build_holdout_report,
    evaluate_trials,
    mean_over_splits,
)
from stratafit.learners.trials import Fits, Learner, Trial
from stratafit.operators import splits
from stratafit.operators.features import TASKS
from stratafit.operators.splits import Resampling
from stratafit.plans.articles import load_examples
from stratafit.sources.tables import write_csv, write_table

# Percentage of the training rows reserved for validation in models that use early stopping.
VALIDATION_PERCENT = 10


@dataclass(frozen=True)
class FinalModel:
    """The selected hyperparameters for a task and the percentage of training rows to fit on."""

    task: str
    sample_percent: int
    setting: object


def load_folds(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> Resampling:
    """Load the training rows of the given tasks as five stratified folds."""
    return splits.stratified_folds(
        splits.filter_train_rows(load_examples(spark, data_dir, tasks))
    )


def load_repeats(spark: SparkSession, data_dir: str) -> Resampling:
    """Load the training rows of both tasks as five repeated splits at each of nine test sizes."""
    return splits.repeated_splits(
        splits.filter_train_rows(load_examples(spark, data_dir))
    )


def write_and_average_folds(
    fits: Fits,
    label_schema: Mapping[str, str],
    output_dir: str | None,
    **mean_columns: str,
) -> DataFrame:
    """Write per-fold metrics to ``folds`` and return their means per task and parameter set."""
    output_dir = output_dir or new_scratch_path(fits.scores.sparkSession, "sweep")
    fold_metrics = write_table(
        evaluate_trials(fits, {**label_schema, "fold": "int"}), f"{output_dir}/folds"
    )
    return mean_over_splits(
        fold_metrics, ["task", *label_schema], "n_folds", **mean_columns
    )


def learning_curve(
    fits: Fits, label_schema: Mapping[str, str], output_dir: str | None
) -> DataFrame:
    """Write per-split metrics to ``splits`` and return their means per model and test size."""
    output_dir = output_dir or new_scratch_path(
        fits.scores.sparkSession, "learning_curve"
    )
    split_metrics = evaluate_trials(
        fits, {**label_schema, "test_percent": "int", "repeat_no": "int"}
    )
    group_keys = ["task", *label_schema, "test_percent", "n_fit", "n_test"]
    return mean_over_splits(
        write_table(split_metrics, f"{output_dir}/splits"), group_keys, "n_splits"
    )


def build_final_trials(
    examples: DataFrame, configs: Sequence[FinalModel]
) -> tuple[Resampling, list[Trial]]:
    """Build trials that fit each model on its training sample and test it on the holdout set."""
    samples = splits.sample_train_splits(
        examples, sorted({config.sample_percent for config in configs})
    )
    if any(getattr(config.setting, "patience", None) for config in configs):
        samples = splits.with_validation_splits(samples, [VALIDATION_PERCENT])
    trials = [
        Trial(split, config.setting)
        for config in configs
        for split in samples.splits
        if (split.task, split.labels["sample_percent"])
        == (config.task, config.sample_percent)
    ]
    return replace(samples, splits=[trial.split for trial in trials]), trials


def select_final_samples(
    examples: DataFrame, configs: Sequence[FinalModel]
) -> DataFrame:
    """Return the training sample of each task's final model, assuming one model per task."""
    percent_by_task = {config.task: config.sample_percent for config in configs}
    samples = splits.sample_train_splits(
        examples, sorted(set(percent_by_task.values()))
    )
    train_df = samples.assignments("sample_percent").filter("side = 'fit'")
    sample_df = train_df.filter(
        train_df["sample_percent"] == encode_label("task", percent_by_task)
    )
    return sample_df.select(*examples.columns)


def fit_final_models(
    learner: Learner, examples: DataFrame, configs: Sequence[FinalModel]
) -> Fits:
    """Fit the final models and materialize their scores for reuse in the report and predictions."""
    return learner(*build_final_trials(examples, configs)).stored()


def write_report(
    fits: Fits, label_schema: Mapping[str, str], output_dir: str | None
) -> None:
    """Write the final models' holdout ``report`` as a single CSV file with a header."""
    output_dir = output_dir or new_scratch_path(
        fits.scores.sparkSession, "holdout_scores"
    )
    write_csv(
        build_holdout_report(fits, label_schema).repartition(1), f"{output_dir}/report"
    )


def write_report_and_get_scores(
    fits: Fits, label_schema: Mapping[str, str], output_dir: str | None
) -> DataFrame:
    """Write the holdout ``report`` and return the scores of the holdout rows."""
    write_report(fits, label_schema, output_dir)
    return get_test_predictions(fits, label_schema)
