"""Summaries of experiment logs: score logs, parameter sweeps, grid results and optimizer runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    min_by,
    posexplode,
    struct,
)

from stratafit.execution import materialize
from stratafit.functions.columns import (
    finite_or_null,
    round_for_ranking,
    is_finite,
    format_layers_label,
    nan_to_null,
)
from stratafit.operators.metrics import (
    auc_from_counts,
    count_classes_by_score,
    filter_valid_scores,
)
from stratafit.operators.ranking import ValueRanges, with_global_row_number

# Columns that together identify a hyperparameter configuration in a sweep log.
HYPERPARAMETER_COLUMNS = (
    "ccp_alpha",
    "layers",
    "n_estimators",
    "degree",
    "coef",
    "k",
    "weights",
    "distance",
)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_cols``. Hot keys are pre-aggregated map-side."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*").select(*df.columns)


def build_leaderboard(log_df: DataFrame) -> DataFrame:
    """Rank models by mean test AUC over the folds that have both a train and a test AUC.

    Deduplication runs before validation, so a model's latest score for an article supersedes
    earlier ones even if it is invalid.
    """
    group_cols = ["model_id", "fold", "side"]
    latest_df = get_latest_records(
        log_df.drop("margin"), [*group_cols, "text_id"], ["scored_at", "score_id"]
    )
    ranges = ValueRanges.of(filter_valid_scores(log_df), "score")
    auc_df = auc_from_counts(
        count_classes_by_score(filter_valid_scores(latest_df), group_cols),
        group_cols,
        ranges,
    )
    models_df = (
        auc_df.groupBy("model_id", "fold")
        .agg(
            *(
                expr(f"max(auc) FILTER (WHERE side = '{s}') AS {s}")
                for s in ("train", "test")
            )
        )
        .dropna(subset=["train", "test"])
        .groupBy("model_id")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("train").alias("train_auc"),
            avg("test").alias("test_auc"),
            F.min("test").alias("worst_test_auc"),
        )
    )
    return with_global_row_number(
        materialize(models_df), -round_for_ranking("test_auc"), "model_id", "model_rank"
    )


def with_hyperparameters(sweeps_df: DataFrame) -> DataFrame:
    """Replace ``layer_sizes`` with the ``layers`` string used in ``HYPERPARAMETER_COLUMNS``."""
    return sweeps_df.withColumn("layers", format_layers_label("layer_sizes")).drop(
        "layer_sizes"
    )


def compute_mean_scores(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count and the mean of each score's finite values per group."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *(avg(finite_or_null(name)).alias(name) for name in score_cols),
    )


def select_best_parameter(
    df: DataFrame, group_cols: Sequence[str], param_col: str, score_col: str
) -> DataFrame:
    """Return each group's best score, the smallest parameter value achieving it and ``n_values``."""
    max_scores_df = (
        df.filter(is_finite(param_col) & is_finite(score_col))
        .groupBy(*group_cols, param_col)
        .agg(F.max(score_col).alias(score_col))
    )
    return max_scores_df.groupBy(*group_cols).agg(
        min_by(param_col, struct(-col(score_col), param_col)).alias(param_col),
        F.max(score_col).alias(score_col),
        count("*").alias("n_values"),
    )


def latest_results(results: DataFrame) -> DataFrame:
    """Return the latest finite test score per sweep, hyperparameter configuration and fold."""
    key_cols = ["sweep_id", *HYPERPARAMETER_COLUMNS, "fold"]
    order_cols = ["finished_at", "result_id"]
    valid_df = results.filter(is_finite("test_score")).select(
        *key_cols, *order_cols, "test_score"
    )
    return get_latest_records(valid_df, key_cols, order_cols)


def select_best_per_sweep(results: DataFrame) -> DataFrame:
    """Return each sweep's best configuration by mean test score, with its smallest ``result_id``."""
    configs_df = results.groupBy("sweep_id", *HYPERPARAMETER_COLUMNS).agg(
        F.min("result_id").alias("result_id"),
        count("*").alias("n_folds"),
        avg("test_score").alias("test_score"),
    )
    best_config = min_by(
        struct("result_id", "n_folds", "test_score"),
        struct(-round_for_ranking("test_score"), "result_id"),
    )
    return (
        configs_df.groupBy("sweep_id")
        .agg(count("*").alias("n_settings"), best_config.alias("leader"))
        .select("sweep_id", "n_settings", "leader.*")
    )


def deduplicate_results(
    results: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, convert NaN to null and deduplicate."""
    double_cols = {name for name, dtype in results.dtypes if dtype == "double"}
    return results.select(
        *(
            (nan_to_null if old in double_cols else col)(old).alias(new)
            for old, new in column_mapping.items()
        )
    ).distinct()


def unpivot_scores(results: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Unpivot the metric columns to long format, for plotting one line per ``metric``."""
    id_cols = [name for name in results.columns if name not in metric_cols]
    return results.unpivot(id_cols, list(metric_cols), "metric", "score")


def explode_traces(runs_df: DataFrame) -> DataFrame:
    """Explode each run's ``curve`` into one row per 0-based iteration, converting NaN to null."""
    return runs_df.select("*", posexplode("curve").alias("iteration", "point")).select(
        "run_id",
        "iteration",
        "study_id",
        "problem",
        "algorithm",
        "setting",
        nan_to_null("run_time").alias("run_time"),
        nan_to_null("point.fitness").alias("fitness"),
        nan_to_null("point.evaluations").alias("evaluations"),
    )


def normalize_loss_curves(runs_df: DataFrame) -> DataFrame:
    """Return loss curves of network runs without restarts, negating gradient descent's fitness."""
    comparable_df = runs_df.filter(
        "problem = 'network'"
        " AND (algorithm IN ('GD', 'SA', 'GA') OR algorithm = 'RHC' AND setting = '0')"
    )
    return explode_traces(comparable_df).selectExpr(
        "run_id",
        "iteration",
        "study_id",
        "algorithm",
        "if(algorithm = 'GD', -fitness, fitness) AS loss",
    )


def summarize_runs(runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarize the peak fitness of maximization runs and the cost of first reaching it."""
    fitness = col("curve.fitness")
    peaks_df = (
        runs_df.withColumn(
            "peak", array_max(F.filter(fitness, lambda value: is_finite(value)))
        )
        .filter(col("peak").isNotNull())
        .withColumn("iteration", array_position(fitness, col("peak")).cast("int") - 1)
    )
    evaluations = get("curve", col("iteration"))["evaluations"]
    return peaks_df.groupBy(*group_cols).agg(
        count("*").alias("n_runs"),
        F.max("peak").alias("top_fitness"),
        avg("peak").alias("mean_fitness"),
        avg("iteration").alias("mean_iteration"),
        avg(finite_or_null(evaluations)).alias("mean_evaluations"),
        avg(finite_or_null("run_time")).alias("mean_run_time"),
    )
