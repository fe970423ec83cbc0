"""Jobs that summarise stored sweeps, grid searches and optimiser runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratafit.execution import new_scratch_path
from stratafit.functions.columns import format_fold_label
from stratafit.operators import logs
from stratafit.sources.tables import read_table, write_csv, write_table

# Grid search columns to include in the report, mapped to their output names.
GRID_COLUMNS = {
    "search_id": "search_id",
    "param_learning_rate": "l_rate",
    "param_subsample": "ss",
    "param_n_estimators": "n_est",
    "mean_train_roc": "mean_train_ROC",
    "mean_test_roc": "mean_test_ROC",
}


def mean_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean train and test scores per logged sweep and hyperparameter combination."""
    scores_df = logs.with_hyperparameters(read_table(spark, data_dir, "fold_scores"))
    return logs.compute_mean_scores(
        scores_df,
        ["sweep_id", *logs.HYPERPARAMETER_COLUMNS],
        ["train_score", "test_score"],
    )


def best_alpha_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the smallest ``ccp_alpha`` with the best test score for each sweep and fold."""
    scores_df = read_table(spark, data_dir, "fold_scores")
    return logs.select_best_parameter(
        scores_df, ["sweep_id", "fold"], "ccp_alpha", "test_score"
    ).select(
        "sweep_id",
        "fold",
        format_fold_label("fold").alias("fold_label"),
        "ccp_alpha",
        "test_score",
        col("n_values").alias("n_alphas"),
    )


def grid_results_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored boosting grid search results and unpivot their train and test AUC.

    Writes ``series`` as CSV with a header, partitioned by learning rate.
    """
    output_dir = output_dir or new_scratch_path(spark, "grid_results_report")
    results_df = logs.deduplicate_results(
        read_table(spark, data_dir, "grid_results"), GRID_COLUMNS
    )
    valid_df = results_df.filter("l_rate IS NOT NULL")
    series_df = logs.unpivot_scores(valid_df, ["mean_train_ROC", "mean_test_ROC"])
    return write_csv(series_df, f"{output_dir}/series", ["l_rate"])


def search_trace_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fitness and evaluation count at each iteration of every optimiser run.

    Writes ``traces`` partitioned by problem and algorithm.
    """
    output_dir = output_dir or new_scratch_path(spark, "search_trace_report")
    traces_df = logs.explode_traces(read_table(spark, data_dir, "search_runs"))
    write_table(traces_df, f"{output_dir}/traces", ["problem", "algorithm"])
    return traces_df


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the logged loss curves of the four neural network optimisers for comparison."""
    return logs.normalize_loss_curves(read_table(spark, data_dir, "search_runs"))


def search_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise best fitness and compute cost by problem, search algorithm and setting."""
    runs_df = read_table(spark, data_dir, "search_runs").filter("problem <> 'network'")
    return logs.summarize_runs(runs_df, ["problem", "algorithm", "setting"])
