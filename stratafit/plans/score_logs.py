"""Jobs that evaluate models from their logged scores.

Rows without a label of 0 or 1, or without a score in [0, 1], are skipped. Duplicates are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.execution import new_scratch_path
from stratafit.functions.columns import is_finite, predicted_class
from stratafit.operators import logs, metrics
from stratafit.operators.calibration import calibrate
from stratafit.sources.tables import read_table, write_table

MODEL_KEYS = ["model_id"]
MODEL_FOLD_SIDE_KEYS = ["model_id", "fold", "side"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model, fold and side (train or test)."""
    return metrics.roc_auc(_load_valid_scores(spark, data_dir), MODEL_FOLD_SIDE_KEYS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model and side to within 0.005, for logs too large to rank."""
    return metrics.approximate_roc_auc(
        _load_valid_scores(spark, data_dir), ["model_id", "side"]
    )


def accuracy_and_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and Brier score per model, fold and side."""
    return metrics.accuracy_and_brier(
        _load_valid_scores(spark, data_dir), MODEL_FOLD_SIDE_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test rows by true and predicted class."""
    return metrics.confusion_matrix(_load_test_scores(spark, data_dir), MODEL_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision, recall, F1 and support per class."""
    return metrics.classification_report(_load_test_scores(spark, data_dir), MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false and true positive rates at every test score threshold."""
    return metrics.roc_curve(_load_test_scores(spark, data_dir), MODEL_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every test score threshold."""
    return metrics.pr_curve(_load_test_scores(spark, data_dir), MODEL_KEYS)


def det_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false positive and false negative rates per test score threshold."""
    return metrics.det_curve(_load_test_scores(spark, data_dir), MODEL_KEYS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by cross-validated AUC, including the train AUC to reveal overfitting."""
    return logs.build_leaderboard(read_table(spark, data_dir, "model_scores"))


def calibrate_margins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic calibration curve from test margin to probability for each model with margins.

    Writes the calibrated rows to ``probabilities``. Predictions still use the sign of the margin.
    """
    output_dir = output_dir or new_scratch_path(spark, "calibrate_margins")
    margins = (
        read_table(spark, data_dir, "model_scores")
        .filter("side = 'test' AND label IN (0, 1)")
        .filter(is_finite("margin"))
        .select("model_id", "score_id", "fold", "text_id", "label", "margin")
    )
    calibration = calibrate(margins, "model_id")
    calibrated_df = calibration.apply(margins).withColumn(
        "prediction", predicted_class("margin", 0)
    )
    write_table(calibrated_df, f"{output_dir}/probabilities")
    return calibration.curves


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_valid_scores(spark, data_dir).filter("side = 'test'")
