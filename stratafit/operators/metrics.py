"""Binary classification metrics, computed for any number of models at once.

Inputs have a ``label`` of 0 or 1 and a finite ``score``; ``group_cols`` identifies the model.
Rank-based metrics first count rows per distinct score and then partition by score range, so skew
in either models or scores does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from stratafit.functions.columns import (
    DECISION_THRESHOLD,
    double_array,
    predicted_class,
)
from stratafit.operators.ranking import ValueRanges, with_running_totals, sum_preceding

# Log loss clips probabilities to this lower bound.
MIN_PROBABILITY = 1e-15

# Maps each confusion matrix cell to its (true class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return log_df.filter(col("label").isin(0, 1) & col("score").between(0, 1))


def count_classes_by_score(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the rows of class 1 (``pos``) and class 0 (``neg``) at each distinct score."""
    return scored_df.groupBy(*group_cols, "score").agg(
        count_if(col("label") == 1).alias("pos"),
        count_if(col("label") == 0).alias("neg"),
    )


def auc_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    ranges: ValueRanges,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and ``auc`` per group from class counts per distinct score.

    Any additional columns in ``sum_cols`` are summed in the same aggregation.
    """
    pos = col("pos").cast("double")
    neg = col("neg")
    sum_exprs = [F.sum(name).alias(name) for name in ("pos", "neg", "wins", *sum_cols)]
    partition_cols = [*group_cols, "range"] if ranges.bounds else list(group_cols)
    totals_df = (
        counts_df.withColumn("range", ranges.number("score"))
        .withColumn(
            "wins", pos * (sum_preceding("neg", partition_cols, ["score"]) + neg / 2)
        )
        .groupBy(*partition_cols)
        .agg(*sum_exprs)
    )
    if ranges.bounds:
        concordant_pairs = col("wins") + pos * sum_preceding(
            "neg", group_cols, ["range"]
        )
        totals_df = (
            totals_df.withColumn("wins", concordant_pairs)
            .groupBy(*group_cols)
            .agg(*sum_exprs)
        )
    return totals_df.select(
        *group_cols,
        col("pos").alias("n_pos"),
        neg.alias("n_neg"),
        try_divide(col("wins"), pos * neg).alias("auc"),
        *sum_cols,
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting tied pairs as half. Null if only one class is present."""
    return auc_from_counts(
        count_classes_by_score(scored_df, group_cols),
        group_cols,
        ValueRanges.of(scored_df, "score"),
    )


def approximate_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Approximate the ROC AUC within ``max_error`` in one scan, using a quantile sketch per class.

    Each class is summarized by evenly spaced quantiles. The spacing and the sketch each shift a
    class's distribution by at most ``max_error / 5``, regardless of tied or clustered scores.
    """
    n_quantiles = round(2.5 / max_error)
    probabilities = double_array((i + 0.5) / n_quantiles for i in range(n_quantiles))
    sketches_df = scored_df.groupBy(*group_cols, "label").agg(
        count("*").alias("n"),
        percentile_approx("score", probabilities, 2 * n_quantiles).alias("at"),
    )
    counts_df = (
        sketches_df.repartition(*group_cols)
        .select(*group_cols, "label", "n", explode("at").alias("score"))
        .groupBy(*group_cols, "score")
        .agg(expr("sum(label * n) AS pos"), expr("sum((1 - label) * n) AS neg"))
    )
    class_sizes = {
        name: expr(f"{name} DIV {n_quantiles}") for name in ("n_pos", "n_neg")
    }
    return auc_from_counts(counts_df, group_cols, ValueRanges()).withColumns(
        class_sizes
    )


def confusion_counts(threshold: float = DECISION_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    prediction = predicted_class("score", threshold)
    return [
        count_if((col("label") == label) & (prediction == predicted)).alias(cell)
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return four rows per group, one per ``label`` and ``prediction``, including zero counts."""
    stack_args = ", ".join(
        f"{label}, {predicted}, {cell}"
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    )
    counts_df = scored_df.groupBy(*group_cols).agg(*confusion_counts())
    return counts_df.select(
        *group_cols, expr(f"stack(4, {stack_args}) AS (label, prediction, n)")
    )


def accuracy() -> Column:
    return avg((predicted_class("score") == col("label")).cast("double"))


def brier_score() -> Column:
    return avg(F.pow(col("score") - col("label"), 2))


def accuracy_and_brier(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, accuracy and Brier score per group."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        accuracy().alias("accuracy"),
        brier_score().alias("brier"),
    )


def mean_log_loss() -> Column:
    true_class_prob = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    return avg(-log(greatest(true_class_prob, lit(MIN_PROBABILITY))))


def classification_report(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute support, precision, recall and F1 per class. A zero denominator yields 0."""
    per_class_expr = "stack(2, 0, tn, tn + fp, tn + fn, 1, tp, tp + fn, tp + fp)"
    return (
        scored_df.groupBy(*group_cols)
        .agg(*confusion_counts())
        .select(
            *group_cols,
            expr(f"{per_class_expr} AS (label, hits, support, n_predicted)"),
        )
        .withColumns(
            {
                "precision_score": expr("hits / greatest(n_predicted, 1)"),
                "recall_score": expr("hits / greatest(support, 1)"),
                "f1_score": expr("2 * hits / greatest(support + n_predicted, 1)"),
            }
        )
        .drop("hits")
    )


def count_by_threshold(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per class at or above each distinct score (``tp``, ``fp``), plus class totals."""
    ranges = ValueRanges.of(scored_df, "score")
    return with_running_totals(
        count_classes_by_score(scored_df, group_cols),
        group_cols,
        ["score"],
        ["pos", "neg"],
        ranges,
    ).select(
        *group_cols,
        col("score").alias("threshold"),
        expr("pos_total - pos_before AS tp"),
        expr("neg_total - neg_before AS fp"),
        col("pos_total").alias("n_pos"),
        col("neg_total").alias("n_neg"),
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute true and false positive rates at every distinct score."""
    return count_by_threshold(scored_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_pos) AS tpr",
        "try_divide(fp, n_neg) AS fpr",
    )


def pr_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return count_by_threshold(scored_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "tp + fp AS n_flagged",
        "tp / (tp + fp) AS precision_score",
        "try_divide(tp, n_pos) AS recall_score",
    )


def det_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute false positive and false negative rates per score, skipping single-class groups."""
    return (
        count_by_threshold(scored_df, group_cols)
        .filter("n_pos > 0 AND n_neg > 0")
        .selectExpr(
            *group_cols, "threshold", "fp / n_neg AS fpr", "(n_pos - tp) / n_pos AS fnr"
        )
    )
