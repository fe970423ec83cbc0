"""Derive targets and model features from raw article counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stratafit.functions.columns import encode_label, finite_or_null
from stratafit.functions.vectors import as_vector
from stratafit.operators.scaling import LinearScaler, fit_standard_scaler
from stratafit.operators.splits import stratified_holdout, filter_train_rows
from stratafit.sources.schemas import COUNT_COLUMNS

SUBJECTIVITY, COMPLEXITY = TASKS = ("subjectivity", "complexity")

LABEL_CODES = {"subjective": 1, "objective": 0}

# Count columns excluded from all models because they do not discriminate between classes.
UNUSED_COUNT_COLUMNS = frozenset("""
    ex fw ins jjs nnp prp tos vbd vbg wp wrb
    exclamationmarks fullstops commas semicolon colon ellipsis
    """.split())
MODEL_COUNT_COLUMNS = tuple(
    name for name in COUNT_COLUMNS if name not in UNUSED_COUNT_COLUMNS
)

WORD_TOTAL_COLUMN = "totalwordscount"
NORMALIZED_WORD_COUNT = "totalwordscount_norm"
SENTENCE_CLASSES = ("sentence1st", "sentencelast")
FEATURES = (
    *(f"{name}_norm" for name in MODEL_COUNT_COLUMNS),
    NORMALIZED_WORD_COUNT,
    *SENTENCE_CLASSES,
)

# The source column of each feature, in the same order as FEATURES.
FEATURE_SOURCE_COLUMNS = (*MODEL_COUNT_COLUMNS, WORD_TOTAL_COLUMN, *SENTENCE_CLASSES)


def is_complete() -> Column:
    """Check that an article has a positive word count and no null model inputs. Never null."""
    null_checks = ", ".join(f"{name} IS NULL" for name in FEATURE_SOURCE_COLUMNS)
    return expr(f"NOT greatest({null_checks}) AND {WORD_TOTAL_COLUMN} > 0")


def is_above_mean(df: DataFrame, column: str) -> Column:
    """Return 1 if strictly above the mean of the finite values, 0 otherwise, null if not finite."""
    value = finite_or_null(column)
    # Clamp to the minimum: rounding could put the mean of identical values just below them.
    (mean,) = df.agg(greatest(avg(value), F.min(value))).first()
    return (value > lit(mean)).cast("int")


def get_target_column(articles_df: DataFrame, task: str) -> Column:
    """Return each article's class label for ``task``, or null if it has none."""
    if task == SUBJECTIVITY:
        return encode_label("label", LABEL_CODES)
    if task == COMPLEXITY:
        return is_above_mean(articles_df, "txtcomplexity")
    raise ValueError(f"Unknown task {task!r}.")


def with_targets(articles_df: DataFrame, tasks: Sequence[str] = TASKS) -> DataFrame:
    """Return one row per task and article, with ``target`` and a rejection ``reason`` if invalid."""
    targets = [
        struct(
            lit(task).alias("task"),
            get_target_column(articles_df, task).alias("target"),
        )
        for task in tasks
    ]
    reason = when(~is_complete(), "incomplete").when(
        col("target").isNull(), "no target"
    )
    return articles_df.select(inline(array(*targets)), "*").withColumn("reason", reason)


def filter_valid_rows(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.filter(is_complete() & col("target").isNotNull()).drop("reason")


def with_normalized_counts(
    df: DataFrame, count_cols: Sequence[str], total_col: str = WORD_TOTAL_COLUMN
) -> DataFrame:
    """Add ``<name>_norm`` for each count: count / total, or null unless the total is positive."""
    return df.selectExpr(
        "*",
        *(
            f"`{name}` / if(`{total_col}` > 0, `{total_col}`, NULL) AS `{name}_norm`"
            for name in count_cols
        ),
    )


def build_raw_features(articles_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the feature columns, leaving the word count unscaled."""
    return with_normalized_counts(articles_df, MODEL_COUNT_COLUMNS).selectExpr(
        *passthrough_cols,
        *FEATURES[: len(MODEL_COUNT_COLUMNS)],
        f"double({WORD_TOTAL_COLUMN}) AS {NORMALIZED_WORD_COUNT}",
        *(f"double({name}) AS {name}" for name in SENTENCE_CLASSES),
    )


def assemble_features(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Replace ``columns`` with a single ``features`` vector, preserving their order."""
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, as_vector(columns).alias("features"))


def build_raw_vectors(articles_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assemble the output of :func:`build_raw_features` into the vector stored models expect."""
    return assemble_features(build_raw_features(articles_df, *passthrough_cols))


@dataclass(frozen=True)
class PreparedArticles:
    """Preprocessed articles. ``rows`` has task, text_id, target, split and the feature columns."""

    rows: DataFrame
    rejected: DataFrame
    word_scaler: LinearScaler


def prepare_articles(
    articles_df: DataFrame, tasks: Sequence[str] = TASKS
) -> PreparedArticles:
    """Label, split and scale articles. The scaler is fit on training rows only to avoid leakage."""
    labeled_df = with_targets(articles_df, tasks)
    raw_features_df = build_raw_features(
        stratified_holdout(filter_valid_rows(labeled_df)),
        "task",
        "text_id",
        "target",
        "split",
    )
    word_scaler = fit_standard_scaler(
        filter_train_rows(raw_features_df), [NORMALIZED_WORD_COUNT]
    )
    rejected_df = labeled_df.filter("reason IS NOT NULL").select(
        "task", "text_id", "reason"
    )
    return PreparedArticles(
        word_scaler.transform(raw_features_df), rejected_df, word_scaler
    )
