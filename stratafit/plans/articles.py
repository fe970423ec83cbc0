"""Jobs that label, split, scale and profile the article table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratafit.execution import (
    run_concurrently,
    new_scratch_path,
    materialize,
    ensure_min_partitions,
)
from stratafit.functions.columns import encode_label
from stratafit.operators import features, profiles, scaling, splits
from stratafit.operators.features import FEATURES, SUBJECTIVITY, TASKS
from stratafit.operators.splits import filter_train_rows
from stratafit.sources.deliveries import pack_counts
from stratafit.sources.schemas import COUNT_COLUMNS
from stratafit.sources.tables import is_committed, read_table, write_table

PREPARED_EXAMPLES = "prepared_examples"
PREVIEW_ROWS = 5
SAMPLE_PERCENTS = (65, 70, 75, 85)
PROFILED_FEATURES = (
    "txtcomplexity",
    "totalwordscount",
    *(f"{name}_norm" for name in COUNT_COLUMNS),
)


def article_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five articles with the smallest IDs, with their labels encoded."""
    preview_df = (
        read_table(spark, data_dir, "articles").orderBy("text_id").limit(PREVIEW_ROWS)
    )
    return pack_counts(preview_df).withColumn(
        "label", encode_label("label", features.LABEL_CODES)
    )


def article_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both binary targets for each article: subjectivity and above-average complexity."""
    articles_df = read_table(spark, data_dir, "articles")
    return articles_df.select(
        "text_id",
        *(features.get_target_column(articles_df, task).alias(task) for task in TASKS),
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each task's valid articles into train and an exact 20% stratified holdout."""
    return _load_holdout_split(spark, data_dir).select(
        "task", "text_id", "target", "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each train row to the cross-validation fold (1 to 5) in which it is tested."""
    folds = splits.stratified_folds(
        filter_train_rows(stratified_holdout(spark, data_dir))
    )
    test_df = folds.assignments("fold").filter("side = 'test'")
    return test_df.select("task", "text_id", "target", "fold")


def repeated_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train rows to fit or test in five splits at each of nine test sizes.

    The splits are used for learning curves.
    """
    resampling = splits.repeated_splits(
        ensure_min_partitions(filter_train_rows(stratified_holdout(spark, data_dir)))
    )
    return resampling.assignments("repeat_no", "test_percent").select(
        "task", "repeat_no", "test_percent", "text_id", "target", "side"
    )


def train_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested samples of the train rows used to fit the final models."""
    samples = splits.sample_train_splits(
        stratified_holdout(spark, data_dir), SAMPLE_PERCENTS
    )
    sampled_df = samples.assignments("sample_percent").filter("side = 'fit'")
    return sampled_df.select("task", "sample_percent", "text_id", "target")


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled, split and scaled features that every model uses.

    Writes ``features`` partitioned by task and split, the ``rejected`` articles with their
    rejection reason, and the fitted ``word_scaling`` statistics.
    """
    output_dir = output_dir or new_scratch_path(spark, "prepare_features")
    prepared = features.prepare_articles(read_table(spark, data_dir, "articles"))
    outputs = [
        (prepared.rows, f"{output_dir}/features", ["task", "split"]),
        (prepared.rejected, f"{output_dir}/rejected"),
        (prepared.word_scaler.table("mean", "deviation"), f"{output_dir}/word_scaling"),
    ]
    return run_concurrently(lambda args: write_table(*args), outputs)[0]


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize all features to zero mean and unit variance on the train rows.

    Writes the fitted statistics to ``scaling``.
    """
    output_dir = output_dir or new_scratch_path(spark, "standardize_features")
    prepared_df = load_prepared_rows(spark, data_dir)
    scaler = scaling.fit_standard_scaler(filter_train_rows(prepared_df), FEATURES)
    write_table(scaler.table("mean", "deviation"), f"{output_dir}/scaling")
    return scaler.transform(prepared_df)


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all features so that their train values span [0, 1]."""
    prepared_df = load_prepared_rows(spark, data_dir)
    return scaling.fit_minmax_scaler(
        filter_train_rows(prepared_df), FEATURES
    ).transform(prepared_df)


def maxabs_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each feature by its maximum absolute train value."""
    prepared_df = load_prepared_rows(spark, data_dir)
    return scaling.fit_maxabs_scaler(
        filter_train_rows(prepared_df), FEATURES
    ).transform(prepared_df)


def quantile_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each feature value with its approximate quantile rank among the train values."""
    prepared_df = load_prepared_rows(spark, data_dir)
    return scaling.fit_quantile_scaler(
        filter_train_rows(prepared_df), FEATURES
    ).transform(prepared_df)


def class_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics of the profiled features by subjectivity on the train rows.

    Writes the result to ``profile``, for use in feature selection.
    """
    output_dir = output_dir or new_scratch_path(spark, "class_profile_report")
    train_df = ensure_min_partitions(
        filter_train_rows(_load_holdout_split(spark, data_dir, [SUBJECTIVITY]))
    )
    normalized_df = features.with_normalized_counts(train_df, COUNT_COLUMNS)
    return write_table(
        profiles.compute_class_profile(normalized_df, PROFILED_FEATURES),
        f"{output_dir}/profile",
    )


def class_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the profiled features by subjectivity.

    Covers all labelled articles in a single scan.
    """
    articles_df = ensure_min_partitions(read_table(spark, data_dir, "articles"))
    labelled_df = features.with_targets(articles_df, [SUBJECTIVITY]).filter(
        "target IS NOT NULL"
    )
    normalized_df = features.with_normalized_counts(labelled_df, COUNT_COLUMNS)
    return profiles.compute_approx_class_profile(normalized_df, PROFILED_FEATURES)


def load_prepared_rows(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Return the rows of :func:`prepare_features` for the given tasks, without writing output."""
    return features.prepare_articles(
        read_table(spark, data_dir, "articles"), tasks
    ).rows


def load_examples(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Load the examples for the given tasks.

    Reuses examples that a study has committed to ``data_dir``, and otherwise builds them from the
    articles with :func:`materialize_examples`.
    """
    if is_committed(spark, path := f"{data_dir}/{PREPARED_EXAMPLES}"):
        return spark.read.parquet(path).filter(col("task").isin(*tasks))
    return materialize_examples(load_prepared_rows(spark, data_dir, tasks))


def materialize_examples(prepared_df: DataFrame) -> DataFrame:
    """Assemble ``features`` vectors and materialize them, since training scans them repeatedly."""
    return materialize(ensure_min_partitions(features.assemble_features(prepared_df)))


def _load_holdout_split(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    labelled_df = features.with_targets(read_table(spark, data_dir, "articles"), tasks)
    return splits.stratified_holdout(features.filter_valid_rows(labelled_df))
