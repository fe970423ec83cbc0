"""Streaming jobs that update model quality metrics and sweep leaderboards from their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stratafit.execution import new_scratch_path
from stratafit.operators import logs
from stratafit.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    filter_valid_scores,
)
from stratafit.sources.versioned import DEFAULT_NUM_BUCKETS, VersionedTable, hash_bucket
from stratafit.streaming.files import (
    TriggerConfig,
    configure_rocksdb_state_store,
    read_stream,
    run_stream,
)

_DAILY_KEYS = ["model_id", "score_date"]


def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain confusion counts and accuracy per model and day in ``daily`` and return that table.

    Scores are deduplicated by ``score_id`` however late they arrive. This rules out a watermark,
    so the state store retains the ID of every counted score. Each batch appends only its own
    partial counts.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_daily_confusion")
    scores_df = (
        filter_valid_scores(read_stream(spark, data_dir, "model_scores", pace))
        .filter("side = 'test'")
        .selectExpr(
            "score_id", "model_id", "date(scored_at) AS score_date", "label", "score"
        )
        .dropDuplicates(["score_id"])
    )
    schema = _compute_daily_confusion(scores_df).schema
    table = VersionedTable(
        spark, f"{output_dir}/daily", schema, col("score_date"), _merge_daily_confusion
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_compute_daily_confusion(batch_df), batch_id)

    configure_rocksdb_state_store(spark)
    run_stream(scores_df.writeStream.foreachBatch(process_batch), output_dir, pace)
    return table.read()


def stream_sweep_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    n_parts: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Maintain each sweep's best hyperparameter setting in ``leaders`` and return that table.

    ``results`` holds the latest result of each fit: a rerun replaces the earlier result, and a
    late-arriving row never overwrites a newer one. Both tables have ``n_parts`` hash buckets. Each
    batch upserts its results and recomputes ``leaders`` for the affected buckets only.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_sweep_leaders")
    log_df = logs.with_hyperparameters(
        read_stream(spark, data_dir, "fold_scores", pace)
    )
    latest_df = logs.latest_results(log_df)
    bucket = hash_bucket("sweep_id", n_parts)
    results_table = VersionedTable(
        spark,
        f"{output_dir}/results",
        latest_df.schema,
        bucket,
        merge=logs.latest_results,
    )
    schema = logs.select_best_per_sweep(latest_df).schema
    leaders_table = VersionedTable(spark, f"{output_dir}/leaders", schema, bucket)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = results_table.upsert(logs.latest_results(batch_df), batch_id)
        leaders_table.replace_parts(
            logs.select_best_per_sweep(results_table.read(affected_buckets)), batch_id
        )

    run_stream(log_df.writeStream.foreachBatch(process_batch), output_dir, pace)
    return leaders_table.read()


def _compute_daily_confusion(scores: DataFrame) -> DataFrame:
    return _with_accuracy(scores.groupBy(*_DAILY_KEYS).agg(*confusion_counts()))


def _merge_daily_confusion(days: DataFrame) -> DataFrame:
    sums = [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
    return _with_accuracy(days.groupBy(*_DAILY_KEYS).agg(*sums))


def _with_accuracy(days: DataFrame) -> DataFrame:
    return days.withColumn("accuracy", expr("(tn + tp) / (tn + fp + fn + tp)"))
