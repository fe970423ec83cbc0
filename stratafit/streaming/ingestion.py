"""Streaming ingestion that maintains the latest version of each article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratafit.execution import cached, new_scratch_path, ensure_min_partitions
from stratafit.sources import deliveries
from stratafit.sources.tables import write_table
from stratafit.sources.versioned import DEFAULT_NUM_BUCKETS, VersionedTable, hash_bucket
from stratafit.streaming.files import TriggerConfig, read_stream, run_stream


def stream_ingest_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    n_parts: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Upsert incoming files into ``articles`` and return that table.

    Versions are ordered by send time, so late-arriving records are counted but never overwrite
    newer ones. ``rejected_files`` and ``rejected_lines`` are written to per-batch directories,
    which are overwritten on replay. Each batch appends deltas to the table's ``n_parts`` hash
    buckets, which are compacted periodically. Do not change ``n_parts`` for an existing table.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_ingest_articles")
    files_df = read_stream(spark, data_dir, "article_files", pace)
    schema = _to_article_versions(deliveries.check_lines(files_df)).schema
    path = f"{output_dir}/articles"
    bucket = hash_bucket("text_id", n_parts)
    table = VersionedTable(spark, path, schema, bucket, deliveries.latest_versions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = ensure_min_partitions(batch_df)
        rejected_files_df = deliveries.rejected_files(batch_df)
        write_table(rejected_files_df, f"{output_dir}/rejected_files/batch={batch_id}")
        with cached(deliveries.check_lines(batch_df)) as lines_df:
            rejected_lines_df = deliveries.rejected_lines(lines_df)
            write_table(
                rejected_lines_df, f"{output_dir}/rejected_lines/batch={batch_id}"
            )
            table.upsert(_to_article_versions(lines_df), batch_id)

    run_stream(files_df.writeStream.foreachBatch(process_batch), output_dir, pace)
    latest_df = table.read().select(
        *deliveries.ARTICLE_COLUMNS, "file_id", "line_no", "n_versions"
    )
    return deliveries.pack_counts(latest_df)


def _to_article_versions(lines_df: DataFrame) -> DataFrame:
    return deliveries.accepted_articles(lines_df).withColumn(
        "n_versions", lit(1).cast("bigint")
    )
