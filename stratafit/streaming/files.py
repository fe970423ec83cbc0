"""Helpers for reading Parquet file streams and running streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stratafit.session import RECOMMENDED_SETTINGS
from stratafit.sources.schemas import TABLE_SCHEMAS, to_ddl


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limit and trigger interval for a streaming query.

    Without ``interval``, the query processes all available data and stops, which suits scheduled
    runs. With an interval such as ``"1 minute"``, it runs until it is stopped.
    """

    bytes_per_batch: int = 64 << 30
    interval: str | None = None


def read_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream ``NAME.parquet``, a file or a directory, using the table's declared schema."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    return reader.option("maxBytesPerTrigger", trigger_config.bytes_per_batch).parquet(
        pattern
    )


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Default to the RocksDB state store, which supports state larger than the JVM heap."""
    config_key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, RECOMMENDED_SETTINGS[config_key])


def run_stream(
    writer: DataStreamWriter, output_dir: str, trigger_config: TriggerConfig
) -> None:
    """Run a query until it terminates, resuming from any checkpoint under ``output_dir``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(checkpointLocation=f"{output_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
