"""SparkSession factory with the recommended configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints left by iterative training.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid the roughly 40 ms that every Python task waits for a TCP ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the Python call site of every column slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep every seen ID in state, which requires a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("stratafit")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(config_overrides or {})}
    ).getOrCreate()
