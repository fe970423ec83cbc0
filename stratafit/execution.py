"""Helpers for running jobs on a cluster: shared scratch space, caching and size checks."""

from __future__ import annotations

import atexit
import gc
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_GC_FREEZE_THRESHOLD = 50_000
_CLEANUPS: ContextVar[list[Callable[[], None]]] = ContextVar("cleanups")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="stratafit-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/stratafit/{app_id}/{name}-{uuid.uuid4().hex[:12]}"


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table in the shared directory.

    This truncates the lineage in a way that survives executor loss. Later scans benefit from column
    pruning, and the planner knows the table size. The table is deleted when its
    :func:`scratch_scope` exits, or at the latest when the application ends.
    """

    def __init__(
        self, rows: DataFrame, options: Mapping[str, object] | None = None
    ) -> None:
        self._spark = rows.sparkSession
        self._path = new_scratch_path(rows.sparkSession, "scratch")
        _CLEANUPS.get([]).append(self.remove)
        rows.write.options(**(options or {})).parquet(self._path)
        file_system, path = resolve_hadoop_path(self._spark, self._path)
        file_system.deleteOnExit(path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)

    def read_in(self, session: SparkSession) -> DataFrame:
        """Read the table in another session, whose configuration determines the partitioning."""
        return session.read.schema(self.rows.schema).parquet(self._path)

    def n_bytes(self) -> int:
        file_system, path = resolve_hadoop_path(self._spark, self._path)
        return file_system.getContentSummary(path).getLength()

    def remove(self) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch tables and broadcasts created in a ``with`` block when it exits.

    Write any results that depend on them before leaving the block.
    """
    cleanups: list[Callable[[], None]] = []
    token = _CLEANUPS.set(cleanups)
    try:
        yield
    finally:
        _CLEANUPS.reset(token)
        for cleanup in cleanups:
            cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a :class:`ScratchTable` and return a DataFrame that reads from it."""
    return ScratchTable(rows).rows


@dataclass(frozen=True)
class BatchMap:
    """A deferred ``mapInArrow`` that lets further transforms be fused into the same call.

    Between separate ``mapInArrow`` calls, Spark converts every Arrow batch to rows and back.
    """

    rows: DataFrame
    step: BatchTransform

    def then(self, step: BatchTransform) -> BatchMap:
        previous_step = self.step
        return BatchMap(self.rows, lambda batches: step(previous_step(batches)))

    def frame(self, schema: StructType | str) -> DataFrame:
        return self.rows.mapInArrow(self.step, schema)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a small DataFrame to truncate its lineage, which is faster than a table write."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model-sized value with its class definitions, for a plan that executes later."""
    broadcast_var = spark.sparkContext.broadcast(_CloudpickleWrapper(value))
    _CLEANUPS.get([]).append(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Like :func:`broadcast`, but destroy the broadcast variable when the ``with`` block exits."""
    broadcast_var = spark.sparkContext.broadcast(_CloudpickleWrapper(value))
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@dataclass(frozen=True)
class _CloudpickleWrapper:
    """Wrapper that serializes ``value`` with cloudpickle and unpickles as ``value`` itself.

    Broadcasts use standard pickle, which would serialize classes only by reference.
    """

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def reduce_gc_overhead() -> None:
    """Freeze long-lived objects to cut GC overhead. Call this in short tasks that run many times.

    A Python worker runs a full garbage collection after every task, and traversing the objects of
    its imported libraries takes longer than such a task. They are frozen once so that later
    collections skip them.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def limit_batch_bytes(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Limit Arrow batches to about ``max_bytes``, unless the session already sets a limit.

    By default a batch of long texts takes tens of megabytes, and the executor and its Python worker
    hold several copies off-heap. Plans read the setting at execution time, so it stays in effect
    until the :func:`scratch_scope` exits, or for the rest of the session if there is no scope.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, max_bytes)
        _CLEANUPS.get([]).append(lambda: spark.conf.unset(_MAX_BATCH_BYTES_CONF))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core. Skip the shuffle if it has enough."""
    n_cores = get_default_parallelism(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising an error instead of truncating if it exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"More than {limit} {description}; handle them in several runs."
        )
    return collected


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from model-sized data, so that reading it launches no tasks."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent chains of Spark jobs in a thread pool and return results in input order."""
    inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable(func), item) for item in items
        ]
        return [future.result() for future in futures]
