"""Cache tables as blocks of NumPy arrays for iterative training that scans them many times.

Every iterative fit follows the same pattern: send the current model to the executors, compute
partial sums per block, and merge them. Only the model and the sums cross the network.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from stratafit.execution import (
    ScratchTable,
    get_default_parallelism,
    reduce_gc_overhead,
)

Block = TypeVar("Block")
Sums = Mapping[Hashable, np.ndarray]

# Maximum number of partial sums merged by one task. Above this, tree aggregation is used.
FAN_IN = 32
MAX_PARTITION_BYTES = 1 << 30

# Smaller record batches are concatenated before being packed into blocks.
MIN_BATCH_ROWS = 4096

_PICKLED_SCHEMA = StructType().add("pickled", BinaryType())
_EMPTY_BLOCKS_SQL = "SELECT binary(NULL) AS pickled LIMIT 0"
_KEYED_PICKLED_SCHEMA = pa.schema({"pickled": pa.binary(), "key": pa.string()})

# Values can be several megabytes, so check the page size after every row and keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}

_SCAN_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, row_bytes: int, least_rows: int
) -> int:
    """Return a partition count that keeps partitions within ``MAX_PARTITION_BYTES``.

    Uses one partition per core if each would get ``least_rows`` rows. Higher counts are rounded
    up to a multiple of the core count, so no core is idle during the last wave of tasks.
    """
    n_cores = get_default_parallelism(spark)
    min_partitions = math.ceil(n_rows * row_bytes / MAX_PARTITION_BYTES)
    if min_partitions > n_cores:
        return min_partitions + -min_partitions % n_cores
    return max(2, min(n_cores, math.ceil(n_rows / least_rows)), min_partitions)


def map_on_executors(spark: SparkSession, work: Callable, items: Sequence) -> list:
    """Apply ``work`` to model-sized items on the executors and return the results in order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _pickle_to_batch(
            {i: work(items[i]) for batch in batches for i in batch["id"].to_pylist()}
        )

    n_partitions = min(get_default_parallelism(spark), FAN_IN)
    results = _collect_sums(
        spark.range(0, len(items), 1, n_partitions).mapInArrow(
            process_partition, _PICKLED_SCHEMA
        )
    )
    return [results[index] for index in range(len(items))]


class CachedBlocks(Generic[Block]):
    """Cached blocks of rows. Use as a context manager to release the cache on exit."""

    def __init__(
        self,
        rows: DataFrame,
        pack_fn: Callable[[pa.RecordBatch], Iterable[Block]],
        n_partitions: int,
        key: Sequence[str],
    ) -> None:
        """Repartition by ``key`` to balance the scan tasks, then pack and cache the blocks.

        If the input partition count does not exceed ``n_partitions`` or the core count, whichever
        is larger, rows are also sorted so that the blocks do not depend on the storage layout. The
        blocks are then checkpointed to a scratch table, so short scans avoid replanning the lineage.
        """

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _pickle_to_batch(block)
                for batch in _coalesce_batches(batches)
                for block in pack_fn(batch)
            )

        repartitioned_df = rows.repartition(n_partitions, *key)
        self._session = _create_scan_session(rows.sparkSession)
        self._n_partitions = n_partitions
        self._saved: ScratchTable | None = None
        if rows.rdd.getNumPartitions() > max(
            n_partitions, get_default_parallelism(rows.sparkSession)
        ):
            self._frame = repartitioned_df.mapInArrow(
                pack_partition, _PICKLED_SCHEMA
            ).persist()
            # Materialize now, or packing would run under the scan config and get one-row batches.
            self._frame.count()
        else:
            sorted_df = repartitioned_df.sortWithinPartitions(*key)
            self._read(
                ScratchTable(
                    sorted_df.mapInArrow(pack_partition, _PICKLED_SCHEMA),
                    _PARQUET_OPTIONS,
                )
            )
        self._no_blocks = self._session.sql(_EMPTY_BLOCKS_SQL)

    def __enter__(self) -> CachedBlocks[Block]:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release()

    @property
    def n_partitions(self) -> int:
        return self._n_partitions

    def sum(self, map_fn: Callable[[Block], Sums]) -> Sums:
        """Apply ``map_fn`` to every block in a single scan and sum the results by key."""
        return _collect_sums(
            self._partial_sums(map_fn, _pickle_to_batch, _PICKLED_SCHEMA)
        )

    def solve(
        self,
        map_fn: Callable[[Block], Sums],
        finalize_fn: Callable,
        shuffled: bool = True,
    ) -> dict[Hashable, object]:
        """Aggregate like :meth:`sum`, but keep large sums on the executors.

        Sums are shuffled by their stringified key, and only ``finalize_fn(key, sum)`` is collected.
        If the sums are known to be small, set ``shuffled`` to False to skip the shuffle stage.
        """
        if not shuffled:
            return {
                key: finalize_fn(key, value) for key, value in self.sum(map_fn).items()
            }

        def serialize_by_key(sums: Sums) -> pa.RecordBatch:
            pickled = [cloudpickle.dumps({key: value}) for key, value in sums.items()]
            return pa.record_batch(
                [pickled, list(map(str, sums))], _KEYED_PICKLED_SCHEMA
            )

        def finalize_sums(sums: Sums) -> pa.RecordBatch:
            return _pickle_to_batch(
                {key: finalize_fn(key, value) for key, value in sums.items()}
            )

        partial_df = self._partial_sums(
            map_fn, serialize_by_key, from_arrow_schema(_KEYED_PICKLED_SCHEMA)
        )
        shuffled_df = partial_df.repartition(min(self._n_partitions, FAN_IN), "key")
        return _collect_sums(
            shuffled_df.mapInArrow(
                _make_partial_aggregator(dict, finalize_sums), _PICKLED_SCHEMA
            )
        )

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        """Apply ``update_fn`` to every block and checkpoint the result to survive executor loss."""
        self._save(self._changed(lambda blocks: map(update_fn, blocks)))

    def compact(self, compact_fn: Callable[[Iterator[Block]], Iterable[Block]]) -> None:
        """Compact each partition's blocks, and checkpoint them if no checkpoint exists yet."""
        compacted_df = self._changed(compact_fn)
        if self._saved:
            compacted_df.persist().count()
            self._frame.unpersist()
            self._frame = compacted_df
        else:
            self._save(compacted_df)

    def _changed(
        self, transform_fn: Callable[[Iterator[Block]], Iterable[Block]]
    ) -> DataFrame:
        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_pickle_to_batch, transform_fn(_unpickle_batches(batches)))

        return self._one_by_one().mapInArrow(transform_partition, _PICKLED_SCHEMA)

    def _one_by_one(self) -> DataFrame:
        """Return the cached blocks bound to the scan session, which reads one block per batch."""
        return self._no_blocks.union(self._frame)

    def _save(self, df: DataFrame) -> None:
        scratch_table = ScratchTable(df, _PARQUET_OPTIONS)
        self._release()
        self._read(scratch_table)

    def _read(self, scratch_table: ScratchTable) -> None:
        self._frame, self._saved = (
            scratch_table.read_in(self._session).persist(),
            scratch_table,
        )
        self._n_partitions = self._frame.rdd.getNumPartitions()

    def _release(self) -> None:
        self._frame.unpersist()
        if self._saved:
            self._saved.remove()

    def _partial_sums(
        self, map_fn: Callable, serialize_fn: Callable, schema: StructType
    ) -> DataFrame:
        """Tree-aggregate to at most ``FAN_IN`` partial sums, each serialized by ``serialize_fn``."""
        partial_df = self._one_by_one()
        n_partitions = self._n_partitions
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partial_df = partial_df.mapInArrow(
                _make_partial_aggregator(map_fn, _pickle_to_batch), _PICKLED_SCHEMA
            ).repartition(n_partitions)
            map_fn = dict
        return partial_df.mapInArrow(
            _make_partial_aggregator(map_fn, serialize_fn), schema
        )


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session that shares the cache of ``spark`` and reads one block per Arrow batch.

    Default-sized batches would hold many megabytes of blocks, which take longer to copy than to
    scan. Each saved file is read back as one partition: splitting by size would give a growing
    table more tasks of uneven size, plus an extra aggregation stage. The caller's session is not
    modified, since other jobs may be using it, and its file system settings are copied over.
    """
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    for key, value in (inherited_conf | _SCAN_CONF).items():
        session.conf.set(key, value)
    return session


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, such as those seen when a scan recomputes a lost cache partition."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= MIN_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _make_partial_aggregator(
    map_fn: Callable, serialize_fn: Callable[[Sums], pa.RecordBatch]
) -> Callable:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reduce_gc_overhead()
        yield serialize_fn(_merge_sums(map(map_fn, _unpickle_batches(batches))))

    return aggregate_partition


def _collect_sums(partial_df: DataFrame) -> Sums:
    return _merge_sums(_unpickle_batches(partial_df.toArrow().to_batches()))


def _merge_sums(partial_sums: Iterable[Sums]) -> Sums:
    totals = {}
    for sums in partial_sums:
        for key, value in sums.items():
            totals[key] = totals[key] + value if key in totals else value
    return totals


def _pickle_to_batch(value: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"pickled": pa.array([cloudpickle.dumps(value)], pa.binary())}
    )


def _unpickle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["pickled"]
    )
