"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays.

A table has one file per shard. Workers memory-map the files, so processes on the same machine
share one copy and only the accessed pages are read. An entry takes five or six bytes: the top 16
bits of its hash are implied by a bucket directory, the next 32 are stored, and its counts are
dictionary-encoded against the shard's distinct rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from stratafit.execution import resolve_hadoop_path
from stratafit.functions.arrays import hashed_bits
from stratafit.llm import ragged

_N_BUCKETS = 1 << 16


def hash_records(columns: np.ndarray) -> np.ndarray:
    """Hash each record of an array that has one row per field."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        hashes = hashed_bits(hashes, column)
    return hashes


class Shard(NamedTuple):
    """A table shard. ``values`` has one row per field; column 0 holds zeros for missing keys."""

    directory: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, sorted_keys: np.ndarray, values: np.ndarray) -> Shard:
        bucket_sizes = np.bincount(
            (sorted_keys >> 48).view(np.int64), minlength=_N_BUCKETS
        )
        codes, unique_indices = ragged.factorize(hash_records(values))
        dictionary = np.pad(values[:, unique_indices], ((0, 0), (1, 0)))
        return cls(
            ragged.lengths_to_offsets(bucket_sizes).astype(
                np.min_scalar_type(len(sorted_keys))
            ),
            (sorted_keys >> 16).astype(np.uint32),
            (codes + 1).astype(np.min_scalar_type(len(unique_indices))),
            dictionary.astype(np.min_scalar_type(dictionary.max())),
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for ``keys`` using a vectorized binary search within each bucket."""
        if not len(self.hashes):
            return self.values[:, np.zeros(len(keys), np.int64)]
        buckets = (keys >> 48).view(np.int64)
        query_hashes = (keys >> 16).astype(np.uint32)
        positions = self.directory[buckets].astype(np.int64)
        n_remaining = self.directory[buckets + 1] - positions
        for _ in range(int(n_remaining.max() - 1).bit_length()):
            half = n_remaining >> 1
            positions += half * (
                self.hashes.take(positions + half, mode="clip") <= query_hashes
            )
            n_remaining -= half
        found = (n_remaining > 0) & (
            self.hashes.take(positions, mode="clip") == query_hashes
        )
        return self.values.take(self.codes.take(positions, mode="clip") * found, axis=1)


@dataclass(frozen=True)
class HashStore:
    """Lookup tables of ``n_shards`` files each, in a ``folder`` accessible to all executors.

    Files in a mounted folder are memory-mapped in place. Otherwise, Spark copies them to the
    executors.
    """

    folder: str
    n_shards: int
    mapped: dict[str, Shard] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, folder: str, n_shards: int) -> HashStore:
        file_system, path = resolve_hadoop_path(spark, folder)
        if file_system.exists(path):
            raise FileExistsError(f"{folder} exists; give each model a new folder.")
        file_system.mkdirs(path)
        return cls(file_system.makeQualified(path).toUri().toString(), n_shards)

    @property
    def is_mounted(self) -> bool:
        return urlparse(self.folder).scheme == "file"

    def publish(self, spark: SparkSession) -> None:
        """Make the finished tables available to the executors of a session."""
        if not self.is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        return keys % np.uint64(self.n_shards)

    def write(self, table: str, shard_id: int, shard: Shard) -> None:
        """Write a shard atomically. Task retries are idempotent, as they write the same bytes."""
        file_system, path = fs.FileSystem.from_uri(f"{self.folder}/{table}-{shard_id}")
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            for array in shard:
                pa.ipc.write_tensor(
                    pa.Tensor.from_numpy(np.ascontiguousarray(array)), stream
                )
                stream.write(bytes(-stream.tell() % 64))
        file_system.move(temp_path, path)

    def shard(self, table: str, shard_id: int) -> Shard:
        name = f"{table}-{shard_id}"
        if name not in self.mapped:
            self.mapped[name] = _mmap_shard(f"{self._local_folder()}/{name}")
        return self.mapped[name]

    def look_up(self, table: str, keys: np.ndarray) -> np.ndarray:
        """Return one row per field and one column per key, with zeros for missing keys."""
        result = np.zeros((len(self.shard(table, 0).values), len(keys)), np.int64)
        for shard_id, indices in ragged.group_indices_by_value(self.shards_of(keys)):
            for row, values in zip(
                result, self.shard(table, shard_id).look_up(keys[indices])
            ):
                row[indices] = values
        return result

    def _local_folder(self) -> str:
        if self.is_mounted:
            return fs.FileSystem.from_uri(self.folder)[1]
        return SparkFiles.get(self.folder.rpartition("/")[2])


def _mmap_shard(path: str) -> Shard:
    """Memory-map a shard file. The arrays keep the mapping alive after the file is closed."""
    arrays = []
    with pa.memory_map(path) as source:
        for _ in Shard._fields:
            arrays.append(pa.ipc.read_tensor(source).to_numpy())
            source.read(-source.tell() % 64)
    return Shard(*arrays)
