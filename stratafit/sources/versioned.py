"""Versioned Parquet tables with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stratafit.execution import cached, collect_bounded, resolve_hadoop_path
from stratafit.sources.tables import is_committed, list_paths, write_table

DEFAULT_NUM_BUCKETS = 16
MAX_BUCKETS = 100_000
MAX_DELTAS = 32
NUM_RETAINED_VERSIONS = 3


def hash_bucket(key: str, n_buckets: int) -> Column:
    """Hash the ``key`` column into one of ``n_buckets`` buckets."""
    return pmod(xxhash64(key), lit(n_buckets))


def list_committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the version numbers of the committed ``version=N`` directories, in ascending order."""
    markers = list_paths(spark, f"{path}/version=*/_SUCCESS")
    return sorted(
        int(re.search(r"version=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
    )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write a full snapshot as the next version under ``path`` and return the written rows."""
    version = max(list_committed_versions(rows.sparkSession, path), default=-1) + 1
    return write_table(rows, f"{path}/version={version}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot that :func:`publish` committed under ``path``."""
    return spark.read.parquet(
        f"{path}/version={max(list_committed_versions(spark, path))}"
    )


@dataclass
class VersionedTable:
    """A merge-on-read table stored as ``path/version=N/whole=W/part=P``.

    ``part`` is the partition, derived from the row key, and ``whole`` distinguishes snapshots from
    deltas. An upsert appends a delta to each affected partition, so the write cost is proportional
    to the size of the change. A partition is compacted only once it has ``max_deltas`` deltas.

    Readers apply ``merge``, which returns one row per key, to each partition's latest snapshot and
    subsequent deltas. They read only committed versions, so changes are atomic. Streams use the
    batch ID as the version, which makes batch replays idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    part: Column
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_deltas: int = MAX_DELTAS
    _own_versions: list[int] = field(default_factory=list, init=False)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        chains = [
            chain
            for name, chain in self._chains().items()
            if partitions is None or name in partitions
        ]
        df = self.spark.read.schema(self.schema).parquet(*itertools.chain(*chains))
        return self.merge(df) if any(len(chain) > 1 for chain in chains) else df

    def upsert(self, updates_df: DataFrame, version: int) -> set[str]:
        """Upsert ``updates_df`` and return the names of the affected partitions."""
        with cached(updates_df):
            partitions_df = updates_df.select(self._part_name()).distinct()
            partition_rows = collect_bounded(partitions_df, MAX_BUCKETS, "table parts")
            affected = {name for (name,) in partition_rows}
            chains = self._chains()
            to_snapshot = [
                name
                for name in affected
                if not 0 < len(chains[name]) <= self.max_deltas
            ]
            if affected:
                self._write(
                    self.merge(self.read(to_snapshot).unionByName(updates_df)),
                    version,
                    to_snapshot,
                )
        return affected

    def replace_parts(self, rows: DataFrame, version: int) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        self._write(rows, version, None)

    def _write(
        self, rows: DataFrame, version: int, snapshot_partitions: list[str] | None
    ) -> None:
        version_path = f"{self.path}/version={version}"
        if not is_committed(self.spark, version_path):
            partition = self._part_name()
            is_snapshot = (
                lit(True)
                if snapshot_partitions is None
                else partition.isin(snapshot_partitions)
            )
            output_df = rows.withColumns(
                {"whole": is_snapshot, "part": partition}
            ).hint("rebalance", "part")
            output_df.write.parquet(
                version_path, mode="overwrite", partitionBy=["whole", "part"]
            )
            self._own_versions.append(version)
            self._remove_superseded()

    def _part_name(self) -> Column:
        return coalesce(self.part.cast("string"), lit("none"))

    def _chains(self) -> dict[str, list[str]]:
        """Map each partition to the paths of its latest snapshot and subsequent deltas."""
        committed = set(list_committed_versions(self.spark, self.path))
        chains = defaultdict(list)
        paths = list_paths(self.spark, f"{self.path}/version=*/whole=*/part=*")
        for version, is_snapshot, partition, path in sorted(
            (*_fields(x), x) for x in paths
        ):
            if version in committed:
                chains[partition] = (
                    [path] if is_snapshot else [*chains[partition], path]
                )
        return chains

    def _remove_superseded(self) -> None:
        """Delete expired versions written by this instance that no partition still references."""
        if expired := set(self._own_versions[:-NUM_RETAINED_VERSIONS]):
            in_use = {
                _fields(path)[0] for chain in self._chains().values() for path in chain
            }
            for version in expired - in_use:
                file_system, path = resolve_hadoop_path(
                    self.spark, f"{self.path}/version={version}"
                )
                file_system.delete(path, True)
                self._own_versions.remove(version)


def _fields(path: str) -> tuple[int, bool, str]:
    version, snapshot_flag, partition = re.search(
        r"version=(\d+)/whole=(\w+)/part=([^/]+)$", path
    ).groups()
    return int(version), snapshot_flag == "true", partition
