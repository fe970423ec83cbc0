from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from stratafit.__main__ import main
from stratafit.execution import (
    collect_bounded,
    run_concurrently,
    limit_batch_bytes,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from stratafit.operators import blocks
from stratafit.operators.blocks import CachedBlocks


def test_scratch_tables_are_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_file = materialize(spark.range(3)).inputFiles()[0]
    with scratch_scope():
        inner_file = run_concurrently(materialize, [spark.range(3)])[0].inputFiles()[0]
    assert [
        Path(file.removeprefix("file:")).exists() for file in (outer_file, inner_file)
    ] == [True, False]


def test_batch_limit_resets_on_scope_exit_and_respects_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with scratch_scope():
        limit_batch_bytes(session, 1000)
        assert session.conf.get(config_key) == "1000"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "8m")
    with scratch_scope():
        limit_batch_bytes(session, 1000)
    assert session.conf.get(config_key) == "8m"


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="More than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


@pytest.mark.parametrize("n_partitions", [1, 70])
def test_tree_aggregation_is_correct_and_survives_cache_eviction(
    spark, monkeypatch, n_partitions
):
    def sum_by_parity(block):
        return {parity: block[block % 2 == parity].sum() for parity in (0, 1)}

    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = spark.range(0, 100, 1, n_partitions)
    with CachedBlocks(
        df, lambda batch: [np.array(batch["id"])], 11, ["id"]
    ) as cached_blocks:
        assert cached_blocks.sum(sum_by_parity) == {0: 2450, 1: 2500}
        cached_blocks.update(lambda block: block + 1)
        spark.catalog.clearCache()
        assert cached_blocks.solve(sum_by_parity, lambda _, total: -total) == {
            0: -2550,
            1: -2500,
        }


def test_scan_reads_one_block_per_batch_without_changing_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(config_key)

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    with CachedBlocks(
        spark.range(40), lambda batch: batch["id"].to_pylist(), 2, ["id"]
    ) as cached_blocks:
        batch_sizes_df = cached_blocks._one_by_one().mapInArrow(
            get_batch_sizes, "n bigint"
        )
        assert [row.n for row in batch_sizes_df.collect()] == [1] * 40
        assert (
            "InMemoryTableScan"
            in batch_sizes_df._jdf.queryExecution().executedPlan().toString()
        )
        assert cached_blocks.sum(lambda block: {"sum": block}) == {"sum": 780}
    assert spark.conf.get(config_key) == original_value
    assert SparkSession.active().conf.get(config_key) == original_value


def test_many_partitions_are_packed_into_large_blocks_even_after_cache_eviction(spark):
    def count_blocks_and_rows(block):
        return {"blocks": 1, "rows": len(block)}

    df = spark.range(0, 900, 1, spark.sparkContext.defaultParallelism + 3)
    with CachedBlocks(
        df, lambda batch: [np.array(batch["id"])], 2, ["id"]
    ) as cached_blocks:
        assert cached_blocks.sum(count_blocks_and_rows) == {"blocks": 2, "rows": 900}
        spark.catalog.clearCache()
        assert cached_blocks.sum(count_blocks_and_rows) == {"blocks": 2, "rows": 900}


def test_partition_count_for_large_table_is_multiple_of_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        blocks.estimate_num_partitions(
            spark, n_cores + 1, blocks.MAX_PARTITION_BYTES, 1
        )
        == 2 * n_cores
    )


def test_saved_blocks_preserve_partition_count_regardless_of_file_size(spark):
    def make_blocks(batch):
        return (
            np.random.default_rng(seed).random(100_000)
            for seed in batch["id"].to_pylist()
        )

    with CachedBlocks(
        spark.range(0, 20, 1, 2), make_blocks, 2, ["id"]
    ) as cached_blocks:
        assert cached_blocks.n_partitions == 2
        cached_blocks.update(np.negative)
        assert cached_blocks.n_partitions == 2
        assert cached_blocks.sum(lambda block: {"rows": len(block)}) == {
            "rows": 2_000_000
        }
