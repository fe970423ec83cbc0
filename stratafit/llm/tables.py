"""Schemas and helpers for the input tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stratafit.sources.tables import require_columns

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``{name}.parquet``, then validate and select the columns in ``TABLE_SCHEMAS``."""
    return require_columns(
        spark.read.parquet(f"{input_dir}/{name}.parquet"), TABLE_SCHEMAS[name]
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
