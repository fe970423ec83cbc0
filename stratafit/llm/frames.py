"""DataFrame transformations shared by the corpus operators.

Transformations that add columns pass through every input column regardless of its name, except
that an output column replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratafit.llm.words import CHUNK_BYTES, iter_text_chunks
from stratafit.operators.joins import join_lookup
from stratafit.operators.ranking import top_k_per_group

Columns = Mapping[str, object]

_SAMPLE_HASH_RANGE = 1 << 52


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map ``func`` over ``df`` in chunks of about ``chunk_bytes`` of text."""
    schema = ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), schema)

    return df.mapInArrow(map_batches, ddl)


def with_text_results(
    df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns returned by ``func(texts, *extra_cols)``, with one value per text."""
    schema = ddl_to_arrow_schema(ddl)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                func(*(column[chunk] for column in columns)), schema
            )
            for chunk in iter_text_chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    udf = arrow_udf(apply_in_chunks, StructType.fromDDL(ddl))
    results = udf("text", *extra_cols).alias("results")
    return df.select(pack_row_struct(*schema.names), results).select(
        "row.*", "results.*"
    )


def pack_row_struct(*excluded: str) -> Column:
    """Pack all but ``excluded`` into a ``row`` struct, avoiding clashes with temporary columns."""
    row = struct("*")
    return (row.dropFields(*excluded) if excluded else row).alias("row")


def with_facts(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique on ``join_keys``."""
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    keyed_df = df.select(
        pack_row_struct(*value_cols),
        *(key.alias(name) for name, key in join_keys.items()),
    )
    return join_lookup(keyed_df, lookup_df, list(join_keys), "left").select(
        "row.*", *value_cols
    )


def document_keys() -> dict[str, Column]:
    """Return hash keys that identify documents even if ``doc_id`` is duplicated or null."""
    return {"row_key": xxhash64("doc_id", "text"), "id_key": xxhash64("doc_id")}


def with_salt_buckets(
    df: DataFrame, key: str, weight: Column, capacity: int, by: str
) -> DataFrame:
    """Split each group into ``n_lanes`` salt buckets, each weighing up to about ``capacity``.

    A hash of ``by`` assigns each row's bucket, stored in ``lane``. ``df`` is read more than once.
    """
    n_buckets_df = df.groupBy(key).agg(ceil(F.sum(weight) / capacity).alias("n_lanes"))
    joined_df = join_lookup(
        df, n_buckets_df.where("n_lanes > 1"), [key], "left"
    ).fillna({"n_lanes": 1})
    return joined_df.withColumn("lane", pmod(xxhash64(key, by), col("n_lanes")))


def bounded_sample(df: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample at most ``size`` rows, overall or for each value of ``per``, ranked in ``place``.

    Rows are sampled by content hash, so the result does not depend on partitioning. A filter in
    the scan leaves only about twice the sample size to be ranked, regardless of table size.
    """
    sample_key = (
        pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    if per:
        fractions_df = df.groupBy(per).agg((2 * size / count("*")).alias("share"))
        candidates_df = join_lookup(df, fractions_df, [per]).where(
            sample_key < col("share")
        )
    else:
        candidates_df = df.where(sample_key * df.count() < 2 * size)
    ranked_df = top_k_per_group(
        candidates_df, [per] if per else [], [sample_key], size, "place"
    )
    return ranked_df.select(*df.columns, "place")
