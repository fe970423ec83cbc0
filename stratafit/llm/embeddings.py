"""Near-duplicate detection for embeddings using an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    lit,
    md5,
    pmod,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from stratafit.execution import broadcast, materialize, shared
from stratafit.functions.arrays import iter_slices, to_matrix
from stratafit.functions.columns import is_finite
from stratafit.llm import ragged
from stratafit.llm.frames import bounded_sample
from stratafit.llm.linking import link_blocks, with_components
from stratafit.llm.multi_index import MultiIndex, normalize_rows

_SAMPLES_PER_CODEWORD = 16
_VECTORS_PER_CHUNK = 1024


@dataclass(frozen=True)
class CosineJoin:
    """Settings for linking same-label vectors whose cosine similarity is at least ``threshold``.

    ``recall`` is the target recall for pairs exactly at the threshold. The codebooks are fitted on
    at most ``sample_size`` distinct vectors, and sized so that the largest label has about
    ``cell_vectors`` per cell. Each task compares two salt buckets of about ``lane_vectors``.
    """

    threshold: float = 0.98
    recall: float = 0.99
    sample_size: int = 32_768
    cell_vectors: int = 32
    lane_vectors: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("The threshold and the recall lie between 0 and 1.")


def cluster_embeddings(
    vectors_df: DataFrame, config: CosineJoin = CosineJoin()
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Every distinct vector is indexed. It probes the nearest cells within its ``label`` and is
    compared with their vectors in double precision, so there are no false positives. The result
    has one row per input row. ``n_links`` counts the other directly linked rows, including pairs
    exactly at the threshold. ``component_id`` is the smallest id in the connected component, and
    the rows with that id are marked as ``kept``.

    A row has no links if its id or label is null, or if its ``embedding`` is null, empty, all zero
    or has a non-finite value. Vectors of different dimensions are never linked, and exact
    duplicates always are. Other columns are ignored, and empty input gives an empty result.
    """
    hashed_df = _with_digests(vectors_df)
    distinct_df = materialize(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "space", "embedding")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
    )
    probes_df = materialize(_with_probe_cells(distinct_df, config)).withColumn(
        "cell", explode("visits")
    )
    probes_df = probes_df.withColumn("block", concat_ws("/", "space", "cell"))
    links_df = link_blocks(
        probes_df,
        lambda block: _find_close_pairs(block, config),
        lit(1),
        config.lane_vectors,
    )
    return with_components(
        hashed_df.select("id", "digest"), distinct_df, links_df
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def estimate_link_recall(
    vectors_df: DataFrame,
    clusters_df: DataFrame,
    is_query: Column,
    config: CosineJoin = CosineJoin(),
) -> float:
    """Return the fraction of the query rows' true links that :func:`cluster_embeddings` found.

    ``is_query`` selects them by ``vec_id``. They are compared with all rows, one block at a time.
    """
    valid_df = (
        _with_digests(vectors_df)
        .filter("digest IS NOT NULL")
        .withColumnRenamed("id", "vec_id")
    )
    queries_df = materialize(valid_df.filter(is_query))
    n_queries = queries_df.count()
    n_blocks = math.ceil(n_queries / config.lane_vectors)
    n_true = -n_queries
    for block_id in range(n_blocks):
        block_df = queries_df.filter(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
        )
        n_true += _count_close_pairs(valid_df, block_df.toArrow(), config.threshold)
    n_found = clusters_df.filter(is_query).agg(F.sum("n_links")).first()[0]
    return n_found / n_true if n_true else 1.0


def _with_digests(vectors_df: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and a content ``digest``, which is null for invalid rows."""
    embedding = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(embedding, is_finite)
        & exists(embedding, lambda value: value != 0)
    )
    digest = unhex(md5(to_json(struct("label", "embedding"))))
    return vectors_df.select(
        col("vec_id").cast("long").alias("id"),
        concat_ws("/", "label", size(embedding)).alias("space"),
        embedding,
        when(is_valid, digest).alias("digest"),
    )


def _pad_and_normalize(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, lengths = ragged.from_lists(embeddings)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values
    return normalize_rows(matrix)


def _with_probe_cells(distinct_df: DataFrame, config: CosineJoin) -> DataFrame:
    """Fit the index and add ``visits``, the cells each vector probes, with its home cell first."""
    space_counts_df = distinct_df.groupBy(
        "space", size("embedding").alias("width")
    ).count()
    max_count, dim = space_counts_df.agg(F.max("count"), F.max("width")).first()
    template_df = distinct_df.withColumn("visits", lit(None).cast("array<long>"))
    if not max_count:
        return template_df
    sample = bounded_sample(
        distinct_df.select("digest", "embedding"), config.sample_size
    ).toArrow()
    target_codewords = math.ceil(math.sqrt(max_count / config.cell_vectors))
    n_codewords = min(target_codewords, math.ceil(len(sample) / _SAMPLES_PER_CODEWORD))
    unit_vectors = _pad_and_normalize(sample.sort_by("place")["embedding"], dim)
    index = broadcast(
        distinct_df.sparkSession,
        MultiIndex.fit(unit_vectors, n_codewords, config.threshold, config.recall),
    )

    def assign_probe_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(len(batch), _VECTORS_PER_CHUNK):
                cells, offsets = index.value.visits(
                    _pad_and_normalize(batch[chunk]["embedding"], dim)
                )
                yield batch[chunk].append_column(
                    "visits", pa.ListArray.from_arrays(offsets, cells)
                )

    return distinct_df.mapInArrow(assign_probe_cells, template_df.schema)


def _find_close_pairs(
    block: pa.Table, config: CosineJoin
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs between the vectors that probe a cell and those whose home cell it is.

    Two vectors that probe each other's home cells are reported only in the lower-numbered cell.
    """
    probes, n_probes = ragged.from_lists(block["visits"])
    cell = block["cell"][0].as_py()
    starts = ragged.lengths_to_offsets(n_probes)[:-1]
    home_cells = probes[starts]
    unit_vectors = normalize_rows(to_matrix(block["embedding"]))
    cell_members = np.flatnonzero(home_cells == cell)
    query, member_index = np.nonzero(
        unit_vectors @ unit_vectors[cell_members].T >= config.threshold
    )
    neighbour = cell_members[member_index]
    codes, unique_indices = ragged.factorize(probes)
    probe_mask = np.zeros((len(block), len(unique_indices)), bool)
    probe_mask[ragged.parent_indices(n_probes), codes] = True
    is_duplicate = probe_mask[neighbour, codes[starts][query]] & (
        home_cells[query] < cell
    )
    is_new = np.where(home_cells[query] == cell, query < neighbour, ~is_duplicate)
    return query[is_new], neighbour[is_new]


def _count_close_pairs(df: DataFrame, queries: pa.Table, threshold: float) -> int:
    with shared(df.sparkSession, queries) as shared_queries:

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for space in pc.unique(shared_queries.value["space"]):
                    sides = [
                        x.filter(pc.equal(x["space"], space))
                        for x in (batch, shared_queries.value)
                    ]
                    if len(sides[0]):
                        left, right = (
                            normalize_rows(to_matrix(x["embedding"])) for x in sides
                        )
                        yield pa.record_batch(
                            {"n": [(left @ right.T >= threshold).sum()]}
                        )

        return df.mapInArrow(count_pairs, "n long").agg(F.sum("n")).first()[0] or 0
