"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    try_element_at,
    when,
)

from stratafit.execution import ScratchTable, broadcast, create_local_df
from stratafit.llm import ragged
from stratafit.llm.frames import ddl_to_arrow_schema
from stratafit.llm.packing_plan import plan_slots
from stratafit.llm.tokenization import ID_TYPE, TextEncoder
from stratafit.llm.words import iter_text_chunks, unflatten_bytes
from stratafit.operators.joins import broadcast_join, join_lookup
from stratafit.operators.ranking import sum_preceding

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, rank long"
_SLOTS_SCHEMA = (
    "length long, slots array<struct<first_rank long, position long, stride long>>"
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and pack into sequences of ``window`` tokens.

    Each document is split into full windows and one shorter piece. Non-negative least squares on
    the length histogram decides which short pieces share a sequence, and a greedy pass packs those
    left over after rounding. The few pieces that do not complete a sequence are split again, so
    only the last sequence needs padding.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, its ``offset`` in that sequence, and ``ids`` as
    little-endian uint32. A null or empty text yields only ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Pieces of equal length are placed in input order. Other
    columns are ignored, and empty input yields no pieces.
    """
    split_docs = _split_into_pieces(
        docs, TextEncoder.from_file(tokenizer_file), window, end_id
    )
    pieces = ScratchTable(
        split_docs, {"compression": "zstd", "parquet.block.size": 16 << 20}
    ).rows
    head_length = least(col("length"), window - col("position") % window)
    slices = array(
        _slice_struct(lit(0), head_length),
        _slice_struct(head_length, col("length") - head_length),
    )
    position = col("position") + col("skipped")
    id_bytes = ID_TYPE.itemsize
    return (
        _with_positions(pieces, window)
        .select("*", inline(slices))
        .filter("taken > 0")
        .select(
            "doc_id",
            (col("start") + col("skipped")).alias("start"),
            col("taken").alias("length"),
            "doc_tokens",
            call_function("div", position, lit(window)).alias("sequence_id"),
            (position % window).alias("offset"),
            expr(f"substr(ids, skipped * {id_bytes} + 1, taken * {id_bytes}) AS ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, with its ``ids`` and the ``lengths`` of its pieces.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequence_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    n_ids = when(bit_count(F.sum("length")) == 1, F.sum("length")).otherwise(window)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        rpad(sequence_ids, (n_ids * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        sorted_pieces["length"].alias("lengths"),
    )


def _slice_struct(offset: Column, length: Column) -> Column:
    return struct(offset.cast("long").alias("skipped"), length.alias("taken"))


def _split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, window: int, end_id: int
) -> DataFrame:
    """Split documents into pieces, with a ``rank`` per input partition (``part``) and length."""
    broadcast_encoder = broadcast(docs.sparkSession, encoder)
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)

    def split_batch(
        batch: pa.RecordBatch, running_counts: np.ndarray
    ) -> pa.RecordBatch:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // window)
        doc_indices = ragged.parent_indices(n_pieces)
        starts = window * ragged.concat_ranges(0, n_pieces)
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
        counts = np.bincount(lengths, minlength=window + 1)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = ragged.concat_ranges(
            running_counts, counts
        )
        running_counts += counts
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": unflatten_bytes(
                ids.view(np.uint8),
                ragged.lengths_to_offsets(lengths) * ID_TYPE.itemsize,
            ),
            "part": np.full(len(doc_indices), TaskContext.get().partitionId()),
            "rank": ranks,
        }
        return pa.RecordBatch.from_pydict(columns, schema)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(window + 1, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield split_batch(batch[chunk], running_counts)

    return docs.select("doc_id", "text").mapInArrow(split_partition, _PIECE_SCHEMA)


def _with_positions(pieces: DataFrame, window: int) -> DataFrame:
    """Add each piece's ``position``. Ranks use per-partition counts, so no length is a hot key."""
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots_by_length = groupby(
        sorted(plan_slots(histogram)), key=lambda slot: slot.length
    )
    plan = [(length, [slot[1:] for slot in slots]) for length, slots in slots_by_length]
    counts = pieces.groupBy("part", "length").count()
    rank_offset = sum_preceding("count", ["length"], ["part"]).alias("before")
    ranked = join_lookup(
        pieces, counts.select("part", "length", rank_offset), ["part", "length"]
    )
    rank = col("before") + col("rank")
    assigned_slot = try_element_at(
        F.filter("slots", lambda slot: slot.first_rank <= rank), lit(-1)
    )
    slot = col("slot")
    return (
        broadcast_join(
            ranked,
            create_local_df(pieces.sparkSession, plan, _SLOTS_SCHEMA),
            ["length"],
        )
        .withColumn("slot", assigned_slot)
        .withColumn("position", slot.position + (rank - slot.first_rank) * slot.stride)
    )
