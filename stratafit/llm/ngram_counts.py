"""Count all n-grams of a corpus into a :class:`HashStore`, with one shuffle per order.

Words are counted and assigned ids first. The highest-order n-grams are then counted from the texts,
and each lower order is derived from the distinct n-grams one order above: each contributes to the
continuation count of its suffix and to the statistics of its context.

N-grams are sharded by their own hash and pre-aggregated before each shuffle, so frequent words and
phrases do not become hot keys. Each task sends its records for a shard as one compressed shuffle
block, at four or five bytes per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratafit.llm import ragged
from stratafit.llm.frames import Columns, ddl_to_arrow_schema, map_text_chunks
from stratafit.llm.hash_arrays import HashStore, Shard, hash_records
from stratafit.llm.words import (
    CHUNK_BYTES,
    LOWER_CASE_TABLE,
    WordSpans,
    iter_text_chunks,
)

# Reserved token ids. Word ids start at FIRST_WORD.
UNKNOWN, BEGIN, END, FIRST_WORD = range(4)

# Vocabulary table holding the id and count of each word.
WORDS_TABLE = "words"

# Context statistics stored alongside each n-gram's count: the total count of its continuations,
# and the number of continuations with a count of one, two, and more than two.
N_CONTEXT_FIELDS = 4

TEXT_CHUNK_BYTES = 4 * CHUNK_BYTES

# Words repeat far more often than n-grams, so larger chunks make map-side aggregation pay off.
_WORD_COUNT_CHUNK_BYTES = 8 * TEXT_CHUNK_BYTES

_SHUFFLE_BLOCK_SCHEMA = "shard long, size long, widths binary, planes binary"


def grams_table(length: int) -> str:
    return f"{length}-grams"


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated token ids of a batch of texts, each wrapped in BEGIN padding and one END token.

    ``predicted`` holds the positions of words and END tokens, and ``offsets`` the index in
    ``predicted`` where each text starts. ``counts`` holds the training count of the word at each
    predicted position, or 0 for an END token.
    """

    ids: np.ndarray
    predicted: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, store: HashStore, order: int) -> TokenBatch:
        words = WordSpans.of(texts, LOWER_CASE_TABLE)
        hashes = words.hashes()
        codes, unique_indices = ragged.factorize(hashes)
        word_ids, counts = store.look_up(WORDS_TABLE, hashes[unique_indices]).take(
            codes, axis=1
        )
        bounds = ragged.lengths_to_offsets(words.counts + order)
        predicted = ragged.concat_ranges(bounds[:-1] + order - 1, words.counts + 1)
        ids = np.full(bounds[-1], BEGIN)
        ids[predicted] = np.insert(word_ids, words.offsets[1:], END)
        offsets = ragged.lengths_to_offsets(words.counts + 1)
        return cls(ids, predicted, offsets, np.insert(counts, words.offsets[1:], 0))


def count_ngrams(texts: DataFrame, store: HashStore, order: int) -> None:
    """Write the vocabulary table and one n-gram table for each length up to ``order``."""
    word_blocks = map_text_chunks(
        texts,
        lambda batch: _map_word_counts(batch, store),
        _SHUFFLE_BLOCK_SCHEMA,
        _WORD_COUNT_CHUNK_BYTES,
    )
    _force_execution(_reduce_shards(word_blocks, store, _WordReducer(store)))
    ngram_blocks = map_text_chunks(
        texts,
        lambda batch: _map_ngram_counts(batch, store, order),
        _SHUFFLE_BLOCK_SCHEMA,
        TEXT_CHUNK_BYTES,
    )
    for length in range(order, 0, -1):
        ngram_blocks = _reduce_shards(
            ngram_blocks, store, _NgramReducer(store, length, length == order)
        )
    _force_execution(ngram_blocks)


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def _reduce_shards(blocks: DataFrame, store: HashStore, reducer: _Reducer) -> DataFrame:
    """Apply ``reducer`` to every shard, including empty ones, and return the blocks it emits."""
    schema = ddl_to_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)

    def reduce_shard(shard_blocks: pa.Table) -> pa.Table:
        output = reducer(
            shard_blocks["shard"][0].as_py(),
            _unpack_shuffle_blocks(shard_blocks, reducer.n_fields),
        )
        return pa.Table.from_pydict(output, schema) if output else schema.empty_table()

    all_shards = blocks.sparkSession.range(0, store.n_shards, 1, 1).toDF("shard")
    padded_blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return padded_blocks.groupBy(col("shard")).applyInArrow(
        reduce_shard, _SHUFFLE_BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class _WordReducer:
    """Assigns ids to the words of a shard. Frequent words get small ids, which compress better."""

    store: HashStore
    n_fields = 2

    def __call__(self, shard_id: int, records: np.ndarray) -> None:
        keys, (_, counts) = _sum_by_key(records[0].view(np.uint64), records, 1)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = FIRST_WORD + ranks * self.store.n_shards + shard_id
        self.store.write(WORDS_TABLE, shard_id, Shard.of(keys, np.stack([ids, counts])))


@dataclass(frozen=True)
class _NgramReducer:
    """Writes one shard of an n-gram table and emits its contributions to the next lower order."""

    store: HashStore
    length: int
    is_longest: bool

    @property
    def n_fields(self) -> int:
        return self.length + 1 + (0 if self.is_longest else N_CONTEXT_FIELDS)

    def __call__(self, shard_id: int, records: np.ndarray) -> Columns | None:
        length, lower_order = self.length, self.length - 1
        keys, records = _sum_by_key(hash_records(records[:length]), records, length)
        self.store.write(
            grams_table(length), shard_id, Shard.of(keys, records[length:])
        )
        if not lower_order:
            return None
        counts, n_grams = records[length], len(keys)
        output = np.zeros((lower_order + 1 + N_CONTEXT_FIELDS, 2 * n_grams), np.int64)
        suffixes = output[:, :n_grams]
        contexts = output[:, n_grams:]
        suffixes[:lower_order], suffixes[lower_order] = records[1:length], counts > 0
        contexts[:lower_order] = records[:lower_order]
        contexts[lower_order + 1 :] = counts, counts == 1, counts == 2, counts > 2
        return _pack_shuffle_blocks(
            hash_records(output[:lower_order]), output, lower_order, self.store
        )


_Reducer = _WordReducer | _NgramReducer


def _map_word_counts(batch: pa.RecordBatch, store: HashStore) -> Columns:
    hashes = [
        WordSpans.of(batch["text"][chunk], LOWER_CASE_TABLE).hashes()
        for chunk in iter_text_chunks(batch["text"])
    ]
    keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return _pack_shuffle_blocks(keys, np.stack([keys.view(np.int64), counts]), 1, store)


def _map_ngram_counts(batch: pa.RecordBatch, store: HashStore, order: int) -> Columns:
    tokens = TokenBatch.of(batch["text"], store, order)
    ngram_ids = [tokens.ids[tokens.predicted - lag] for lag in reversed(range(order))]
    records = np.stack([*ngram_ids, np.ones_like(tokens.predicted)])
    return _pack_shuffle_blocks(hash_records(records[:order]), records, order, store)


def _sum_by_key(
    keys: np.ndarray, records: np.ndarray, n_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and one record per key, summing the fields after the ids."""
    sort_order = np.argsort(keys)
    starts = ragged.find_run_starts(keys[sort_order])
    first_indices = sort_order[starts]
    ends = np.append(starts, len(keys))[1:] - 1
    aggregated = np.empty((len(records), len(starts)), np.int64)
    aggregated[:n_ids] = records[:n_ids].take(first_indices, axis=1)
    for sums, values in zip(aggregated[n_ids:], records[n_ids:]):
        sums[:] = np.diff(values[sort_order].cumsum()[ends], prepend=0)
    return keys[first_indices], aggregated


def _pack_shuffle_blocks(
    keys: np.ndarray, records: np.ndarray, n_ids: int, store: HashStore
) -> Columns:
    """Sum the records by key and serialize them into one shuffle block per shard.

    Each field is split into byte planes, and the planes in use are compressed. To improve
    compression, records are sorted by their sums and first id, and that id is XOR-delta encoded.
    """
    keys, records = _sum_by_key(keys, records, n_ids)
    shard_ids = store.shards_of(keys).view(np.int64)
    sum_buckets = (hash_records(np.minimum(records[n_ids : n_ids + 2], 3)) >> 56).view(
        np.int64
    )
    sort_order = np.argsort(
        shard_ids << 36 | sum_buckets << 28 | records[0] % (1 << 28)
    )
    for values in (shard_ids, *records):
        values[:] = values[sort_order]
    records[0, 1:] ^= records[0, :-1] * (shard_ids[1:] == shard_ids[:-1])
    widths = bytes(
        -(-int(x.view(np.uint64).max(initial=0)).bit_length() // 8) for x in records
    )
    planes = [
        plane.copy()
        for x, width in zip(records, widths)
        for plane in _to_byte_planes(x)[:width]
    ]
    bounds = np.append(ragged.find_run_starts(shard_ids), len(shard_ids))
    return {
        "shard": shard_ids[bounds[:-1]],
        "size": np.diff(bounds),
        "widths": [widths] * (len(bounds) - 1),
        "planes": [
            b"".join(
                pa.compress(plane[start:end], "zstd", asbytes=True) for plane in planes
            )
            for start, end in pairwise(bounds)
        ],
    }


def _unpack_shuffle_blocks(blocks: pa.Table, n_fields: int) -> np.ndarray:
    non_null_blocks = blocks.drop_null()
    offsets = ragged.lengths_to_offsets(non_null_blocks["size"].to_numpy())
    records = np.zeros((n_fields, offsets[-1]), np.int64)
    for start, block in zip(offsets, non_null_blocks.to_pylist()):
        size, widths = block["size"], block["widths"]
        raw = pa.decompress(block["planes"], size * sum(widths), "zstd")
        planes = iter(np.frombuffer(raw, np.uint8).reshape(-1, size))
        block_records = records[:, start : start + size]
        for values, width in zip(block_records, widths):
            for plane in _to_byte_planes(values)[:width]:
                plane[:] = next(planes)
        np.bitwise_xor.accumulate(block_records[0], out=block_records[0])
    return records


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Return a view of 64-bit integers with one row per byte, least significant first."""
    return values.view(np.uint8).reshape(-1, 8).T
