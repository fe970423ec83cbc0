"""Detect benchmark contamination in documents by approximate word-level matching."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from stratafit.execution import broadcast
from stratafit.functions.arrays import iter_slices
from stratafit.llm import ragged
from stratafit.llm.edit_search import PADDING, WindowIndex, find_best_alignments
from stratafit.llm.frames import Columns, with_text_results
from stratafit.llm.words import CHUNK_BYTES, NO_PUNCTUATION_TABLE, WordSpans

MATCHES_TYPE = "array<struct<item_id long, edits int, first_word long, end_word long>>"

# Items are bucketed by length to share windows. Lengths in a bucket differ by less than this ratio.
_LENGTH_RATIO = 1.25
_PAIR_BITS = 22
_CELLS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class _HashedTexts:
    """The concatenated word hashes of a batch of texts, with the offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _HashedTexts:
        words = WordSpans.of(pc.utf8_lower(texts), NO_PUNCTUATION_TABLE)
        return cls(words.hashes(), words.offsets)

    def pair_buckets(self) -> np.ndarray:
        """Return the hash bucket of each word bigram."""
        return (self.hashes[:-1] * 3 + self.hashes[1:] >> 64 - _PAIR_BITS).view(
            np.int64
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(
        self, text_indices: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a row of ``width`` word hashes per start, padded outside the text's bounds."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= self.offsets[text_indices, None]) & (
            positions < self.offsets[text_indices + 1, None]
        )
        return np.where(in_bounds, self.hashes.take(positions, mode="clip"), PADDING)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark items, their maximum edit distances, and one window index per length bucket."""

    item_ids: Sequence[int | None]
    items: _HashedTexts
    edits: np.ndarray
    classes: Sequence[tuple[np.ndarray, WindowIndex]]

    @classmethod
    def of(
        cls, benchmark: pa.Table, max_edit_ratio: float, recall: float
    ) -> BenchmarkIndex:
        items = _HashedTexts.of(benchmark["text"].combine_chunks())
        lengths = np.diff(items.offsets)
        words = np.split(items.hashes, items.offsets[1:-1])
        max_edits = np.floor(max_edit_ratio * lengths + 1e-9).astype(int)
        non_empty = np.flatnonzero(lengths)
        bucket_ids = (np.log(lengths[non_empty]) / np.log(_LENGTH_RATIO)).astype(int)
        buckets = [
            non_empty[indices]
            for _, indices in ragged.group_indices_by_value(bucket_ids)
        ]
        indexes = [
            WindowIndex.of([words[i] for i in bucket], max_edits[bucket], recall)
            for bucket in buckets
        ]
        return cls(
            benchmark["item_id"].to_pylist(),
            items,
            max_edits,
            list(zip(buckets, indexes)),
        )

    @cached_property
    def _is_item_pair(self) -> np.ndarray:
        bitmap = np.zeros(1 << _PAIR_BITS, bool)
        bitmap[self.items.pair_buckets()] = True
        return bitmap

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's closest passage per matching item, laid out as ``MATCHES_TYPE``."""
        corpus, closest = _HashedTexts.of(texts), {}
        for starts, items in self._candidates(corpus):
            for text, item, *passage in self._verified(corpus, starts, items):
                closest[text, item] = min(closest.get((text, item), passage), passage)
        matches = [[] for _ in range(len(texts))]
        for (text, item), passage in closest.items():
            matches[text].append((self.item_ids[item], *passage))
        return matches

    def _candidates(
        self, corpus: _HashedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window start positions and the items that share a hash key with each window.

        An edit changes at most two bigrams. A window with too few bigrams that occur anywhere in
        the benchmark therefore cannot match any item, and is filtered out before embedding.
        """
        cum_hits = ragged.lengths_to_offsets(self._is_item_pair[corpus.pair_buckets()])
        for bucket, index in self.classes:
            n_bigrams = index.length - 1
            n_words = len(corpus.hashes)
            cum_hits_at_end = np.pad(cum_hits, (0, n_bigrams), "edge")[
                n_bigrams : n_bigrams + n_words
            ]
            min_hits = n_bigrams - 2 * self.edits[bucket].max()
            candidates = np.flatnonzero(
                cum_hits_at_end - cum_hits[:n_words] >= min_hits
            )
            for chunk in iter_slices(
                len(candidates), _CELLS_PER_CHUNK // (index.length + len(index.walks))
            ):
                starts = candidates[chunk]
                windows = corpus.windows(corpus.owners(starts), starts, index.length)
                window_indices, items = index.candidates(windows)
                yield starts[window_indices], bucket[items]

    def _verified(
        self, corpus: _HashedTexts, starts: np.ndarray, items: np.ndarray
    ) -> Iterator[list]:
        """Yield ``[text, item, edits, first_word, end_word]`` for candidates within the limit."""
        for length, group in ragged.group_indices_by_value(
            np.diff(self.items.offsets)[items]
        ):
            max_edits = self.edits[items[group[0]]]
            for chunk in iter_slices(len(group), _CELLS_PER_CHUNK // length):
                item_indices = items[group[chunk]]
                text_indices = corpus.owners(starts[group[chunk]])
                region_starts = starts[group[chunk]] - max_edits
                edits, *bounds = find_best_alignments(
                    self.items.windows(
                        item_indices, self.items.offsets[item_indices], length
                    ),
                    corpus.windows(text_indices, region_starts, length + 3 * max_edits),
                )
                text_start = corpus.offsets[text_indices]
                text_end = corpus.offsets[text_indices + 1]
                spans = (
                    np.clip(region_starts + np.array(bounds), text_start, text_end)
                    - text_start
                )
                yield from np.stack([text_indices, item_indices, edits, *spans]).T[
                    edits <= max_edits
                ].tolist()


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.98,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Add the benchmark ``matches`` in each full ``text``, and ``contaminated`` if there are any.

    Words are compared in lower case and without punctuation. A passage matches an item (``item_id``
    and ``text``) if their word-level edit distance is at most ``max_edit_ratio`` times the item's
    word count. Exact copies are always found, and copies at the edit limit are found at a rate of
    about ``recall`` or better. Every match is verified and reports the item, its ``edits`` and the
    word span of the closest passage. Ties go to the earliest passage.

    The documents are not shuffled. The benchmark is broadcast in shards of about ``shard_bytes``.
    Texts and items that are null or have no words never match, duplicate items count once, and
    each row of ``docs_df`` is evaluated independently. Other columns pass through.
    """
    if not (0 <= max_edit_ratio < 0.5 and 0 < recall <= 1):
        raise ValueError(
            "The share of edits must be below one half, and the recall at most 1."
        )
    items_df = (
        benchmark_df.select("item_id", "text").filter("text IS NOT NULL").distinct()
    )
    n_shards = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
    )
    result_df = docs_df.withColumn("matches", array().cast(MATCHES_TYPE))
    for shard in range(n_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        table = shard_df.toArrow().sort_by(
            [("text", "ascending"), ("item_id", "ascending")]
        )
        result_df = _add_matches(
            result_df, BenchmarkIndex.of(table, max_edit_ratio, recall)
        )
    return result_df.withColumns(
        {"matches": sort_array("matches"), "contaminated": size("matches") > 0}
    )


def _add_matches(docs_df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = broadcast(docs_df.sparkSession, index)

    def append_matches(texts: pa.Array, existing: pa.Array) -> Columns:
        found = pa.array(broadcast_index.value.search(texts), existing.type)
        return {
            "matches": [
                old + new for old, new in zip(existing.to_pylist(), found.to_pylist())
            ]
        }

    ddl = f"matches {MATCHES_TYPE}"
    return with_text_results(
        docs_df, append_matches, ddl, "matches", chunk_bytes=4 * CHUNK_BYTES
    )
