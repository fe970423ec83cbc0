"""Bags of hashed character n-grams, stored as a sparse text-by-bucket matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.functions.arrays import iter_slices
from stratafit.llm import ragged
from stratafit.llm.words import SPACE, NO_PUNCTUATION_TABLE, WordSpans, hash_spans

SUBWORD_BYTES = (4, 6, 8)
N_BUCKETS = 1 << 21

_WORDS_PER_CHUNK = 20_000


@dataclass(frozen=True)
class SubwordBags:
    """Subword features for a batch of texts. Subwords are stored once per distinct word."""

    words: np.ndarray
    word_offsets: np.ndarray
    buckets: np.ndarray
    bucket_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        words = WordSpans.of(pc.utf8_lower(texts), NO_PUNCTUATION_TABLE)
        codes, unique_indices = ragged.factorize(words.hashes())
        buckets = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for chunk in iter_slices(len(unique_indices), _WORDS_PER_CHUNK):
            chunk_buckets, chunk_counts = _hash_subwords(words, unique_indices[chunk])
            buckets.append(chunk_buckets)
            counts.append(chunk_counts)
        offsets = ragged.lengths_to_offsets(np.concatenate(counts))
        return cls(codes, words.offsets, np.concatenate(buckets), offsets)

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text, clamped to a minimum of 1."""
        per_word = np.diff(self.bucket_offsets)
        return np.maximum(
            ragged.segment_sums(per_word[self.words], self.word_offsets), 1
        )

    def sum_per_text(self, per_bucket: np.ndarray) -> np.ndarray:
        per_word = ragged.segment_sums(per_bucket[self.buckets], self.bucket_offsets)
        return ragged.segment_sums(
            per_word.astype(np.float64)[self.words], self.word_offsets
        )

    def sum_per_bucket(self, per_text: np.ndarray) -> np.ndarray:
        """Sum per-text values into buckets; the transpose of :meth:`sum_per_text`."""
        per_word = np.bincount(
            self.words, np.repeat(per_text, np.diff(self.word_offsets))
        )
        totals = np.zeros(N_BUCKETS, np.float32)
        per_subword = np.repeat(
            per_word.astype(np.float32), np.diff(self.bucket_offsets)
        )
        np.add.at(totals, self.buckets, per_subword)
        return totals

    def texts_per_bucket(self, mask: np.ndarray) -> np.ndarray:
        """Return each bucket's document frequency among the texts selected by ``mask``."""
        counts = np.zeros(N_BUCKETS, np.int32)
        per_word = np.diff(self.bucket_offsets)
        for row in np.flatnonzero(mask):
            words = self.words[self.word_offsets[row] : self.word_offsets[row + 1]]
            counts[
                self.buckets[
                    ragged.concat_ranges(self.bucket_offsets[words], per_word[words])
                ]
            ] += 1
        return counts


def _hash_subwords(
    words: WordSpans, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets and per-word n-gram counts for the words at ``indices``.

    Words are padded with a space on each side. A padded word shorter than n is hashed whole.
    """
    lengths = words.ends[indices] - words.starts[indices] + 2
    offsets = ragged.lengths_to_offsets(lengths)
    padded = words.data.take(
        ragged.concat_ranges(words.starts[indices] - 1, lengths), mode="clip"
    )
    padded[offsets[:-1]] = padded[offsets[1:] - 1] = SPACE
    sizes = np.minimum(lengths[:, None], SUBWORD_BYTES)
    counts = lengths[:, None] - sizes + 1
    starts = ragged.concat_ranges(
        np.repeat(offsets[:-1], len(SUBWORD_BYTES)), counts.ravel()
    )
    hashes = hash_spans(padded, starts, starts + np.repeat(sizes, counts.ravel()))
    return (hashes & (N_BUCKETS - 1)).astype(np.int32), counts.sum(axis=1)
