"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.functions.arrays import hashed_bits
from stratafit.llm import ragged

SPACE = ord(" ")

# Sized so that the intermediate arrays for one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Base of the polynomial hash modulo 2 ** 64. Any large odd number works.
_HASH_BASE = 0xD1342543DE82EF95
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


CASE_SENSITIVE_TABLE = build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE_TABLE = build_translation_table(string.whitespace, lower_case=True)
NO_PUNCTUATION_TABLE = build_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)


def iter_text_chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``n_bytes`` each, never splitting a text."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    starts = ragged.find_run_starts(ragged.lengths_to_offsets(lengths)[:-1] // n_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as spans over the normalized bytes.

    Text ``i`` starts at byte ``byte_offsets[i]`` and at word index ``offsets[i]``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> WordSpans:
        raw, byte_offsets = flatten_bytes(texts)
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = data != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word n-gram in a text."""
        per_text = np.maximum(self.counts - length + 1, 0)
        return ragged.parent_indices(per_text), ragged.concat_ranges(
            self.offsets[:-1], per_text
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span of any length, reading 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return hashed_bits(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            remaining,
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * ragged.concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each ``hashes[start:end]``, in constant time per range."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE_HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return hashed_bits(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts], 0
    )
