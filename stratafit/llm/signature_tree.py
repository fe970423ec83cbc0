"""Exact Jaccard similarity self-join over a bounded number of sets, using a bitmap tree."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from stratafit.functions.arrays import iter_slices
from stratafit.llm import ragged

FAN_OUT = 4

_WORDS_PER_CHUNK = 1 << 16


class TreeLevel(NamedTuple):
    """One tree level, storing each node's OR of set bitmaps and its min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Check if each node pair's Jaccard upper bound meets ``threshold`` (exact for leaves)."""
        overlap = np.minimum(self.largest[left], self.largest[right])
        overlap = np.minimum(overlap, count_common_bits(self.bitmaps, left, right))
        sizes = np.maximum(self.smallest[left], overlap) + np.maximum(
            self.smallest[right], overlap
        )
        return (
            overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator
        )


def find_similar_pairs(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of all sets with a Jaccard similarity of at least ``threshold``.

    ``tokens`` holds the concatenated sets, which form the leaves of the tree, sorted by size. The
    tree is joined with itself level by level, pruning node pairs that cannot meet the threshold.
    """
    order = np.argsort(sizes, kind="stable")
    levels = [
        TreeLevel(
            build_shared_token_bitmaps(tokens, sizes)[order], sizes[order], sizes[order]
        )
    ]
    while len(levels[-1].bitmaps) > FAN_OUT:
        levels.append(levels[-1].parents())
    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for level in reversed(levels):
        left = (FAN_OUT * left[:, None] + left_child).ravel()
        right = (FAN_OUT * right[:, None] + right_child).ravel()
        valid = np.flatnonzero((left <= right) & (right < len(level.bitmaps)))
        candidates = valid[level.may_link(left[valid], right[valid], threshold)]
        left, right = left[candidates], right[candidates]
    return order[left[left < right]], order[right[left < right]]


def build_shared_token_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one uint64 bitmap row per set, with a bit for each token found in two or more sets."""
    codes, _ = ragged.factorize(tokens)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    width = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    word_indices = ragged.parent_indices(sizes)[shared_mask] * width + bits // 64
    np.add.at(bitmaps, word_indices, np.uint64(1) << (bits % 64).astype(np.uint64))
    return bitmaps.reshape(len(sizes), width)


def count_common_bits(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the bits set in both bitmaps for each pair of rows."""
    counts = np.empty(len(left), np.int64)
    for chunk in iter_slices(len(left), _WORDS_PER_CHUNK // bitmaps.shape[1]):
        counts[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return counts
