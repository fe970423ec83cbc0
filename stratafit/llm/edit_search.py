"""Search for word sequences within a small edit distance of given items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk that emits the word
under a pointer at each step, and uses a hash of the word and step to decide whether to advance.
Two walks resynchronize after an edit, so edit distance maps to Hamming distance, which can be
indexed by sampling a few coordinates (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stratafit.functions.arrays import hashed_bits
from stratafit.llm import ragged

# Sentinel for word positions beyond either end of a text.
PADDING = np.uint64(0)

COORDINATES_PER_KEY = 3
KEYS_PER_WALK = 6
MAX_WALKS = 512

_N_TRIALS = 512


@dataclass(frozen=True)
class EditEmbedding:
    """A CGK embedding, defined by a hash multiplier per step and the steps sampled for each key."""

    multipliers: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(cls, length: int, rng: np.random.Generator) -> EditEmbedding:
        """Sample a random embedding for windows of ``length`` words.

        The pointer advances every other step on average, so ``2 * length`` steps cover a window.
        """
        multipliers = rng.integers(0, 1 << 64, 2 * length, np.uint64) | 1
        return cls(
            multipliers, rng.choice(2 * length, (COORDINATES_PER_KEY, KEYS_PER_WALK))
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of word hashes as a column of coordinates."""
        words = windows.ravel()
        pointers = np.arange(len(windows)) * windows.shape[1]
        max_pointers = pointers + windows.shape[1] - 1
        embedded = np.empty((len(self.multipliers), len(windows)), np.uint64)
        for row, multiplier in zip(embedded, self.multipliers):
            row[:] = words[pointers]
            pointers = np.minimum(
                pointers + (row * multiplier >> 63).view(np.int64), max_pointers
            )
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a column of LSH keys for each window."""
        embedded = self.embed(windows)
        keys = np.arange(KEYS_PER_WALK, dtype=np.uint64)[:, None] + self.multipliers[0]
        for steps in self.sampled_steps:
            keys = hashed_bits(keys, embedded[steps])
        return keys


@dataclass(frozen=True)
class WindowIndex:
    """An LSH index over items of similar length, with windows as long as the shortest item."""

    length: int
    walks: Sequence[EditEmbedding]
    keys: np.ndarray
    owners: np.ndarray
    recall: float

    @classmethod
    def of(
        cls, items: Sequence[np.ndarray], max_edits: np.ndarray, recall: float
    ) -> WindowIndex:
        """Add random walks until ``recall`` is reached on item copies with ``max_edits`` edits."""
        length = min(map(len, items))
        rng = np.random.default_rng(length)
        windows = to_padded_matrix(items, length)
        sampled = rng.integers(len(items), size=_N_TRIALS)
        perturbed = to_padded_matrix(
            [_apply_random_edits(items[i], max_edits[i], rng) for i in sampled], length
        )
        walks = []
        keys = []
        found = np.zeros(_N_TRIALS, bool)
        while found.mean() < recall:
            if len(walks) == MAX_WALKS:
                raise ValueError(
                    f"Recall stays at {found.mean():.2f}; allow fewer edits."
                )
            walks.append(EditEmbedding.draw(length, rng))
            keys.append(walks[-1].keys(windows))
            found |= (walks[-1].keys(perturbed) == keys[-1][:, sampled]).any(axis=0)
        order = np.argsort(keys, axis=None)
        return cls(
            length, walks, np.ravel(keys)[order], order % len(items), found.mean()
        )

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, item) index pairs that share a key."""
        keys = np.concatenate([walk.keys(windows) for walk in self.walks], axis=None)
        starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(starts, mode="clip") == keys)
        n_matches = np.searchsorted(self.keys, keys[hits], "right") - starts[hits]
        items = self.owners[ragged.concat_ranges(starts[hits], n_matches)]
        pairs = ragged.distinct(
            items * len(windows) + np.repeat(hits % len(windows), n_matches)
        )
        return pairs % len(windows), pairs // len(windows)


def to_padded_matrix(sequences: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Stack sequences as matrix rows, padded or truncated to ``width``."""
    matrix = np.full((len(sequences), width), PADDING)
    for row, sequence in zip(matrix, sequences):
        row[: len(sequence)] = sequence[:width]
    return matrix


def find_best_alignments(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Find the span of each region closest to its item, and return rows of edits, starts and ends.

    Computes the exact edit distance with a free start and end (Sellers, 1980). Each dynamic
    programming cell packs the edit count in its high digits and the start in its low digits.
    """
    edit_cost = regions.shape[1] + 1
    columns = np.arange(edit_cost)
    costs = np.tile(columns, (len(regions), 1))
    for words in items.T:
        substitution_costs = costs[:, :-1] + edit_cost * (regions != words[:, None])
        costs += edit_cost
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = (
            np.minimum.accumulate(costs - edit_cost * columns, axis=1)
            + edit_cost * columns
        )
    edits, starts = np.divmod(costs.min(axis=1), edit_cost)
    return np.stack([edits, starts, costs.argmin(axis=1)])


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``item`` with random substitutions, insertions and deletions."""
    words = item.tolist()
    for edit_type in rng.integers(3, size=n_edits):
        position = rng.integers(len(words))
        new_word = int(rng.integers(1, 1 << 63))
        words[position : position + 1] = ([new_word], [new_word, words[position]], [])[
            edit_type
        ]
    return np.array(words, np.uint64)
