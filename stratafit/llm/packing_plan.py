"""Plan which piece lengths share a window, using only their histogram (Krell et al., 2021).

The cost depends on the window size, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stratafit.llm import ragged


class Slot(NamedTuple):
    """Placement of the pieces of one length, starting at rank ``first_rank``.

    Positions are token offsets across all windows and advance by ``stride`` for each piece.
    """

    length: int
    first_rank: int
    position: int
    stride: int


def plan_slots(histogram: np.ndarray) -> list[Slot]:
    """Pack ``histogram[n]`` pieces of each length ``n`` into windows of ``len(histogram) - 1``.

    Every window except the last is full: pieces that fit no combination are concatenated.
    """
    window, remaining = len(histogram) - 1, histogram.copy()
    slots, position = [], 0

    def allocate_slots(lengths: np.ndarray, max_repeats: int) -> None:
        nonlocal position
        unique_lengths, counts = np.unique(lengths, return_counts=True)
        repeats, stride = int(
            min(max_repeats, *remaining[unique_lengths] // counts)
        ), int(lengths.sum())
        if not repeats:
            return
        for length, offset in zip(
            lengths.tolist(), ragged.lengths_to_offsets(lengths).tolist()
        ):
            first_rank = int(histogram[length] - remaining[length])
            slots.append(Slot(length, first_rank, position + offset, stride))
            remaining[length] -= repeats
        position += repeats * stride

    allocate_slots(np.array([window]), remaining[window])
    combinations = enumerate_combinations(remaining)
    repeats = solve_repeat_counts(combinations, remaining)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        allocate_slots(
            combinations[index][combinations[index] > 0], round(repeats[index])
        )
    for lengths in _greedy_combinations(remaining):
        allocate_slots(lengths, remaining[lengths[0]])
    for length in np.flatnonzero(remaining)[::-1]:
        allocate_slots(np.array([length]), remaining[length])
    return slots


def enumerate_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all ways to fill a window with up to three observed lengths; 0 means no piece."""
    window = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    middle, short = np.meshgrid(
        lengths[2 * lengths <= window], lengths[3 * lengths <= window]
    )
    long = window - middle - short
    is_valid = (short <= middle) & (middle <= long) & is_present[long]
    return np.stack([long[is_valid], middle[is_valid], short[is_valid]], axis=1)


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the repeat count of each combination that best fits the histogram in least squares.

    Uses the active-set method for non-negative least squares (Lawson and Hanson, 1974). Unlike a
    gradient method, it selects at most one combination per length, so rounding error stays small.
    """
    target = histogram.astype(np.float64)
    length_indices = np.ascontiguousarray(combinations.T)
    tolerance = 1e-3 + 1e-9 * target.max()
    active = _ActiveSet(combinations, target)
    repeats = np.zeros(len(combinations))
    residual, error = target, np.inf
    while len(combinations) and residual @ residual < error:
        error = residual @ residual
        gains = residual[length_indices].sum(axis=0)
        if gains.max() < tolerance or not active.add(int(gains.argmax())):
            break
        while (solution := active.solve()).min() <= 0:
            current = repeats[active.members]
            infeasible = np.flatnonzero(solution <= 0)
            step_sizes = current[infeasible] / np.maximum(
                current[infeasible] - solution[infeasible], 1e-300
            )
            repeats[active.members] = current + step_sizes.min() * (solution - current)
            repeats[active.remove(infeasible[step_sizes.argmin()])] = 0
        repeats[active.members] = solution
        residual = target - _count_used_pieces(
            combinations[active.members], solution, len(target)
        )
    return repeats


def _count_used_pieces(
    combinations: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    counts = np.bincount(combinations.ravel(), np.repeat(repeats, 3), n_lengths)
    counts[0] = 0
    return counts


class _ActiveSet:
    """Tracks the active combinations and incrementally updates their inverse Gram matrix."""

    def __init__(self, combinations: np.ndarray, target: np.ndarray) -> None:
        self._combinations = combinations
        self._target = target
        self._storage = np.zeros((len(target), len(target)))
        self.members: list[int] = []

    @property
    def _inverse(self) -> np.ndarray:
        return self._storage[: len(self.members), : len(self.members)]

    def _overlaps(self, length_counts: np.ndarray) -> np.ndarray:
        return length_counts[self._combinations[self.members]].sum(axis=1)

    def solve(self) -> np.ndarray:
        """Return the members' unconstrained least-squares repeat counts, which may be negative."""
        return self._inverse @ self._overlaps(self._target)

    def add(self, combination_index: int) -> bool:
        """Add a combination, or return False if it is linearly dependent on the members."""
        column = _count_used_pieces(
            self._combinations[combination_index], np.ones(1), len(self._target)
        )
        overlaps = self._overlaps(column)
        projection = self._inverse @ overlaps
        squared_distance = column @ column - overlaps @ projection
        if squared_distance < 1e-9:
            return False
        self.members.append(combination_index)
        inverse = self._inverse
        border = np.append(-projection, 1)
        inverse[-1] = inverse[:, -1] = 0
        inverse += np.outer(border / squared_distance, border)
        return True

    def remove(self, index: int) -> int:
        """Remove and return the member at ``index``, moving the last member into its position."""
        inverse, members = self._inverse, self.members
        inverse -= np.outer(inverse[index] / inverse[index, index], inverse[index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        members[index], members[-1] = members[-1], members[index]
        return members.pop()


def _greedy_combinations(remaining: np.ndarray) -> Iterator[np.ndarray]:
    """Yield full windows built by repeatedly adding the longest ``remaining`` piece that fits.

    The caller must subtract each combination from ``remaining`` before requesting the next.
    """
    window = len(remaining) - 1
    for longest in range(window, 0, -1):
        while remaining[longest]:
            available = remaining[: longest + 1].copy()
            lengths = []
            capacity = window
            while len(candidates := np.flatnonzero(available[: capacity + 1])):
                lengths.append(candidates[-1])
                available[candidates[-1]] -= 1
                capacity -= candidates[-1]
            if capacity:
                break
            yield np.array(lengths)
