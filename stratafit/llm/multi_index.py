"""Inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook. A cell is a pair of codewords, so two
codebooks of k codewords give k * k cells at the cost of 2 * k distance computations.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from stratafit.functions.arrays import safe_divide, iter_slices
from stratafit.llm import ragged

_LLOYD_STEPS = 12
_N_TRIALS = 4096
_CELLS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index with a distance-based probe radius.

    A vector probes every cell whose squared distance exceeds that of its nearest cell by at most
    ``reach``.
    """

    codebooks: tuple[np.ndarray, ...]
    reach: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_codewords: int, cosine: float, recall: float
    ) -> MultiIndex:
        """Train codebooks on unit vectors and calibrate ``reach`` to give ``recall`` at ``cosine``.

        Calibration uses synthetic neighbours, made by rotating sample vectors towards other ones by
        the largest angle that still meets the cosine threshold. Closer pairs have higher recall.
        """
        rng = np.random.default_rng(0)
        index = cls(
            tuple(_k_means(half, n_codewords, rng) for half in _split_halves(sample))
        )
        vectors, targets = sample[rng.integers(len(sample), size=(2, _N_TRIALS))]
        targets += rng.normal(0, 1e-3, targets.shape)
        orthogonal = normalize_rows(
            targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
        required_radii = sum(
            query_dists[np.arange(_N_TRIALS), neighbour_dists.argmin(axis=1)]
            for query_dists, neighbour_dists in zip(
                index._detours(vectors), index._detours(neighbours)
            )
        )
        return replace(
            index, reach=float(np.quantile(required_radii, recall, method="higher"))
        )

    def _detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to each codeword minus that to the nearest."""
        distances = map(_centroid_distances, _split_halves(vectors), self.codebooks)
        return [half - half.min(axis=1, keepdims=True) for half in distances]

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells each vector probes, nearest first, as a flat array and its offsets.

        Implements the multi-sequence algorithm, vectorized over all inputs. With both codebooks
        sorted by distance, the probed cells form a prefix of each row of the cell grid, and the
        next cell is the nearest one on that frontier.
        """
        n_codewords = len(self.codebooks[0])
        excess_dists = self._detours(vectors)
        row_order, column_order = (
            np.argsort(half, axis=1, kind="stable") for half in excess_dists
        )
        row_dists, column_dists = (np.sort(half, axis=1) for half in excess_dists)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        cursors = np.zeros(row_dists.shape, np.int64)
        active = np.arange(len(vectors))
        vector_indices, cells = [], []
        while len(active):
            n_rows = len(cells) + 1
            frontier = (
                row_dists[active, :n_rows]
                + column_dists[active[:, None], cursors[active, :n_rows]]
            )
            in_radius = frontier.min(axis=1) <= self.reach
            active = active[in_radius]
            row = frontier[in_radius].argmin(axis=1)
            column = column_order[active, cursors[active, row]]
            vector_indices.append(active)
            cells.append(row_order[active, row] * n_codewords + column)
            cursors[active, row] += 1
        order = np.argsort(np.concatenate(vector_indices), kind="stable")
        return np.concatenate(cells)[order], ragged.lengths_to_offsets(
            cursors.sum(axis=1)
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64, rescaling first to avoid overflow when squaring."""
    scaled = safe_divide(
        vectors.astype(np.float64), np.abs(vectors).max(axis=1, keepdims=True)
    )
    return safe_divide(scaled, np.linalg.norm(scaled, axis=1, keepdims=True))


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _centroid_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance to each centroid, minus the point's own squared norm."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit ``k`` centroids with a fixed number of iterations of Lloyd's algorithm.

    Convergence is not required, because the probe radius is calibrated on the resulting codebook.
    """
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        chunks = iter_slices(len(points), _CELLS_PER_CHUNK // k)
        assignments = np.concatenate(
            [_centroid_distances(points[x], centres).argmin(axis=1) for x in chunks]
        )
        for cluster_id, member_indices in ragged.group_indices_by_value(assignments):
            centres[cluster_id] = points[member_indices].mean(axis=0)
    return centres
