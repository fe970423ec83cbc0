"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TILE_ROWS = 384

# The constants of the SplitMix64 mixer (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix with one row per list."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary_array(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values, each with the bytes of the records between two neighbouring offsets."""
    ends = pa.py_buffer(offsets.astype(np.int64) * records.itemsize)
    buffers = [None, ends, pa.py_buffer(np.ascontiguousarray(records).view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`to_cells`."""
    cells = cells.cast(pa.large_binary())
    cells = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    _, ends, data = cells.buffers()
    ends = np.frombuffer(ends, np.int64)[cells.offset : cells.offset + len(cells) + 1]
    records = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]].view(dtype)
    return records, (ends - ends[0]) // records.itemsize


def split_batch_by(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Each distinct value of a column that has few of them, with its rows."""
    for value in pc.unique(batch[column]):
        yield value.as_py(), batch.filter(pc.equal(batch[column], value))


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Cut ``range(length)`` into consecutive slices of ``size`` items, and at least one."""
    size = max(size, 1)
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def apply_tiled(
    compute: Callable[[np.ndarray], np.ndarray], features: np.ndarray
) -> np.ndarray:
    """Apply ``compute`` to the columns of ``features``, padded to tiles of one size.

    Matrix products then treat every column alike, so equal features give equal results to the
    last bit, wherever they lie.
    """
    n_rows = features.shape[1]
    padded = np.zeros((len(features), n_rows + -n_rows % TILE_ROWS))
    padded[:, :n_rows] = features
    tiles = [
        compute(padded[:, tile]) for tile in iter_slices(padded.shape[1], TILE_ROWS)
    ]
    return np.concatenate(tiles, axis=-1)[..., :n_rows]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The natural log-loss of each logit against a target of 0 or 1."""
    wrongness = logits * (1 - 2 * targets)
    return np.maximum(wrongness, 0) + np.log1p(np.exp(-np.abs(wrongness)))


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """The quotient where the denominator is positive, and 0 elsewhere."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


def hashed_bits(ids: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """64 random bits per id and salt, the same in every task and on every retry."""
    bits = (
        ids.astype(np.uint64)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * _SPLITMIX_INCREMENT
    )
    bits = (bits ^ (bits >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return bits ^ (bits >> 31)


def hashed_uniform(ids: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """A repeatable draw from [0, 1) per id and salt."""
    return (hashed_bits(ids, salt) >> 11) * 2.0**-53
