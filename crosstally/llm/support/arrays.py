"""NumPy helpers for hashing, runs of equal values and ragged arrays.

A ragged array is a flat array plus its row offsets, ``bounds``: row i is
``values[bounds[i]:bounds[i + 1]]``.
"""

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` over all i."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in every column."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous chunks of size under ``limit``, not counting each last row."""
    chunk_bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise(chunk_bounds)]


def covered(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
