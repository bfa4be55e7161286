"""Batched Viterbi decoding with a constant penalty for each label change."""

from itertools import pairwise

import numpy as np

from crosstally.llm.support.arrays import sizes_to_bounds, row_indices, concat_ranges


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus ``penalty`` per change.

    ``scores`` is a ragged array with one column per label. Ties prefer keeping the same label,
    then the lowest label index. Sequences are decoded together in time-major order, longest
    first, so each time step operates on one contiguous slice.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    packed_order = bounds[longest_first][concat_ranges(0, batch_sizes)] + row_indices(
        batch_sizes
    )
    steps = list(
        zip(pairwise(sizes_to_bounds(batch_sizes).tolist()), batch_sizes[1:].tolist())
    )

    path_scores = scores[packed_order]
    for (prev_start, start), count in steps:
        prev_step = path_scores[prev_start : prev_start + count]
        prev_step -= np.maximum.reduce(prev_step, axis=1, keepdims=True)
        path_scores[start : start + count] += np.maximum(prev_step, -penalty)

    labels = path_scores.argmax(axis=1)
    indices = np.arange(len(path_scores))
    for (prev_start, start), count in reversed(steps):
        prev_step = slice(prev_start, prev_start + count)
        next_labels = labels[start : start + count]
        np.copyto(
            labels[prev_step],
            next_labels,
            where=path_scores[indices[prev_step], next_labels] >= -penalty,
        )
    indices[packed_order] = labels
    return indices
