"""Vectorised tokenisation that represents words as offsets into a shared UTF-8 buffer."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosstally.llm.support.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    concat_ranges,
    row_sums,
    mix64,
)

_SPACE = ord(" ")
_NGRAMS_PER_BATCH = 65_536


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, and tab to carriage return)."""
    return (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    return is_letter | ((data >= ord("0")) & (data <= ord("9"))) | (data >= 0x80)


def text_bytes(texts: pa.Array, terminator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of each text's bytes plus ``terminator``, treating nulls as empty."""
    empty, suffix = (pa.scalar(value, pa.large_binary()) for value in (b"", terminator))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    terminated = pc.binary_join_element_wise(filled, suffix, empty)
    bounds = sizes_to_bounds(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty slice of ``data``, reading eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (sizes + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining_bytes = (np.repeat(sizes, block_counts) - block_offsets).view(np.uint64)
    blocks = uint64_view[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumsum(mix64(blocks + remaining_bytes * GOLDEN_GAMMA))[
        np.cumsum(block_counts) - 1
    ]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``length`` words."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, with each word stored as a slice of ``data``.

    ``offsets`` gives each text's byte range, and ``bounds`` gives its range of word indices.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
    ) -> "Words":
        """Split texts into maximal runs of bytes matching ``is_word_byte``. Nulls have no words."""
        data, offsets = text_bytes(texts, b" ")
        word_boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts, stops = word_boundaries.reshape(-1, 2).T.copy()
        return cls(data, offsets, starts, stops, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.stops - self.starts)

    def spellings(self, selection: np.ndarray | slice = slice(None)) -> Iterator[bytes]:
        """Iterate over the bytes of each selected word."""
        return _iter_slices(self.data, self.starts[selection], self.stops[selection])

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Join the words in each non-empty range of word indices with single spaces."""
        sizes = self.stops - self.starts + 1
        joined = self.data[_range_mask(len(self.data), self.starts, self.stops + 1)]
        word_offsets = sizes_to_bounds(sizes)
        joined[word_offsets[1:] - 1] = _SPACE
        return _iter_slices(joined, word_offsets[starts], word_offsets[stops] - 1)

    def texts_without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing separators removed."""
        terminator_offsets = self.offsets[1:] - 1
        next_starts = np.append(self.starts, len(self.data))[1:]
        stops = np.minimum(next_starts, np.repeat(terminator_offsets, self.counts))
        drop_mask = _range_mask(
            len(self.data), self.starts[is_removed], stops[is_removed]
        )
        drop_mask[terminator_offsets] = True
        bytes_dropped = row_sums((stops - self.starts) * is_removed, self.bounds) + 1
        buffers = map(
            pa.py_buffer,
            (self.offsets - sizes_to_bounds(bytes_dropped), self.data[~drop_mask]),
        )
        return pa.LargeStringArray.from_buffers(len(terminator_offsets), *buffers)


def _range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of positions in the given ranges, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _iter_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    buffer = data.tobytes()
    for batch_start in range(0, len(starts), _NGRAMS_PER_BATCH):
        batch = slice(batch_start, batch_start + _NGRAMS_PER_BATCH)
        for start, stop in zip(starts[batch].tolist(), stops[batch].tolist()):
            yield buffer[start:stop]
