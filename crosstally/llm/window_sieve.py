"""A blocked Bloom filter over word n-grams (windows) that prefilters a corpus in a single pass.

Each window sets four bits in one 64-bit block (Putze et al., 2007). There are no false negatives.
The filter size is capped, so inserting more windows only raises the false positive rate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_set

from crosstally.llm.support.arrays import row_indices, concat_ranges, mix64
from crosstally.llm.support.batches import map_texts
from crosstally.llm.support.words import Words, ngram_hashes

# 32 MB, for a false positive rate of about 1 in 200 at 16 million windows.
MOST_BLOCKS = 2**22

_BITS_PER_WINDOW = 4

# Tokenizes a batch of texts, returning the words and each text's window width in words.
WindowExtractor = Callable[[pa.Array], tuple[Words, np.ndarray]]


@dataclass(frozen=True)
class WindowSieve:
    """A Bloom filter's bit ``blocks`` and the distinct ``widths`` of its inserted windows."""

    blocks: np.ndarray
    widths: list[int]

    @classmethod
    def of(
        cls, items: DataFrame, extract_windows: WindowExtractor, num_blocks: int
    ) -> "WindowSieve":
        """Build a filter from every window of each ``text``, capped at ``MOST_BLOCKS`` blocks."""
        size = min(num_blocks, MOST_BLOCKS)

        def compute_positions(batch: pa.RecordBatch) -> dict:
            _, hashes, widths = item_windows(*extract_windows(batch["text"]))
            block_indices, masks = _bloom_positions(hashes, size)
            return {"block": block_indices, "bits": masks, "width": widths}

        positions = map_texts(
            items, compute_positions, "block int, bits bigint, width int"
        )
        block_masks = (
            positions.groupBy("block").agg(bit_or("bits").alias("bits")).toArrow()
        )
        blocks = np.zeros(size, np.int64)
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks, positions.agg(collect_set("width")).first()[0])

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop indices of candidate windows, keeping the widest at each start."""
        max_widths = np.zeros(len(words), int)
        for width, starts, _ in self.passing_by_width(words):
            max_widths[starts] = width
        starts = np.flatnonzero(max_widths)
        return starts, starts + max_widths[starts]

    def passing_by_width(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(width, starts, hashes)`` for candidate windows, in ascending order of width."""
        word_hashes = words.hashes()
        for width in sorted(self.widths):
            starts = _window_starts(words, width)
            window_hashes = ngram_hashes(word_hashes, width)[starts]
            block_indices, masks = _bloom_positions(window_hashes, len(self.blocks))
            is_candidate = (self.blocks[block_indices] & masks) == masks
            yield width, starts[is_candidate], window_hashes[is_candidate]


def item_windows(
    words: Words, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and width of every window, given one width per text."""
    word_hashes = words.hashes()
    starts_by_width = {
        width: _window_starts(words, width, widths == width)
        for width in np.unique(widths)
    }
    window_hashes = [
        ngram_hashes(word_hashes, width)[starts]
        for width, starts in starts_by_width.items()
    ]
    rows = row_indices(words.counts)[np.concatenate([*starts_by_width.values()])]
    return rows, np.concatenate(window_hashes), widths[rows]


def _window_starts(
    words: Words, width: int, text_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return the index of each window's first word, for the texts selected by ``text_mask``."""
    return concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - width + 1, 0) * text_mask
    )


def _bloom_positions(
    window_hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask for each window hash."""
    mixed = mix64(window_hashes)
    masks = np.zeros(len(window_hashes), np.uint64)
    for i in range(_BITS_PER_WINDOW):
        masks |= np.uint64(1) << ((mixed >> (6 * i)) & 63)
    return ((mixed >> 32) * num_blocks >> 32).view(np.int64), masks.view(np.int64)
