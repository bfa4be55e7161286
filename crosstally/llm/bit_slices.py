"""Bit-sliced Hamming distances between 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are stored in transposed blocks of 64: word b of a block holds bit b of every
fingerprint, one per *lane*. Each lane's distance to a probe is a binary counter in the same layout,
so a few bitwise operations update all 64 counters.
"""

import numpy as np

from crosstally.llm.support.arrays import row_indices, concat_ranges, chunk_by_size
from crosstally.llm.support.components import merge_roots

BITS = LANES = 64

_ALL_LANES = np.int64(-1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 16_384


def link_within_groups(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Fingerprints in a group are connected if their Hamming distance is at most ``radius``. Each
    fingerprint is compared with the blocks that hold the rest of its group.
    """
    planes = _bit_planes(fingerprints)
    size = len(fingerprints)
    roots = np.arange(size)
    starts = roots + 1
    stops = np.repeat(offsets[1:], np.diff(offsets))
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for chunk in chunk_by_size(block_counts, _BLOCKS_PER_BATCH):
        probes = chunk.start + row_indices(block_counts[chunk])
        blocks = concat_ranges(starts[chunk] // LANES, block_counts[chunk])
        masks = _lane_mask_from(probes + 1, blocks) & ~_lane_mask_from(
            stops[probes], blocks
        )
        pairs, masks = _within_radius(
            planes, fingerprints[probes], blocks, masks, radius
        )
        matches, lanes = np.nonzero(_unpack_bits(masks))
        roots = merge_roots(
            roots, probes[pairs[matches]], blocks[pairs[matches]] * LANES + lanes
        )
    return roots


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (probe, block) pairs with a match within ``radius``."""
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counters = np.array(
        [np.full(len(probes), -((bias >> digit) & 1)) for digit in range(width)]
    )
    pairs = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[b][blocks] ^ -((probes >> b) & 1) for b in (bit, bit + 1)
        )
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in counters[1:]:
            digit ^= carry
            carry &= ~digit
        masks = masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(masks)
            pairs, probes, blocks, masks = (
                arr[active] for arr in (pairs, probes, blocks, masks)
            )
            counters = counters[:, active]
    return pairs, masks


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: row b holds bit b of each block's fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view("<i8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _lane_mask_from(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask of each block's lanes at or after the given position."""
    lane_offsets = positions - blocks * LANES
    return np.where(
        lane_offsets >= LANES, 0, _ALL_LANES << np.clip(lane_offsets, 0, LANES - 1)
    )
