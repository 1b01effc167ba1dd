"""A log-frequency Bloom filter, based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

Each count is quantised to its bit length, called its *level*, and the key is inserted once for each
level up to that one. A lookup probes successive levels until the first miss. It never underestimates
the level, and the probability of overestimating it falls exponentially with the size of the error.

The filter is an array of 64-bit words. All bits of a probe lie in one word, so a probe costs one memory access.
"""

from __future__ import annotations

import math

import numpy as np

from tillbook.llm.arrays import hash_uint64

BITS_PER_PROBE = 5
MAX_LEVEL = 63

_SEEDS = hash_uint64(np.arange(1, (1 << 16) + 1, dtype=np.uint64))
_PROBE_MASKS = np.bitwise_or.reduce(
    [np.uint64(1) << (_SEEDS >> 6 * bit & 63) for bit in range(BITS_PER_PROBE)]
)

# Estimated count for each level: the midpoint of the range of counts it covers.
LEVEL_MIDPOINT_COUNTS = np.array(
    [0.0, *((2 ** (level - 1) + 2**level - 1) / 2 for level in range(1, MAX_LEVEL + 1))]
)


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_insertion: float
) -> np.ndarray:
    """Build a filter storing the quantised counts of 32-bit keys, sized by the number of insertions."""
    levels = np.frexp(counts)[1]
    bit_array = np.zeros(
        max(math.ceil(levels.sum() * bits_per_insertion / 64), 1), np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(bit_array, *_locate_bits(keys, level, len(bit_array)))
    return bit_array


def probe_levels(bit_array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each 32-bit key, or 0 if the key is not found."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        word_indices, masks = _locate_bits(keys[active_indices], level, len(bit_array))
        active_indices = active_indices[bit_array[word_indices] & masks == masks]
        if len(active_indices) == 0:
            break
        levels[active_indices] = level
    return levels


def _locate_bits(
    keys: np.ndarray, level: int, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key at the given level."""
    hashes = hash_uint64(keys | np.uint64(level << 32))
    return ((hashes >> 32) * word_count >> 32).view(np.int64), _PROBE_MASKS[
        hashes.astype(np.uint16)
    ]
