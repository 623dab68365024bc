"""Random numbers for NumPy code on executors. Like the Column-based draws, they depend only on the row key."""

from __future__ import annotations

import math

import numpy as np

_NUM_DRAW_VALUES = 2**16


def draws(keys: np.ndarray, start: int, count: int) -> np.ndarray:
    """Generate uniform 16-bit draws at indices ``start`` to ``start + count - 1``, with one column per 64-bit key.

    Every key seeds its own SplitMix64 sequence (Steele, Lea and Flood 2014), and each output yields four draws.
    """
    blocks = generate_draw_blocks(keys, range(start // 4, (start + count + 3) // 4))
    return blocks.swapaxes(1, 2).reshape(-1, len(keys))[start % 4 : start % 4 + count]


def generate_draw_blocks(keys: np.ndarray, block_range: range) -> np.ndarray:
    """Generate the same values as ``draws`` in their native (block, key, 4) shape. Block k holds draws 4k to 4k + 3."""
    increments = np.arange(
        block_range.start + 1, block_range.stop + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    bits = increments[:, None] + keys.view(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.uint16).reshape(len(increments), len(keys), 4)


def build_bernoulli_lookup(probability: float) -> np.ndarray:
    """Build a lookup table mapping each draw to a row inclusion flag for sampling without replacement."""
    return np.arange(_NUM_DRAW_VALUES) < probability * _NUM_DRAW_VALUES


def build_poisson_lookup(mean: float = 1.0) -> np.ndarray:
    """Build a lookup table mapping each draw to the row's count in a Poisson bootstrap resample."""
    cdf = np.cumsum(
        [math.exp(-mean) * mean**count / math.factorial(count) for count in range(16)]
    )
    return np.searchsorted(
        cdf, (np.arange(_NUM_DRAW_VALUES) + 0.5) / _NUM_DRAW_VALUES
    ).astype(np.uint8)
