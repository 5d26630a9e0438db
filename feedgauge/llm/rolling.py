"""Vectorized polynomial rolling hashes and sliding-window minima."""

import numpy as np

# The constants of the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a position-independent 64-bit hash of each `values[start:end]`."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, HASH_BASE, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(powers[:-1] * values, out=prefix_sums[1:])
    hashes = prefix_sums[ends] - prefix_sums[starts]
    hashes *= powers[::-1][starts]
    hashes *= np.uint64(pow(HASH_BASE, -size, 2**64))
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of `width` values."""
    return span_hashes(
        values, slice(max(len(values) - width + 1, 0)), slice(width, None)
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
