"""Hilbert curve encoding."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``. Dimensions times ``bits_per_axis`` must not exceed 63.

    Uses the transposed form of Skilling (2004), "Programming the Hilbert curve".
    """
    axes = points.T.astype(np.int64)
    for level in range(bits_per_axis - 1, 0, -1):
        low_bits_mask = 2**level - 1
        for axis in axes:
            is_reflected = (axis >> level & 1) == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits_per_axis)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
