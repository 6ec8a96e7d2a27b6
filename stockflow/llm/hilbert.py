"""Hilbert curve keys for points in a few dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points with coordinates below ``2**bits``.

    ``points`` has a row per dimension; ``bits`` times the number of dimensions
    must be at most 63. Points next to each other on the curve are next to each
    other in space. The steps are Skilling's: undo the rotations of each level
    from the coarsest down, then write the result as a Gray code.
    """
    axes = points.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flip, below, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> level) & 1)
    return key
