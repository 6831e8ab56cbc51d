"""Positions of points on a Hilbert curve, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of grid ``cells``, whole numbers below 2 ** bits.

    The curve visits every cell of the grid once and moves to a neighbouring
    cell each time, so points close on it are close in space.  At most 63 bits
    in all fit a key.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    # From the coarsest level on, turn and mirror the finer ones as the curve does in that part.
    level = 1 << (bits - 1)
    while level > 1:
        finer = level - 1
        for k in range(n):
            upper = (x[k] & level) != 0
            swap = np.where(upper, 0, (x[0] ^ x[k]) & finer)
            x[0] = np.where(upper, x[0] ^ finer, x[0] ^ swap)
            x[k] ^= swap
        level >>= 1
    # Neighbouring places differ in one bit only: turn that code into a count.
    for k in range(1, n):
        x[k] ^= x[k - 1]
    flip = np.zeros(x.shape[1], np.int64)
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[n - 1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for k in range(n):
            key = key << 1 | (x[k] >> bit & 1)
    return key
