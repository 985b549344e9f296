"""Hilbert curve keys of points on an integer grid, for whole NumPy arrays at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (``n`` by ``d``, values
    below ``2**bits``), as int64. ``bits * d`` may not exceed 63.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004): the cell's axes
    are rotated and reflected level by level, then Gray-coded and interleaved.
    """
    dims = cells.shape[1]
    if bits * dims > 63:
        raise ValueError("bits * dimensions must fit into 63 bits")
    axes = [cells[:, i].astype(np.int64) for i in range(dims)]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            reflect = (axes[i] >> level) & 1 == 1
            swap = np.where(reflect, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(reflect, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return key
