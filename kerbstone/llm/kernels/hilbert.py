"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

from collections.abc import Sequence

import numpy as np


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell in a grid with ``2 ** bits`` cells per axis.

    Cells with consecutive indices share a face.
    """
    axes = [axis.astype(np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for dim in range(len(axes)):
            in_upper_half = (axes[dim] >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axes[dim]) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axes[dim] ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each output bit is the previous one XOR the next input bit.
            index = index << 1 | (index ^ axis >> level) & 1
    return index
