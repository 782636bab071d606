"""Hilbert curve indices, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coordinates``, which must be below ``2 ** bits``.

    Consecutive indices map to adjacent grid cells. A row's coordinates may total up to 63 bits.
    """
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper_half, low_mask, swap_bits)
            axis ^= swap_bits

    # Interleaving the bits of the transformed coordinates gives the Gray code of the index.
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys
