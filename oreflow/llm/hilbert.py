"""Hilbert curve keys in any number of dimensions, using the transpose algorithm of Skilling (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert curve index on a grid with ``bits`` bits per coordinate.

    Cells with consecutive keys are adjacent, so documents that are close on the curve are close in space.
    """
    if coords.shape[1] * bits > 63:
        raise ValueError("A key must fit into 63 bits.")
    axes = coords.T.astype(np.int64, order="C")
    levels = range(bits - 1, 0, -1)

    # From the coarsest level down, undo the reflections and axis swaps that orient each subcube.
    for level in levels:
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            reflect_mask = -(axis >> level & 1) & low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axis ^= swap_mask
            axes[0] ^= reflect_mask | swap_mask

    gray_code = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
