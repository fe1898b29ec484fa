"""Sort keys along randomly projected and shifted Hilbert curves."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, with ``bits`` bits per axis (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it by XORing each bit with the previous decoded bit.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


def curve_keys(vectors: np.ndarray, seed: int, num_dims: int) -> np.ndarray:
    """Return Hilbert keys for unit vectors after a seeded random projection to ``num_dims`` dimensions and shift."""
    rng = np.random.default_rng(seed)
    bits = min(63 // num_dims, 16)
    # Projections of unit vectors are standard normal, so this sigmoid maps them almost uniformly into the unit cube.
    projected = 1 / (
        1 + np.exp(-1.7 * vectors @ rng.standard_normal((vectors.shape[1], num_dims)))
    )
    shifted = 0.75 * projected + 0.25 * rng.random(num_dims)
    return hilbert_keys(shifted * (1 << bits), bits)
