"""Randomly shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

AXES, BITS = 10, 6

# Each axis is shifted by a random offset of up to this fraction of its length.
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_bit_set = (axis & mask) != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & mask, mask - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ flip_mask:
            keys = keys << 1 | axis >> bit & 1
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A low-dimensional projection and the cell boundaries along each projected axis."""

    projection: np.ndarray
    borders: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator):
        """Fit a random curve, using shifted sample quantiles as boundaries to balance the cells."""
        dimensions = sample.shape[1]
        projection = np.linalg.qr(rng.normal(size=(dimensions, min(AXES, dimensions))))[
            0
        ]
        grid = np.arange(1, 1 << BITS) / (1 << BITS) * (1 + MAX_SHIFT)
        boundaries = [
            np.quantile(axis, (grid - rng.uniform(0, MAX_SHIFT)).clip(0, 1))
            for axis in (sample @ projection).T
        ]
        return cls(projection, np.array(boundaries))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector's cell."""
        cells = list(map(np.searchsorted, self.borders, (vectors @ self.projection).T))
        return hilbert_keys(np.stack(cells, axis=1), BITS)
