"""Flat storage for named model weights, and the Adam optimizer."""

from collections.abc import Mapping
from math import prod

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def allocate_weights(shapes: Shapes) -> np.ndarray:
    """Allocate a flat, zero-filled vector for all the weights."""
    return np.zeros(sum(map(prod, shapes.values())), np.float32)


def weight_views(flat_weights: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Return the weights by name, as views that share the flat vector's memory."""
    chunks = np.split(
        flat_weights, np.cumsum([prod(shape) for shape in shapes.values()])[:-1]
    )
    return {
        name: chunk.reshape(shape)
        for (name, shape), chunk in zip(shapes.items(), chunks)
    }


class Adam:
    """Adam optimizer. See Kingma and Ba, "Adam: a method for stochastic optimization" (2015)."""

    def __init__(self, size: int):
        self._mean, self._square = np.zeros((2, size), np.float32)
        self._steps = 0

    def step(
        self, weights: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adam update to the weights in place."""
        self._steps += 1
        # The 1e-20 terms stop zero-gradient moments from decaying into very slow subnormal floats.
        self._mean += 0.1 * (gradient - self._mean + 1e-20)
        self._square += 0.01 * (gradient * gradient - self._square + 1e-20)
        bias_corrected_lr = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        weights -= bias_corrected_lr * self._mean / (np.sqrt(self._square) + 1e-7)
