"""Shared utilities for the two small neural networks: flat weight vectors with named views, and the Adam optimizer."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def zero_vector(shapes: Shapes) -> np.ndarray:
    """Allocate a flat zero vector large enough to hold arrays of all the given shapes."""
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def named_views(vector: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Return named, reshaped views into a flat vector. Writing to a view modifies the vector."""
    views, offset = {}, 0
    for name, shape in shapes.items():
        views[name] = vector[offset : offset + math.prod(shape)].reshape(shape)
        offset += math.prod(shape)
    return SimpleNamespace(**views)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


class Adam:
    """Optimizer that updates a weight vector in place (Kingma and Ba, "Adam: A Method for Stochastic Optimization")."""

    def __init__(self, vector: np.ndarray):
        self._vector = vector
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_corrected_rate = (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._vector -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-6)
        )
