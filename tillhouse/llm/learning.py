"""Training utilities shared by the NumPy classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minibatches(n_rows: int, batch_size: int, steps: int) -> Iterator[np.ndarray]:
    """Yield random row indices for each training step, using a fixed seed for reproducibility."""
    rng = np.random.default_rng(0)
    for _ in range(steps):
        yield rng.integers(n_rows, size=batch_size)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate, self._steps = rate, 0

    def step(self, gradients: Sequence[np.ndarray], rate_scale: float = 1.0) -> None:
        self._steps += 1
        rate = (
            rate_scale
            * self._rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-6)
