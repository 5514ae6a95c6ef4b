"""Adam optimiser (Kingma and Ba, 2015) for models trained with NumPy."""

import numpy as np


class Adam:
    """Computes updates for one parameter array from successive gradients. The caller subtracts each update."""

    def __init__(self, learning_rate: float, damping: float = 1e-8) -> None:
        self._rate, self._damping = learning_rate, damping
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.99**self._steps)
        return self._rate * first_moment / (np.sqrt(second_moment) + self._damping)
