"""Optimizer for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BETA1 = 0.9
BETA2 = 0.99


class Adam:
    """Adam (Kingma and Ba, 2015) with in-place updates. The learning rate decays linearly to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - BETA2**self._taken) ** 0.5 / (1 - BETA1**self._taken)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            exp_avg += (1 - BETA1) * (gradient - exp_avg)
            exp_avg_sq += (1 - BETA2) * (gradient**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
