"""Adam optimiser for training small models on size-limited samples."""

from collections.abc import Callable, Sequence

import numpy as np


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    *,
    steps: int,
    rate: float,
    penalty: float,
) -> None:
    """Update parameters in place using Adam with an L2 penalty and linear learning rate decay."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            regularised_grad = grad + penalty * parameter
            m += 0.1 * (regularised_grad - m)
            v += 0.01 * (regularised_grad**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-9)
