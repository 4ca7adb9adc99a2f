"""Gradient descent for the small linear models that are fitted on bounded samples."""

from collections.abc import Callable

import numpy as np

STEPS = 400


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    learning_rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam from zero, decaying the learning rate in the second half. ``lowest`` is each weight's lower bound."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, STEPS + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * min(1, 2 - 2 * step / STEPS) * direction, lowest
        )
    return weights
