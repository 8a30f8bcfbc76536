"""An L-BFGS optimizer for the smooth, convex losses of this package's linear models."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10
TOLERANCE = 1e-6


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_evals: int,
) -> np.ndarray:
    """Run L-BFGS from zero weights, evaluating loss and gradient at most ``max_evals`` times."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = objective(weights)
    step = _newton_step(gradient, history)
    for _ in range(max_evals - 1):
        if np.linalg.norm(gradient) < TOLERANCE:
            break
        new_loss, new_gradient = objective(weights + step)
        if not new_loss <= loss + 1e-4 * (gradient @ step):
            step = step / 4
            continue
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step = _newton_step(gradient, history)
    return weights


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the next step by two-loop recursion over past steps and gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), TOLERANCE)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
