"""Orthant-wise L-BFGS (OWL-QN) for a smooth, strictly convex loss with an L1 penalty (Andrew and Gao, 2007)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

TOLERANCE = 1e-3
HISTORY_SIZE = 10
STEP_SIZES = 0.5 ** np.arange(60)
# Armijo condition: a step must achieve at least this fraction of the decrease predicted by the pseudo-gradient.
SUFFICIENT_DECREASE = 1e-4


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize from ``x`` until the pseudo-gradient is within ``TOLERANCE`` or rounding error prevents progress."""
    loss, gradient = loss_and_gradient(x)
    history = deque(maxlen=HISTORY_SIZE)
    while True:
        pseudo_grad = gradient + np.where(
            x, penalties * np.sign(x), np.clip(-gradient, -penalties, penalties)
        )
        if np.abs(pseudo_grad).max() <= TOLERANCE:
            return x
        direction = _lbfgs_direction(pseudo_grad, history)
        orthant = np.sign(np.where(x, x, -pseudo_grad))
        for step_size in STEP_SIZES:
            new_x = x + step_size * direction
            new_x[(new_x * orthant <= 0) & (penalties > 0)] = 0
            new_loss, new_gradient = loss_and_gradient(new_x)
            objective_delta = (
                new_loss - loss + _dot(penalties, np.abs(new_x) - np.abs(x))
            )
            if objective_delta < min(
                SUFFICIENT_DECREASE * _dot(pseudo_grad, new_x - x), 0
            ):
                break
        else:
            return x
        step = new_x - x
        grad_delta = np.where(new_x != x, new_gradient - gradient, 0)
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
        x, loss, gradient = new_x, new_loss, new_gradient


def _lbfgs_direction(
    pseudo_grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Compute the search direction from recent steps and gradient changes using the L-BFGS two-loop recursion."""
    if not history:
        return -pseudo_grad / np.sqrt(_dot(pseudo_grad, pseudo_grad))
    direction, alphas = -pseudo_grad, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose rounding depends on the thread count."""
    return (a * b).sum()
