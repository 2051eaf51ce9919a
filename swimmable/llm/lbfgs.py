"""Minimize a smooth convex loss with limited-memory BFGS (Liu and Nocedal, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(loss_fn: Loss, point: np.ndarray) -> np.ndarray:
    """Run L-BFGS from ``point`` until the loss converges. ``loss_fn`` returns (loss, gradient)."""
    loss, gradient = loss_fn(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_inverse_hessian_times(gradient, history)
        while (trial := loss_fn(point + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) + 1e-9:
            step /= 2
        if loss - trial[0] <= 1e-5 * max(loss, 1):
            return point + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
