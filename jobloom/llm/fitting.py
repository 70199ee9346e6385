"""Shared training utilities for small models: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_LBFGS_HISTORY_SIZE = 10


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hash, regardless of partitioning."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a non-negative loss with L-BFGS. ``objective`` returns the loss and its gradient.

    There is no iteration limit. Stops when the relative improvement in the loss over ten
    iterations falls below ``tolerance``.
    """
    params = initial_params
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], _LBFGS_HISTORY_SIZE)
    while losses[0] - loss > tolerance * max(loss, 1.0):
        direction = _search_direction(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            next_loss, next_gradient = objective(params + step_size * direction)
            if next_loss < loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return params
        step = step_size * direction
        grad_delta = next_gradient - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        losses.append(loss)
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
