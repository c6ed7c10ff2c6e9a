"""L2-regularised logistic regression on a sparse sample that fits in a single process."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from barflow.llm import ragged

MAX_STEPS = 300
TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10


class Examples(NamedTuple):
    """A batch of training examples: feature indices as ragged rows, and their labels."""

    features: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray


def probability(logits: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit(
    batches: Sequence[Examples], scales: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the fitted weights and bias. When present, feature i has the value ``scales[i]``."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        scaled_weights = weights * scales
        loss = penalty / 2 * weights @ weights
        gradient = np.append(penalty * weights, 0)
        for features, bounds, labels in batches:
            rows = ragged.value_row_indices(bounds)
            features = features.astype(np.intp)
            logits = (
                np.bincount(rows, scaled_weights.take(features), len(labels)) + bias
            )
            residuals = probability(logits) - labels
            loss += np.sum(np.logaddexp(0, logits) - labels * logits)
            gradient[:-1] += scales * np.bincount(
                features, residuals.take(rows), len(scales)
            )
            gradient[-1] += residuals.sum()
        return loss, gradient

    params = _minimise(loss_and_gradient, np.zeros(len(scales) + 1))
    return params[:-1], float(params[-1])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(history, gradient)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if loss - trial[0] <= TOLERANCE * max(loss, 1):
            break
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    history: list[tuple[np.ndarray, np.ndarray]], gradient: np.ndarray
) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
