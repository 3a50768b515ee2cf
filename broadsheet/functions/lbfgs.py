"""L-BFGS optimizer with the same line search and stopping criteria as MLlib."""

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_TRIALS = 20
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def _search_direction(gradient: np.ndarray, corrections: Sequence[tuple]) -> np.ndarray:
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(corrections):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if corrections:
        delta_x, delta_grad = corrections[-1]
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(corrections, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def _interpolate_cubic(trial_a: _LineSearchTrial, trial_b: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clipped away from both endpoints."""
    left, right = (
        (trial_a, trial_b) if trial_a.step < trial_b.step else (trial_b, trial_a)
    )
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.loss - left.loss, width)
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * (
        np.clip(fraction, 0.1, 0.9) if math.isfinite(fraction) else 0.5
    )


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Return a trial that satisfies the strong Wolfe conditions, or None if the search fails."""
    low, high = start, None
    for _ in range(_MAX_LINE_SEARCH_TRIALS if start.slope < 0 else 0):
        loss, gradient = objective(point + step * direction)
        trial = _LineSearchTrial(step, loss, gradient @ direction, gradient)
        if not loss <= start.loss + _WOLFE_C1 * step * start.slope or loss >= low.loss:
            high = trial
        elif abs(trial.slope) <= -_WOLFE_C2 * start.slope:
            return trial
        else:
            if trial.slope * (high.step - low.step if high else 1) >= 0:
                high = low
            low = trial
        step = _interpolate_cubic(low, high) if high else 1.5 * step
    return None


def minimize(
    objective: Objective, point: np.ndarray, max_iterations: int, tolerance: float
) -> tuple[np.ndarray, list[float]]:
    """Minimize the objective and return the final point and loss history, initial loss included.

    Converges when twenty iterations reduce the loss by at most ``tolerance`` times the initial
    loss, or the gradient norm is at most ``tolerance`` times the current loss. Also stops if the
    line search fails even in the steepest descent direction.
    """
    loss, gradient = objective(point)
    losses = [loss]
    corrections = deque(maxlen=_HISTORY_SIZE)
    while len(losses) <= max_iterations and np.linalg.norm(gradient) > max(
        tolerance * loss, 1e-8
    ):
        direction = _search_direction(gradient, corrections)
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        step = 1.0 if len(losses) > 1 else 1 / np.linalg.norm(direction)
        trial = _line_search(objective, point, direction, start, step)
        if trial is None:
            if not corrections:
                break
            corrections.clear()
            continue
        corrections.append((trial.step * direction, trial.gradient - gradient))
        point = point + trial.step * direction
        loss = trial.loss
        gradient = trial.gradient
        losses.append(loss)
        if (
            len(losses) > _CONVERGENCE_WINDOW
            and losses[-_CONVERGENCE_WINDOW - 1] - loss <= tolerance * losses[0]
        ):
            break
    return point, losses
