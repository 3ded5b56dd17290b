"""Newton and L-BFGS optimisers shared by the iterative learners.

An objective is a generator function of a point. It yields aggregation requests to run on the
cluster and returns the loss and its derivatives, so each evaluation is one pass over the data.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

from blotter.models.fitting import Steps

log = logging.getLogger(__name__)

type Objective = Callable[[np.ndarray], Steps[tuple]]

_HISTORY_SIZE = 12
_PATIENCE = 4
_SUFFICIENT_DECREASE = 1e-4

# Curvature changes most in early iterations, so the preconditioner is refreshed at growing intervals.
_RECONDITION_ITERATIONS = {round(10 * 1.5**exponent) for exponent in range(20)}


def newton(
    objective: Objective, initial_point: np.ndarray, max_passes: int = 500
) -> Steps[np.ndarray]:
    """Minimise a strictly convex loss with damped Newton steps until the update is negligible.

    The objective returns its Hessian as a callable, so only one fit materialises it at a time.
    """
    point, step_size = initial_point, 1.0
    loss, gradient, hessian_fn = yield from objective(point)
    direction = -np.linalg.solve(hessian_fn(), gradient)
    for _ in range(max_passes):
        slope = _dot(gradient, direction)
        if np.abs(direction).max() < 1e-3 or -step_size * slope < 1e-15 * loss:
            return point + step_size * direction
        trial = point + step_size * direction
        trial_loss, trial_gradient, hessian_fn = yield from objective(trial)
        if trial_loss <= loss + _SUFFICIENT_DECREASE * step_size * slope:
            point = trial
            loss = trial_loss
            gradient = trial_gradient
            step_size = 1.0
            direction = -np.linalg.solve(hessian_fn(), gradient)
        else:
            step_size *= _backtracking_factor(step_size * slope, trial_loss - loss)
    log.warning(
        "Newton's method stopped after %d passes without converging", max_passes
    )
    return point


def quasi_newton(
    objective: Objective,
    initial_point: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
    max_passes: int = 2000,
    l1: np.ndarray | None = None,
    recondition: Callable[[np.ndarray], Steps[Callable]] | None = None,
) -> Steps[np.ndarray]:
    """Minimise with L-BFGS, or OWL-QN (Andrew and Gao, 2007) given per-weight `l1` penalties.

    `precondition` applies an approximate inverse Hessian, which saves most of the passes. If the
    curvature varies a lot, `recondition` rebuilds the preconditioner at a given point. Stops when
    the total relative decrease in loss over the last `_PATIENCE` steps is within `tolerance`.
    """

    def evaluate(weights: np.ndarray) -> Steps[tuple]:
        smooth_loss, smooth_gradient = yield from objective(weights)
        if l1 is None:
            return smooth_loss, smooth_gradient, smooth_gradient
        l1_subgradient = np.where(
            weights == 0, np.clip(-smooth_gradient, -l1, l1), l1 * np.sign(weights)
        )
        return (
            smooth_loss + (l1 * np.abs(weights)).sum(),
            smooth_gradient,
            smooth_gradient + l1_subgradient,
        )

    point = initial_point
    step_size = 1.0
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient, pseudo_gradient = yield from evaluate(point)
    recent_losses = deque([loss], maxlen=_PATIENCE + 1)
    direction = -precondition(pseudo_gradient)
    for iteration in range(1, max_passes + 1):
        if recondition and iteration in _RECONDITION_ITERATIONS:
            precondition = yield from recondition(point)
        trial = point + step_size * direction
        if l1 is not None:
            orthant = np.where(point == 0, -pseudo_gradient, point)
            trial[(trial * orthant <= 0) & (l1 > 0)] = 0.0
        if -step_size * _dot(pseudo_gradient, direction) <= 1e-15 * max(loss, 1):
            return point
        expected_change = min(_dot(pseudo_gradient, trial - point), 0.0)
        trial_loss, trial_gradient, trial_pseudo_gradient = yield from evaluate(trial)
        if not trial_loss <= loss + _SUFFICIENT_DECREASE * expected_change:
            step_size *= _backtracking_factor(expected_change, trial_loss - loss)
            continue
        point_delta = trial - point
        gradient_delta = np.where(point_delta == 0, 0.0, trial_gradient - gradient)
        if (curvature := _dot(point_delta, gradient_delta)) > 0:
            history.append((point_delta, gradient_delta, curvature))
        point = trial
        loss = trial_loss
        gradient = trial_gradient
        pseudo_gradient = trial_pseudo_gradient
        recent_losses.append(loss)
        if (
            len(recent_losses) > _PATIENCE
            and recent_losses[0] - loss <= tolerance * loss
        ):
            return point
        step_size = 1.0
        direction = -_apply_inverse_hessian(pseudo_gradient, history, precondition)
    log.warning("L-BFGS stopped after %d passes without converging", max_passes)
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    alphas = []
    for point_delta, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(point_delta, vector) / curvature)
        vector = vector - alphas[-1] * gradient_delta
    vector = precondition(vector)
    if history:
        _, gradient_delta, curvature = history[-1]
        vector *= curvature / _dot(gradient_delta, precondition(gradient_delta))
    for (point_delta, gradient_delta, curvature), alpha in zip(
        history, reversed(alphas)
    ):
        vector += (alpha - _dot(gradient_delta, vector) / curvature) * point_delta
    return vector


def _backtracking_factor(expected_change: float, actual_change: float) -> float:
    """Return the factor by which to shrink a rejected step, using quadratic interpolation."""
    if not (np.isfinite(actual_change) and actual_change > expected_change):
        return 0.1
    return float(
        np.clip(-expected_change / (2 * (actual_change - expected_change)), 0.1, 0.5)
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left.ravel(), right.ravel()))
