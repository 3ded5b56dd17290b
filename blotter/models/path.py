"""Elastic net regularisation paths, fitted with warm starts over decreasing penalty strengths.

Most weights are zero at one strength and stay zero at the next. The strong rule (Tibshirani et al.,
2012) screens these out, so they are neither sent to the cluster nor optimised. The rule can be
wrong, so a final pass checks the KKT conditions and adds any violating weights to the active set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from blotter.models.classifiers import LinearClassifier
from blotter.models.fitting import SerializableFit, Setting, Steps, fit_grid
from blotter.models.softmax import SoftmaxProblem
from blotter.models.training import TrainingSample, SampleSummary, TrainingSet
from blotter.models.validation import held_out_confusion

L1_RATIOS = (0.0, 0.1, 0.2, 0.4, 0.6, 0.8, 1.0)
STRENGTHS = tuple(np.linspace(0.01, 0.2, 40).tolist())


@dataclass(frozen=True)
class RegularizationPathPoint:
    """The solution at one penalty strength. `n_searched` counts the weights active after screening."""

    model: LinearClassifier
    objective: float
    log_loss: float
    n_weights: int
    n_features: int
    n_searched: int


def trace_path(
    sample: TrainingSample,
    mixing: float,
    strengths: Sequence[float],
    tolerance: float = 1e-7,
) -> Steps[dict[float, RegularizationPathPoint]]:
    """Compute the `elastic_net` solution at each of `strengths`, which must be positive."""
    return SerializableFit(
        partial(_fit_path, mixing, strengths, tolerance), sample.summary
    )


def evaluate_regularization_paths(
    training: TrainingSet, grid: Sequence[Setting]
) -> DataFrame:
    """Evaluate an elastic net grid on held-out rows, fitting one path per L1 ratio and resample."""
    strengths_by_mixing: dict[float, list[float]] = {}
    for setting in grid:
        strengths_by_mixing.setdefault(setting["mixing"], []).append(
            setting["strength"]
        )
    path_grid = [
        {"mixing": mixing, "strengths": strengths}
        for mixing, strengths in strengths_by_mixing.items()
    ]
    paths = dict(zip(strengths_by_mixing, fit_grid(training, trace_path, path_grid)))
    models = [
        [path[params["strength"]].model for path in paths[params["mixing"]]]
        for params in grid
    ]
    return held_out_confusion(training, models)


def _fit_path(
    mixing: float, strengths: Sequence[float], tolerance: float, sample: SampleSummary
) -> Steps[dict[float, RegularizationPathPoint]]:
    problem = SoftmaxProblem(sample)
    points = {}
    history = []
    weights = problem.intercepts_only
    loss, gradient = yield from problem.log_loss(weights)
    previous_l1 = np.abs(gradient[1:]).max(initial=0)
    for strength in sorted(set(strengths), reverse=True):
        l1 = strength * mixing
        l2 = strength * (1 - mixing)
        is_active = (weights != 0) | ~problem.is_slope
        if is_active[1:].any() or l1 < previous_l1:
            to_activate = is_active | (np.abs(gradient) > 2 * l1 - previous_l1)
            weights = _extrapolate_weights(history, strength, weights)
            previous_l1 = l1
            while to_activate.any():
                is_active |= to_activate
                weights = yield from problem.optimum(
                    weights, l1, l2, tolerance, is_active
                )
                loss, gradient = yield from problem.log_loss(weights)
                to_activate = ~is_active & (np.abs(gradient) > l1)
        history = [*history[-1:], (strength, weights)]
        coefficients = weights[1:]
        points[strength] = RegularizationPathPoint(
            problem.classifier(weights),
            objective=loss
            + l1 * np.abs(coefficients).sum()
            + l2 * (coefficients**2).sum() / 2,
            log_loss=loss,
            n_weights=np.count_nonzero(coefficients),
            n_features=np.count_nonzero(coefficients.any(axis=1)),
            n_searched=np.count_nonzero(is_active[1:]),
        )
    return points


def _extrapolate_weights(
    history: list[tuple], strength: float, weights: np.ndarray
) -> np.ndarray:
    """Extrapolate the last two solutions linearly in log strength, preserving each weight's sign."""
    if len(history) < 2:
        return weights
    (older_strength, older_weights), (last_strength, _) = history
    estimate = weights + (weights - older_weights) * math.log(
        strength / last_strength
    ) / math.log(last_strength / older_strength)
    return np.where(estimate * weights > 0, estimate, weights)
