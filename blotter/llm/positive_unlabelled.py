"""Positive-unlabelled (PU) learning for linear classifiers.

Feature matrices have a constant intercept as their first column. These functions operate on bounded
samples or histograms; the `quality` module applies them to a corpus.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

_NEWTON_STEPS = 25
_LEARNING_RATE = 0.02
_CONFIDENCE_DELTA = 0.1

# Stop early when the risk improves by less than _TOLERANCE over this many steps.
_EARLY_STOPPING_PATIENCE = 200
_TOLERANCE = 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_ranker(
    positive: np.ndarray, unlabelled: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a class-balanced, L2-regularised logistic regression of positive vs. unlabelled rows.

    Its margins rank rows in the same order as a fully supervised classifier (Elkan and Noto 2008).
    """
    features = np.vstack([positive, unlabelled])
    is_positive = np.arange(len(features)) < len(positive)
    sample_weight = np.where(is_positive, 0.5 / len(positive), 0.5 / len(unlabelled))
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        p = sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (p - is_positive)) + ridge @ weights
        step = np.linalg.solve(
            (features.T * (sample_weight * p * (1 - p))) @ features + ridge, gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from ascending score histograms.

    Above a high enough threshold nearly all rows are positive, so the unlabelled tail fraction
    equals the prior times the positive tail fraction. Uses the threshold with the lowest upper
    confidence bound on that ratio: the best-bin estimator of Garg et al. (2021).
    """
    histograms = positive_hist, unlabelled_hist
    positive_tail, unlabelled_tail = (
        hist[::-1].cumsum() / hist.sum() for hist in histograms
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _CONFIDENCE_DELTA) / (2 * hist.sum()))
        for hist in histograms
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)


def compute_risks(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> list[tuple[float, np.ndarray]]:
    """Return the unbiased sigmoid-loss risk and gradient for the positive and negative classes.

    The negative risk treats all unlabelled rows as negative, then subtracts the contribution of the
    positives among them.
    """

    def mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    (pos_mean, pos_grad), (unl_mean, unl_grad) = mean_score_and_grad(
        positive
    ), mean_score_and_grad(unlabelled)
    return [
        (prior * (1 - pos_mean), -prior * pos_grad),
        (unl_mean - prior * pos_mean, unl_grad - prior * pos_grad),
    ]


def minimise_risk(
    initial_weights: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk (Kiryo et al. 2017) with Adam and return the best weights.

    The estimated negative-class risk can only fall below zero through overfitting. When it does, it
    is clamped to zero and the step does gradient ascent on it instead of descent on the total risk.
    """
    weight_decay = np.append(0.0, np.full(len(initial_weights) - 1, penalty))
    weights = initial_weights
    best_weights = initial_weights
    best_risk = math.inf
    prev_best_risk = math.inf
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in itertools.count(1):
        (pos_risk, pos_grad), (neg_risk, neg_grad) = compute_risks(
            weights, positive, unlabelled, prior
        )
        if (
            risk := pos_risk + max(neg_risk, 0) + weight_decay @ weights**2 / 2
        ) < best_risk:
            best_weights, best_risk = weights, risk
        if step % _EARLY_STOPPING_PATIENCE == 0:
            if not best_risk < prev_best_risk - _TOLERANCE:
                return best_weights
            prev_best_risk = best_risk
        gradient = (
            pos_grad + neg_grad if neg_risk >= 0 else -neg_grad
        ) + weight_decay * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        weights = weights - _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
