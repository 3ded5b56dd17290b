"""Batched inference and gradients for a linear-chain CRF (Lafferty et al. 2001)."""

from __future__ import annotations

import numpy as np

from blotter.arrays import concat_ranges

# Prevents the product of two potentials from underflowing in single precision.
_LOWEST_LOG_POTENTIAL = -30.0


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    segment_size: int = 256,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities and the expected transition counts.

    `emissions` has shape (labels, positions) and concatenates sequences of the given `lengths`.
    The marginals use the same layout. `transitions[i, j]` scores label i followed by label j.

    All sequences are processed together, with long ones split into segments of at most
    `segment_size` positions. Each pass propagates messages across segment boundaries and repeats
    until they converge, which yields the marginals of the unsplit sequence. Dependence on distant
    positions decays quickly, so two iterations are almost always enough.
    """
    n_segments = -(-lengths // segment_size)
    offsets = concat_ranges(np.zeros_like(lengths), n_segments) * segment_size
    sizes = np.minimum(lengths.repeat(n_segments) - offsets, segment_size)
    steps, order = _order_by_time_step(sizes)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    splits = (sizes.cumsum() - sizes)[offsets > 0]
    after_split = inverse_order[splits]
    before_split = inverse_order[splits - 1]
    potentials = _clipped_exp(emissions - emissions.max(axis=0))[:, order]
    exp_trans = _clipped_exp(transitions - transitions.max())

    forward_messages = None
    messages = np.ones((len(exp_trans), len(splits)), potentials.dtype)
    while not _has_converged(forward_messages, messages):
        forward_messages = messages
        forward = potentials.copy()
        forward[:, after_split] *= forward_messages
        _forward_pass(forward, exp_trans, steps)
        messages = exp_trans.T @ forward[:, before_split]

    backward_messages = None
    messages = np.ones_like(messages)
    while not _has_converged(backward_messages, messages):
        backward_messages = messages
        marginals = forward.copy()
        marginals[:, before_split] *= backward_messages
        pair_sums = _backward_pass(marginals, exp_trans, steps)
        ratio = marginals[:, after_split] / forward_messages
        messages = exp_trans @ ratio
    return (
        marginals[:, inverse_order],
        (pair_sums + forward[:, before_split] @ ratio.T) * exp_trans,
    )


def compute_gradients(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the negative log-likelihood: expected minus observed counts."""
    emission_grad, transition_grad = forward_backward(emissions, transitions, lengths)
    positions = np.arange(len(labels))
    emission_grad[labels, positions] -= 1
    non_initial = np.setdiff1d(
        positions, lengths.cumsum() - lengths, assume_unique=True
    )
    np.subtract.at(transition_grad, (labels[non_initial - 1], labels[non_initial]), 1)
    return emission_grad, transition_grad


def _forward_pass(
    potentials: np.ndarray, exp_trans: np.ndarray, steps: list[slice]
) -> None:
    """Convert the potentials to normalized forward probabilities in place."""
    for prev, curr in zip([None, *steps], steps):
        if prev:
            potentials[:, curr] *= (
                exp_trans.T @ potentials[:, prev][:, : curr.stop - curr.start]
            )
        potentials[:, curr] /= potentials[:, curr].sum(axis=0)


def _backward_pass(
    forward: np.ndarray, exp_trans: np.ndarray, steps: list[slice]
) -> np.ndarray:
    """Convert forward probabilities to marginals in place and return the summed pairwise terms."""
    pair_sums = np.zeros_like(exp_trans)
    for prev, curr in reversed(list(zip(steps, steps[1:]))):
        filtered = forward[:, prev][:, : curr.stop - curr.start]
        ratio = forward[:, curr] / (exp_trans.T @ filtered)
        pair_sums += filtered @ ratio.T
        filtered *= exp_trans @ ratio
    return pair_sums


def _has_converged(prev: np.ndarray | None, curr: np.ndarray) -> bool:
    return prev is not None and np.allclose(
        curr, prev, 100 * np.finfo(curr.dtype).eps, 0
    )


def _order_by_time_step(lengths: np.ndarray) -> tuple[list[slice], np.ndarray]:
    """Return a slice per time step, and the positions in time-major order, longest sequence first."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (lengths.cumsum() - lengths)[longest_first]
    is_active = np.arange(lengths.max(initial=0))[:, None] < lengths[longest_first]
    step_idx, sequence_idx = np.nonzero(is_active)
    ends = is_active.sum(axis=1).cumsum().tolist()
    return list(map(slice, [0, *ends], ends)), starts[sequence_idx] + step_idx


def _clipped_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores, _LOWEST_LOG_POTENTIAL))
