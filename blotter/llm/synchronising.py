"""Find all runs of four or more periods in symbol sequences using string synchronising sets.

At scale t, every window of t symbols is hashed. A position is *synchronising* if, among the t + 1
windows starting from it, the first or last has the minimum hash (Kempa and Kociumaka, 2019). This
depends only on the next 2t symbols, the position's *context*, so repeated substrings are sampled at
the same offsets while only about 2/t of all positions are selected. Highly periodic windows are
excluded, since all of their positions would otherwise be selected.

A run with period q between t and 2t - 1 therefore has a synchronising position in its first period,
and the next one with the same context is exactly q symbols later. These pairs give candidate
periods, which are extended to runs by comparing the surrounding symbols. Periods below the initial
scale are found by brute force, and the runs found so far mark the highly periodic regions at each
new scale.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from blotter.arrays import concat_ranges

# A run needs at least this many periods to be guaranteed to contain a pair of contexts.
MIN_REPEATS = 4

_INITIAL_SCALE = 4

_HASH_MULTIPLIER = np.uint64(
    0x9E3779B97F4A7C15
)  # 2^64 / golden ratio, for multiplicative hashing
_EXCLUDED_SENTINEL = np.iinfo(np.uint32).max


def find_runs(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Return one (sequence index, start, length, smallest period) row per run, sorted ascending.

    Symbols must be non-negative integers. The sequences are concatenated longest first, each
    followed by a unique separator, so each scale only needs to scan a prefix of the result.
    """
    sizes = np.array([len(sequence) for sequence in sequences], np.int64)
    order = np.argsort(-sizes, kind="stable")
    offsets = np.append(0, (sizes[order] + 1).cumsum())
    delimited = [part for index in order for part in (sequences[index], [~index])]
    symbols = np.concatenate([sizes[:0], *delimited], dtype=np.int64)

    runs = _find_short_period_runs(symbols)
    hashes = _mix_hash(symbols.view(np.uint64) + _HASH_MULTIPLIER)
    scale = 1
    while end := offsets[np.count_nonzero(sizes >= MIN_REPEATS * scale)]:
        windows = hashes[: end - scale + 1]
        hashes = _mix_hash(windows[:-scale] * _HASH_MULTIPLIER + windows[scale:])
        if scale >= _INITIAL_SCALE:
            sync_positions = synchronising_positions(windows, scale, runs)
            runs = np.vstack(
                [
                    runs,
                    _extend_to_runs(
                        symbols,
                        *_find_candidate_periods(sync_positions, hashes, scale),
                        scale,
                    ),
                ]
            )
        scale *= 2

    start, length, period = runs.T
    sorted_index = offsets.searchsorted(start, "right") - 1
    result = np.column_stack(
        [order[sorted_index], start - offsets[sorted_index], length, period]
    )
    return result[np.lexsort((period, start, order[sorted_index]))]


def synchronising_positions(
    windows: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Compute the synchronising set from the window hashes and all runs with smaller periods."""
    ranks = (windows >> np.uint64(33)).astype(np.uint32)
    start, length, period = runs.T
    is_highly_periodic = (
        (MIN_REPEATS * period <= scale) & (length >= scale) & (start < len(ranks))
    )
    ranks[
        concat_ranges(start[is_highly_periodic], length[is_highly_periodic] - scale + 1)
    ] = _EXCLUDED_SENTINEL
    rolling_min, span = ranks, 1
    while span < scale:
        rolling_min = np.minimum(rolling_min[:-span], rolling_min[span:])
        span = 2 * span
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[1:]) & (endpoint_min != _EXCLUDED_SENTINEL)
    )


def _find_candidate_periods(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, ...]:
    """Return (positions, periods) where the context next recurs at a gap in [scale, 2 * scale)."""
    positions = positions[np.argsort(context_hashes[positions], kind="stable")]
    periods = np.diff(positions)
    is_candidate = (
        (np.diff(context_hashes[positions]) == 0)
        & (scale <= periods)
        & (periods < 2 * scale)
    )
    return positions[:-1][is_candidate], periods[is_candidate]


def _extend_to_runs(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int
) -> np.ndarray:
    """Verify candidate periods and extend them to runs.

    A run produces candidates in every period, so the ranges around them cover it. Overlapping
    ranges are merged first, so each symbol is compared once per nearby candidate period.
    """
    order = np.lexsort((positions, periods))
    positions = positions[order]
    periods = periods[order]
    end = np.minimum(positions + 2 * scale + periods, len(symbols) - periods)
    prev_end = np.where(np.diff(periods, prepend=0) == 0, np.roll(end, 1), 0)
    start = np.maximum(positions - periods, prev_end)
    positions = concat_ranges(start, end - start)
    periods = periods.repeat(end - start)
    is_match = symbols[positions] == symbols[positions + periods]
    return _stretches(positions[is_match], periods[is_match])


def _find_short_period_runs(symbols: np.ndarray) -> np.ndarray:
    """Find runs with periods below the initial scale by brute force.

    A run also matches at multiples of its period, so only the smallest period is kept.
    """
    periods = range(1, _INITIAL_SCALE)
    matches = [
        np.flatnonzero(symbols[:-period] == symbols[period:]) for period in periods
    ]
    runs = _stretches(
        np.concatenate(matches), np.repeat(periods, list(map(len, matches)))
    )
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def _stretches(positions: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Build runs from the sorted positions whose symbol matches the one a period later."""
    group_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) != 1) | (np.diff(periods, prepend=0) != 0)
    )
    lengths = np.diff(group_starts, append=len(positions)) + periods[group_starts]
    runs = np.column_stack([positions[group_starts], lengths, periods[group_starts]])
    return runs[lengths >= MIN_REPEATS * periods[group_starts]]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(29)
