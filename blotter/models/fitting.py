"""Fit many models in shared passes over the data.

A *learner* is a function of a `TrainingSample` and its hyperparameters. A learner that needs only
the sample's moments returns its model directly. An iterative learner is a generator: to aggregate
over the data, it yields a function of a `CellBlock` and receives that function's sum over all
blocks. Requests from many resamples and settings are batched into one Spark job, so tuning 225
models takes barely more jobs than the slowest model takes iterations.

Each iteration returns one aggregate per model to the driver. Where the training set allows it,
`SerializableFit` fits over several resamples avoid this: each runs in a task and returns only its result.
"""

from __future__ import annotations

import itertools
import math
from collections import deque
from collections.abc import Callable, Generator, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any

from pyspark import Broadcast

from blotter.arrays import array_bytes, one_blas_thread
from blotter.models.classifiers import Classifier
from blotter.models.training import (
    CellBlock,
    SampleSummary,
    Total,
    TrainingSet,
    with_size_hint,
)

type Steps[T] = Generator[Callable[[CellBlock], Any], Any, T]
type Learner = Callable[..., Classifier | Steps[Classifier]]
type Setting = Mapping[str, Any]

# Byte budget for one task's requests and responses in a single pass.
PASS_BYTES = 32 * 2**20


@dataclass(frozen=True)
class SerializableFit(Generator):
    """A lazy wrapper for the generator `steps(summary)` that can be sent to a task before it starts."""

    steps: Callable[[SampleSummary], Steps]
    summary: SampleSummary

    @cached_property
    def _begun(self) -> Steps:
        return self.steps(self.summary)

    def send(self, response: Any) -> Callable[[CellBlock], Any]:
        return self._begun.send(response)

    def throw(self, *exc_info: Any) -> Callable[[CellBlock], Any]:
        return self._begun.throw(*exc_info)


def build_param_grid(**param_values: Iterable) -> list[Setting]:
    """Return every combination of parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values))
        for values in itertools.product(*param_values.values())
    ]


def fit(training: TrainingSet, learner: Learner, **setting: Any) -> list[Classifier]:
    """Fit one model per resample."""
    return fit_grid(training, learner, [setting])[0]


def fit_grid(
    training: TrainingSet,
    learner: Learner,
    grid: Sequence[Setting],
    pass_bytes: int = PASS_BYTES,
) -> list[list[Classifier]]:
    """Fit one model per setting and resample. `pass_bytes` is split across `training.lanes`."""
    fits = [
        learner(sample, **setting) for setting in grid for sample in training.samples
    ]
    if all(
        isinstance(item, SerializableFit) for item in fits
    ) and training.suits_own_tasks(len(fits)):
        models = _finish_fits_on_executors(fits, training)
    else:
        models = finish(fits, training.total, pass_bytes // training.lanes)
    return [
        list(batch) for batch in itertools.batched(models, training.resamples.count)
    ]


@one_blas_thread()
def finish[T](
    fits: Iterable[T | Steps[T]],
    total: Total,
    pass_bytes: int = PASS_BYTES,
    most_fits: float = math.inf,
) -> list[T]:
    """Run fits to completion, using `total` to aggregate their requests over the data.

    Each pass batches the earliest unfinished fits whose requests and responses fit in `pass_bytes`,
    and always at least one. Queued fits hold no memory until started. The budget does not affect
    results. Set `most_fits` to limit concurrency for fits whose requests start small but grow large.
    """
    fits = list(fits)
    pending = deque(
        index for index, item in enumerate(fits) if isinstance(item, Generator)
    )
    requests = {}
    payload_sizes = {}
    response_sizes = {}

    def advance(index: int, response: Any) -> None:
        try:
            requests[index] = fits[index].send(response)
            request_bytes = array_bytes(requests[index])
            estimated_response_bytes = max(request_bytes, array_bytes(response))
            payload_sizes[index] = request_bytes + estimated_response_bytes
            response_sizes[index] = (
                math.inf if response is None else estimated_response_bytes
            )
        except StopIteration as stop:
            fits[index] = stop.value
            requests.pop(index, None)
            payload_sizes.pop(index, None)

    while pending or requests:
        has_capacity = (
            len(requests) < most_fits and sum(payload_sizes.values()) < pass_bytes
        )
        if pending and (has_capacity or not requests):
            advance(pending.popleft(), None)
            continue
        n_within_budget = sum(
            size <= pass_bytes for size in itertools.accumulate(payload_sizes.values())
        )
        batch = list(requests)[: max(n_within_budget, 1)]
        batch_request = partial(
            _evaluate_requests, [requests[index] for index in batch]
        )
        size_hint = sum(response_sizes[index] for index in batch)
        for index, response in zip(
            batch, total(with_size_hint(batch_request, size_hint))
        ):
            advance(index, response)
    return fits


def run_in_lockstep[T](fits: Iterable[T | Steps[T]]) -> Steps[list[T]]:
    """Advance several fits in lockstep, batching their requests, until all have finished."""
    return _advance_fits(list(fits))


def _finish_fits_on_executors(
    fits: list[SerializableFit], training: TrainingSet
) -> list:
    """Run fits to completion on the executors. `fits` must be ordered by setting, then resample."""
    fits_bc = training.spark.sparkContext.broadcast(fits)
    offsets = range(0, len(fits), training.resamples.count)
    try:
        return training.in_own_tasks(
            [partial(_finish_fit, fits_bc, offset) for offset in offsets]
        )
    finally:
        fits_bc.destroy()


def _finish_fit(fits: Broadcast, first: int, resample: int, total: Total) -> Any:
    task_fit = fits.value[first + resample]
    (result,) = finish([task_fit.steps(replace(task_fit.summary, index=0))], total)
    return result


def _advance_fits(fits: list) -> Steps[list]:
    responses = {
        index: None for index, item in enumerate(fits) if isinstance(item, Generator)
    }
    while True:
        requests = {}
        for index, response in responses.items():
            try:
                requests[index] = fits[index].send(response)
            except StopIteration as stop:
                fits[index] = stop.value
        if not requests:
            return fits
        responses = dict(
            zip(requests, (yield partial(_evaluate_requests, list(requests.values()))))
        )


def _evaluate_requests(
    requests: list[Callable[[CellBlock], Any]], block: CellBlock
) -> list:
    return [request(block) for request in requests]
