"""Aggregated training data shared by all models.

A single aggregation reduces the incidents to *cells*: distinct encoded feature rows with their
counts per category and resample. This is lossless, since every loss function here is a sum over
rows, and map-side aggregation reduces a hot key to one row before the shuffle. For indicator
designs the number of cells is bounded by the factor levels, so after that pass the cost of a fit
no longer grows with the number of incidents. Rows of continuous features rarely repeat, so each
is its own cell and is never shuffled.

The cells stay distributed, cached as blocks of arrays. Each iteration of a fit sends the current
parameters to the executors and receives a sum over all blocks, such as a gradient or a histogram.
For a hyperparameter search with many fits, counts that are small enough can instead be partitioned
by resample, so that each fit runs all of its iterations in a single task.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.arrays import array_bytes, batch_to_numpy, list_array_to_numpy
from blotter.cluster import (
    collect_bounded,
    get_default_parallelism,
    materialize,
    settle_worker,
    ship_library,
    ensure_min_partitions,
)
from blotter.features.design import Design
from blotter.features.indicators import CALENDAR_AND_DISTRICT, Factors, IndicatorDesign
from blotter.features.labels import MAX_CLASSES
from blotter.features.matrix import DesignMatrix
from blotter.functions.levels import encode_level
from blotter.models.moments import ClassMoments, Moments
from blotter.models.resampling import Resamples, whole
from blotter.operators.counts import count_by

_ENTRIES_PER_BLOCK = 30_000
_MAX_ENTRIES_PER_TASK = 500_000

# Sending and merging one more task's result costs about as much as processing this many entries.
_ENTRIES_PER_SUM = 300

# Number of partial sums merged by one task, or by the driver.
_FAN_IN = 32

# Per-task sums are collected directly to the driver only if the extra transfer is within this
# limit. That saves a stage, which matters for fits with many short passes.
_MAX_DIRECT_RESULT_BYTES = 2**20

# With at most this many possible cells, a design's counts are about as small as a model's
# parameters, regardless of input size. They are collected once, so iterations need no Spark jobs.
_MAX_SMALL_DESIGN_CELLS = 256

# Memory limit for one resample's counts and their matrices when a fit runs in a single task.
_MAX_RESAMPLE_BYTES = 384 * 2**20

# Fits use shared distributed passes if those would occupy more than this many cores per fit.
_CORES_PER_FIT = 3

type Total = Callable[[Callable], Any]


@dataclass
class CellBlock:
    """A batch of cells. An *entry* holds the per-resample row counts for one cell and class."""

    design: Design
    n_classes: int
    codes: np.ndarray
    cell: np.ndarray
    label: np.ndarray
    drawn: np.ndarray
    held_out: np.ndarray

    @cached_property
    def x(self) -> DesignMatrix:
        return self.design.matrix(self.codes)

    def weights(self, resample: int, label: int | None = None) -> np.ndarray:
        """Return the training row count per cell, for one class or for all classes."""
        entries = slice(None) if label is None else np.flatnonzero(self.label == label)
        counts = np.bincount(
            self.cell[entries], self.drawn[resample, entries], len(self.codes)
        )
        return counts.astype(float, copy=False)

    def class_weights(self, resample: int) -> np.ndarray:
        """Return the training row counts as an array of shape (classes, cells)."""
        shape = self.n_classes, len(self.codes)
        row_counts = self.drawn[resample].astype(float)
        return np.bincount(self._slots, row_counts, math.prod(shape)).reshape(shape)

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.ravel_multi_index(
            (self.label, self.cell), (self.n_classes, len(self.codes))
        )


@dataclass(frozen=True)
class TrainingSet:
    """The cells for a set of resamples, encoded with one design.

    `cells` has the encoded columns, `category`, its 0-based index `label`, the entry's row count
    `rows`, and the per-resample arrays `drawn` and `held_out`. Use a training set as a context
    manager, which unpersists its cached `blocks` on exit. For a subset, `first` is the index of
    its first resample in the full set.
    """

    resamples: Resamples
    design: Design
    classes: list[str]
    cells: DataFrame
    n_entries: int
    blocks: RDD
    first: int = 0
    lanes: int = 1

    @classmethod
    def of(
        cls,
        resamples: Resamples,
        features: Design | Factors = CALENDAR_AND_DISTRICT,
        lanes: int = 1,
    ) -> TrainingSet:
        """Aggregate the rows in one pass, using a fitted design or a factor spec.

        Factor levels are learned from the aggregate, so they need no extra pass.
        `lanes` is the number of passes that will run concurrently. With several, a small set uses
        fewer partitions, so that short passes don't queue behind each other.
        """
        if isinstance(features, Factors):
            counts = _aggregate_draws(
                resamples.rows, features.values(), resamples.count
            )
            train_counts = counts.filter(F.array_max("drawn") > 0)
            fitted_design = IndicatorDesign.fit(train_counts, features.as_columns())
            design = replace(fitted_design, factors=features)
            cells = fitted_design.encode(counts)
        elif (design := features).spread_by:
            cells = _aggregate_draws(
                design.encode(resamples.rows), design.encoded, resamples.count
            )
        else:
            held_out = F.array(*[draw == 0 for draw in resamples.draws]).cast(
                "array<int>"
            )
            count_columns = {
                "rows": F.lit(1),
                "drawn": F.col("draws"),
                "held_out": held_out,
            }
            cells = design.encode(resamples.rows).withColumns(count_columns)
        entry_counts = dict(
            collect_bounded(count_by(cells, "category"), MAX_CLASSES, "classes")
        )
        if not entry_counts or None in entry_counts:
            raise ValueError(
                "training needs at least one row, and a category in every row"
            )
        classes = sorted(entry_counts)
        n_entries = sum(entry_counts.values())
        label = (encode_level(F.col("category"), classes) - 1).alias("label")
        cells = cells.select(
            *design.encoded, "category", label, "rows", "drawn", "held_out"
        )
        blocks = _build_cached_blocks(cells, design, len(classes), n_entries, lanes)
        return cls(resamples, design, classes, cells, n_entries, blocks, lanes=lanes)

    def of_all_rows(self) -> TrainingSet:
        """Return a training set that uses every row once, without rescanning the input."""
        count_columns = {"drawn": F.array("rows"), "held_out": F.array(F.lit(0))}
        cells = self.cells.withColumns(count_columns)
        blocks = _build_cached_blocks(
            cells, self.design, len(self.classes), self.n_entries
        )
        return replace(
            self, resamples=whole(self.resamples.rows), cells=cells, blocks=blocks
        )

    def only(self, some: range) -> TrainingSet:
        """Return the subset for the given range of resamples, sharing the cached blocks."""
        if len(some) == self.resamples.count:
            return self
        sliced = {
            name: F.slice(name, some.start + 1, len(some))
            for name in ("drawn", "held_out")
        }
        return replace(
            self,
            resamples=self.resamples.only(some),
            cells=self.cells.withColumns(sliced),
            blocks=self.blocks.map(
                partial(_select_resamples, slice(some.start, some.stop))
            ),
            first=self.first + some.start,
        )

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *error) -> None:
        self.blocks.unpersist()

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    def total(self, partial_sum: Callable[[CellBlock], Any]) -> Any:
        if _is_small_design(self.design):
            return reduce(_add, map(partial_sum, self._collected_blocks))
        return total(self.blocks, partial_sum)

    def suits_own_tasks(self, n_fits: int) -> bool:
        """Return whether `n_fits` fits can each run in one task holding its resample's counts.

        Unaggregated rows and training sets with a single resample always stay distributed.
        """
        if (
            self.resamples.count == 1
            or not self.design.spread_by
            or _is_small_design(self.design)
        ):
            return False
        if n_fits * _CORES_PER_FIT < min(
            get_default_parallelism(self.cells), self.blocks.getNumPartitions()
        ):
            return False
        return (
            self.total(with_size_hint(partial(_estimate_resample_bytes), 8))
            <= _MAX_RESAMPLE_BYTES
        )

    def in_own_tasks[T](self, jobs: Sequence[Callable[[int, Total], T]]) -> list[T]:
        """Run each job once per resample, one task per run, and return the results in job order.

        A job receives the resample's index and a `total` function over blocks that contain only
        that resample's training split, at index 0. All jobs reuse the same shuffle output.
        """
        keyed_blocks = self.blocks.mapPartitionsWithIndex(_split_blocks_by_resample)
        partitioned = keyed_blocks.partitionBy(self.resamples.count, int).values()
        job_rdds = [
            partitioned.mapPartitionsWithIndex(partial(_run_on_resample, job))
            for job in jobs
        ]
        results_rdd = self.spark.sparkContext.union(job_rdds)
        results = results_rdd.collect()
        results_rdd.cleanShuffleDependencies()
        return results

    def once[T](self, compute: Callable[..., T], *args: Hashable) -> T:
        """Return `compute(self, *args)`, memoized so that all fits share the result."""
        if (compute, args) not in self._shared:
            self._shared[compute, args] = compute(self, *args)
        return self._shared[compute, args]

    @cached_property
    def _shared(self) -> dict[tuple, Any]:
        return {}

    @cached_property
    def _collected_blocks(self) -> list[CellBlock]:
        return self.blocks.collect()

    @cached_property
    def moments(self) -> list[Moments]:
        """The moments of each resample, computed in one pass."""
        return _require_trainable([Moments(*sums) for sums in self.total(_moments)])

    @cached_property
    def class_moments(self) -> Sequence[ClassMoments]:
        """The per-class moments, whose size is linear rather than quadratic in the features."""
        if "moments" in vars(self):
            return self.moments
        return _require_trainable(
            [ClassMoments(*sums) for sums in self.total(_class_moments)]
        )

    @property
    def samples(self) -> list[TrainingSample]:
        return [TrainingSample(self, index) for index in range(self.resamples.count)]


@dataclass(frozen=True)
class TrainingSample:
    """The training split of one resample, used as the input to a learner."""

    training: TrainingSet
    index: int

    @property
    def design(self) -> Design:
        return self.training.design

    @property
    def classes(self) -> list[str]:
        return self.training.classes

    @property
    def moments(self) -> Moments:
        return self.training.moments[self.index]

    @property
    def class_moments(self) -> ClassMoments:
        return self.training.class_moments[self.index]

    @property
    def rows(self) -> DataFrame:
        """The unaggregated incidents in this sample, each appearing once."""
        return self.training.resamples.drawn_rows(self.index)

    @property
    def summary(self) -> SampleSummary:
        return SampleSummary(self.design, self.classes, self.moments, self.index)


@dataclass(frozen=True)
class SampleSummary:
    """The part of a `TrainingSample` that references no DataFrame and can be sent to executors."""

    design: Design
    classes: list[str]
    moments: Moments
    index: int


def total(parts: RDD, partial_sum: Callable[[Any], Any]) -> Any:
    """Sum `partial_sum`, which returns arrays or nested sequences of arrays, over an RDD.

    Unless `with_size_hint` marks them as small, per-task sums are tree-reduced on the executors.
    The driver then receives one parameter-sized result, regardless of the number of tasks.
    """
    n_tasks = parts.getNumPartitions()
    sum_bytes = getattr(partial_sum, "sum_bytes", math.inf)
    sums = parts.mapPartitionsWithIndex(partial(_sum_partition, partial_sum))
    if n_tasks == 1 or (
        n_tasks <= _FAN_IN and sum_bytes * (n_tasks - 1) <= _MAX_DIRECT_RESULT_BYTES
    ):
        return reduce(_add, sums.values().collect())
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        sums = sums.repartition(n_tasks).mapPartitions(_merge_partition_sums)
    (merged,) = sums.values().collect()
    sums.cleanShuffleDependencies()
    return merged


def with_size_hint(partial_sum: partial, sum_bytes: float) -> partial:
    """Annotate `partial_sum` with the approximate size of the merged sum, for use by `total`."""
    partial_sum.sum_bytes = sum_bytes
    return partial_sum


def _sum_partition(
    partial_sum: Callable[[Any], Any], task: int, parts: Iterator
) -> Iterator[tuple]:
    settle_worker()
    sums = map(partial_sum, parts)
    for first in sums:
        yield task, reduce(_add, sums, first)


def _merge_partition_sums(sums: Iterator[tuple]) -> Iterator[tuple]:
    """Merge sums in task order, so that floating-point rounding is independent of arrival order."""
    settle_worker()
    if ordered := sorted(sums, key=itemgetter(0)):
        yield ordered[0][0], reduce(_add, map(itemgetter(1), ordered))


def _add(first: Any, second: Any) -> Any:
    if isinstance(first, (tuple, list)):
        return [_add(a, b) for a, b in zip(first, second, strict=True)]
    return first + second


def _select_resamples(some: slice, block: CellBlock) -> CellBlock:
    return replace(block, drawn=block.drawn[some], held_out=block.held_out[some])


def _extract_training_block(block: CellBlock, resample: int) -> CellBlock:
    """Return one resample's training entries, downcast to the smallest dtypes that fit."""
    entries = np.flatnonzero(block.drawn[resample])
    return replace(
        block,
        cell=block.cell[entries].astype(np.min_scalar_type(-len(block.codes))),
        label=block.label[entries].astype(np.min_scalar_type(-block.n_classes)),
        drawn=block.drawn[resample, entries][None],
        held_out=block.held_out[:0, entries],
    )


def _split_blocks_by_resample(
    task: int, blocks: Iterator[CellBlock]
) -> Iterator[tuple]:
    for block_index, block in enumerate(blocks):
        for resample in range(len(block.drawn)):
            yield resample, (
                task,
                block_index,
                _extract_training_block(block, resample),
            )


def _estimate_resample_bytes(block: CellBlock) -> int:
    """Estimate the size of the block's largest training split, including arrays cached by a fit."""
    largest = _extract_training_block(
        block, np.count_nonzero(block.drawn, axis=1).argmax()
    )
    return array_bytes([largest, largest.x, largest._slots])


def _run_on_resample[T](
    job: Callable[[int, Total], T], resample: int, sides: Iterator[tuple]
) -> Iterator[T]:
    """Run `job`, summing within then across source partitions to round like a distributed pass."""
    settle_worker()
    by_task = groupby(sorted(sides, key=itemgetter(0, 1)), itemgetter(0))
    groups = [[block for _, _, block in group] for _, group in by_task]

    def sum_locally(partial_sum: Callable[[CellBlock], Any]) -> Any:
        return reduce(
            _add, (reduce(_add, map(partial_sum, blocks)) for blocks in groups)
        )

    yield job(resample, sum_locally)


def _is_small_design(design: Design) -> bool:
    return (
        isinstance(design, IndicatorDesign)
        and design.most_cells <= _MAX_SMALL_DESIGN_CELLS
    )


def _aggregate_draws(
    df: DataFrame, features: Sequence[Column | str], n_resamples: int
) -> DataFrame:
    def agg_per_resample(template: str) -> Column:
        exprs = (template.format(f"draws[{index}]") for index in range(n_resamples))
        return F.expr(f"array({', '.join(exprs)})")

    return materialize(
        df.groupBy(*features, "category").agg(
            F.count("*").alias("rows"),
            agg_per_resample("sum({})").alias("drawn"),
            agg_per_resample("count_if({} = 0)").alias("held_out"),
        )
    )


def _build_cached_blocks(
    cells: DataFrame, design: Design, n_classes: int, n_entries: int, lanes: int = 1
) -> RDD:
    """Pack the cells into cached blocks. Lost blocks are recomputed from the checkpoint or scan.

    The blocks are an RDD, as in MLlib's own solvers, because a fit makes up to hundreds of short
    passes, and planning a query for each would take longer than the pass.
    """
    blocks = pack_cells(cells, design, n_classes, n_entries, lanes).rdd
    return blocks.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def pack_cells(
    cells: DataFrame, design: Design, n_classes: int, n_entries: int, lanes: int = 1
) -> DataFrame:
    """Return a DataFrame with one pickled `CellBlock` per row."""
    ship_library(cells.sparkSession)
    cells = cells.drop("category", "rows")
    if keys := design.spread_by:
        optimal_tasks = min(
            get_default_parallelism(cells),
            math.ceil(math.sqrt(n_entries / _ENTRIES_PER_SUM) / lanes),
        )
        n_tasks = max(optimal_tasks, math.ceil(n_entries / _MAX_ENTRIES_PER_TASK))
        partitioned = cells.repartition(
            1 if _is_small_design(design) else n_tasks, *keys
        )
        partitioned = partitioned.sortWithinPartitions(*keys, *design.encoded, "label")
    else:
        partitioned = ensure_min_partitions(cells)
    return partitioned.mapInArrow(
        partial(_pack_blocks, design, n_classes), "block binary"
    )


def _pack_blocks(
    design: Design, n_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch(batches):
        codes = batch_to_numpy(entries, design.encoded)
        is_new_cell = np.append(True, (codes[1:] != codes[:-1]).any(axis=1))
        block = CellBlock(
            design,
            n_classes,
            codes[is_new_cell],
            is_new_cell.cumsum() - 1,
            np.array(entries["label"]),
            _compact_counts(entries["drawn"]),
            _compact_counts(entries["held_out"]),
        )
        yield pa.record_batch([[pickle.dumps(block)]], ["block"])


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ENTRIES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compact_counts(counts: pa.ChunkedArray) -> np.ndarray:
    """Convert counts to a (resamples, entries) array with the smallest signed dtype that fits."""
    values = list_array_to_numpy(counts, len(counts[0])).T
    return np.ascontiguousarray(values, np.min_scalar_type(-int(values.max()) - 1))


def _class_moments(block: CellBlock) -> list[list[np.ndarray]]:
    powers = block.x, block.x.squared()
    return [
        [x.group_sums(block.cell, block.label, drawn, block.n_classes) for x in powers]
        for drawn in block.drawn
    ]


def _moments(block: CellBlock) -> list[list[np.ndarray]]:
    return [
        [*by_class, block.x.gram(block.weights(resample))]
        for resample, by_class in enumerate(_class_moments(block))
    ]


def _require_trainable[M: ClassMoments](resample_moments: list[M]) -> list[M]:
    if not all(moments.rows for moments in resample_moments):
        raise ValueError(
            "there are too few rows for every resample to have some to train on"
        )
    return resample_moments
