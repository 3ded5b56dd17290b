"""Kernel density estimation (KDE) on a regular grid.

A density map is the mean, over its points, of a product of two normal densities. The kernel is
separable, so each batch of points adds one matrix product to the grid. Each task aggregates its
own points and only the partial grids are shuffled, avoiding a cross join of points and nodes.

Density maps are stored as *strips*: one row per map and grid column `i`, with a `densities` array
indexed by `j`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.arrays import batch_to_numpy, numpy_to_list_array
from blotter.cluster import get_default_parallelism, materialize, ship_library
from blotter.operators.counts import count_by
from blotter.operators.joins import lookup_join
from blotter.operators.quantiles import unpivot_values, weighted_spread
from blotter.operators.selection import filter_not_null, filter_finite_coordinates

_POINTS_PER_TASK = 2_000_000

# Minimum target shard size in points; smaller shards don't justify their own partial grid.
_LEAST_SHARD = 5_000

# Number of partial grids summed per group at each level of the tree aggregation.
_FAN_IN = 256

_PARTIAL_STRIPS_SCHEMA = "task int, map_no long, i int, densities array<double>"

# Cell size for merging points, as a fraction of the bandwidth. Merging at the weighted centroid
# leaves a second-order error of at most 0.4% of a kernel's peak.
_MERGE_CELL_FRACTION = 1 / 8


@dataclass(frozen=True)
class Grid:
    """A regular `nodes` by `nodes` grid spanning a bounding box, edges included."""

    nodes: int = 200
    x_range: tuple[float, float] = (-122.47, -122.37)
    y_range: tuple[float, float] = (37.70, 37.81)

    @property
    def x_step(self) -> float:
        return (self.x_range[1] - self.x_range[0]) / (self.nodes - 1)

    @property
    def y_step(self) -> float:
        return (self.y_range[1] - self.y_range[0]) / (self.nodes - 1)

    def x_at(self, i):
        return i * self.x_step + self.x_range[0]

    def y_at(self, j):
        return j * self.y_step + self.y_range[0]

    def nearest_node(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Return the indices `i` and `j` of the nearest node, rounding half up."""
        i = F.floor((x - self.x_range[0]) / self.x_step + 0.5)
        j = F.floor((y - self.y_range[0]) / self.y_step + 0.5)
        return i.cast("int").alias("i"), j.cast("int").alias("j")


def distinct_points(incidents: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Materialize the distinct finite points in each group, with their incident count `n`.

    This is the only scan of the incidents. Callers can then replicate rows for each map they are in.
    """
    return materialize(count_by(filter_finite_coordinates(incidents), *by, "x", "y"))


def estimate_bandwidths(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate `sigma_x` and `sigma_y` per map by the normal-scale rule; also count `n`, `points`.

    If either bandwidth would be zero or undefined, both are null and the map has no density surface.
    """
    values = unpivot_values(
        points, {"x": F.col("x"), "y": F.col("y")}, "axis", [*by, "n"]
    )
    scale = F.least("sd", (F.col("q3") - F.col("q1")) / 1.34)
    sigma = 1.06 * scale * F.pow("n", -0.2)
    has_valid_bandwidths = F.bool_and(sigma > 0)
    sigma_cols = [
        F.when(has_valid_bandwidths, F.max(F.when(F.col("axis") == axis, sigma))).alias(
            f"sigma_{axis}"
        )
        for axis in "xy"
    ]
    count_cols = F.max("n").alias("n"), F.max("rows").alias("points")
    return materialize(
        weighted_spread(values, [*by, "axis"])
        .groupBy(*by)
        .agg(*count_cols, *sigma_cols)
    )


def merge_nearby_points(
    points: DataFrame, bandwidths: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Approximate points by per-cell weighted centroids, so row count scales with area covered."""
    cells = [
        F.rint(F.col(axis) / (F.col(f"sigma_{axis}") * _MERGE_CELL_FRACTION))
        for axis in "xy"
    ]
    centroid = [
        (F.sum(F.col("n") * F.col(axis)) / F.sum("n")).alias(axis) for axis in "xy"
    ]
    return (
        lookup_join(
            points, filter_not_null(bandwidths, "sigma_x").drop("n"), by, "inner"
        )
        .groupBy(*by, *cells)
        .agg(*centroid, F.sum("n").alias("n"))
        .select(*by, "x", "y", "n")
    )


def density_maps(points: DataFrame, by: Sequence[str], grid: Grid) -> DataFrame:
    """Compute an exact density map, as strips, for each `by` group using its own bandwidths."""
    return density_strips(points, estimate_bandwidths(points, by), by, grid)


def density_strips(
    points: DataFrame, bandwidths: DataFrame, by: Sequence[str], grid: Grid
) -> DataFrame:
    """Evaluate every density map on the grid. Points outside the grid bounds still contribute.

    The task count scales with the total point count, and each map is sharded by its own size.
    """
    ship_library(points.sparkSession)
    maps = materialize(
        filter_not_null(bandwidths, "sigma_x")
        .withColumnRenamed("n", "total")
        .withColumn("map_no", F.monotonically_increasing_id())
    )
    total_points = maps.agg(F.sum("points")).first()[0] or 0
    num_tasks = max(
        get_default_parallelism(points), math.ceil(total_points / _POINTS_PER_TASK)
    )
    num_shards = F.ceil(
        F.col("points") / max(_LEAST_SHARD, total_points / (8 * num_tasks))
    )
    strips = (
        lookup_join(points, maps, by, "inner")
        .repartition(num_tasks, "map_no", F.pmod(F.xxhash64("x", "y"), num_shards))
        .sortWithinPartitions("map_no")
        .selectExpr("map_no", "x", "y", "sigma_x", "sigma_y", "n / total as share")
        .mapInArrow(partial(_compute_partial_strips, grid=grid), _PARTIAL_STRIPS_SCHEMA)
    )
    partials = F.collect_list("densities")
    elementwise_sum = F.aggregate(
        F.slice(partials, 2, F.size(partials)),
        partials[0],
        lambda acc, densities: F.zip_with(acc, densities, lambda a, b: a + b),
    )
    task_group = F.floor(F.col("task") / _FAN_IN).alias("task")
    for _ in range(math.ceil(math.log(num_tasks + 1, _FAN_IN))):
        strips = strips.groupBy("map_no", "i", task_group).agg(
            elementwise_sum.alias("densities")
        )
    return strips.join(maps, "map_no").select(*by, "i", "densities")


def grid_nodes(strips: DataFrame, grid: Grid, min_density: float = 0.0) -> DataFrame:
    """Explode strips to one row per map and node, zeroing densities below `min_density`."""
    by = [name for name in strips.columns if name not in ("i", "densities")]
    density = F.col("density")
    return strips.select(
        *by, "i", F.posexplode("densities").alias("j", "density")
    ).select(
        *by,
        "i",
        "j",
        grid.x_at(F.col("i")).alias("x"),
        grid.y_at(F.col("j")).alias("y"),
        F.when(density < min_density, 0.0).otherwise(density).alias("density"),
    )


def map_peaks(
    strips: DataFrame, by: Sequence[str], grid: Grid, min_density: float = 0.0
) -> DataFrame:
    """Return each map's peak node (the first, if tied) and its probability mass within the grid."""
    thresholded = F.transform(
        "densities", lambda value: F.when(value < min_density, 0.0).otherwise(value)
    )
    strip_max = F.array_max("densities")
    peak = F.min(
        F.struct(
            -strip_max, "i", (F.array_position("densities", strip_max) - 1).alias("j")
        )
    )
    density_sum = F.sum(
        F.aggregate("densities", F.lit(0.0), lambda acc, value: acc + value)
    )
    return (
        strips.withColumn("densities", thresholded)
        .groupBy(*by)
        .agg(
            peak["i"].alias("peak_i"),
            peak["j"].cast("int").alias("peak_j"),
            F.max(strip_max).alias("peak_density"),
            (density_sum * grid.x_step * grid.y_step).alias("window_mass"),
        )
    )


def _compute_partial_strips(
    batches: Iterator[pa.RecordBatch], grid: Grid
) -> Iterator[pa.RecordBatch]:
    """Sum the kernels of one partition, sorted by map, accumulating one grid at a time."""
    node_indices = np.arange(grid.nodes)

    def split_by_map() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            map_nos, starts = np.unique(batch["map_no"], return_index=True)
            points = batch_to_numpy(batch, ["x", "y", "sigma_x", "sigma_y", "share"])
            yield from zip(map_nos, np.split(points, starts[1:]))

    def sum_kernels(points: np.ndarray) -> np.ndarray:
        x, y, sigma_x, sigma_y, weights = points.T
        kernel_x = _normal_densities(grid.x_at(node_indices), x, sigma_x[0])
        return (kernel_x * weights) @ _normal_densities(
            grid.y_at(node_indices), y, sigma_y[0]
        ).T

    for map_no, chunks in groupby(split_by_map(), key=lambda chunk: chunk[0]):
        densities = sum(sum_kernels(points) for _, points in chunks)
        partition_ids = np.full(grid.nodes, TaskContext.get().partitionId(), np.int32)
        columns = [
            partition_ids,
            np.full(grid.nodes, map_no),
            node_indices.astype(np.int32),
            numpy_to_list_array(densities),
        ]
        yield pa.record_batch(columns, ["task", "map_no", "i", "densities"])


def _normal_densities(
    nodes: np.ndarray, centres: np.ndarray, sigma: float
) -> np.ndarray:
    z = (nodes[:, None] - centres) / sigma
    with np.errstate(over="ignore"):
        return np.exp(-0.5 * z * z) / (sigma * math.sqrt(2 * math.pi))
