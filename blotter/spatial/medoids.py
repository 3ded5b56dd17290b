"""k-medoids for large point sets: fitted on samples, then refined by swaps on the full data.

Several small samples of each group are fitted in parallel, as in CLARA (Kaufman and Rousseeuw,
1990), and scored on all points. The best medoid set is then refined by local search (Lattanzi and
Sohler, 2019): new candidates are sampled from all points, every candidate-medoid swap is scored on
all points, and the best swap is applied, until the cost converges.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.arrays import batch_to_numpy
from blotter.cluster import collect_bounded, materialize, ship_library, create_small_df
from blotter.functions.draws import uniform
from blotter.operators.ranking import top_n_per_group
from blotter.operators.sampling import DEFAULT_SEED
from blotter.operators.selection import filter_not_null, filter_finite_coordinates

# Bounds the size of everything this module collects or broadcasts.
MAX_GROUPS = 1_000

# A sample's full pairwise distance matrix must fit in a single task.
_MAX_SAMPLE_SIZE = 1_000

# Coordinates are scaled by this factor so that sums of distances between finite points can't overflow.
_SCALE_FACTOR = 2.0**-80

_NUM_SWAP_CANDIDATES = 8


class _Medoid(NamedTuple):
    x: float
    y: float
    id: int


class _ScoredMedoids(NamedTuple):
    """Sorted medoids with their cost (total incident distance) and cluster sizes."""

    cost: float
    centres: list[_Medoid]
    sizes: list[int]


def k_medoids(
    incidents: DataFrame,
    by: Sequence[str],
    k: int = 3,
    samples: int = 5,
    sample_size: int = 400,
    tolerance: float = 0.002,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster each group's incidents around up to `k` medoids (actual incident locations).

    Returns one row per medoid: `centre_no` (ordered by x, then y), the lowest `id` at that
    location, x, y, the cluster size `n`, and the group's `group_rows` and `mean_distance`.
    Refinement stops once the relative improvement in that distance is at most `tolerance`.
    """
    if not k <= sample_size < _MAX_SAMPLE_SIZE:
        raise ValueError(
            f"a sample needs at least k and fewer than {_MAX_SAMPLE_SIZE} points"
        )
    points = materialize(
        filter_finite_coordinates(filter_not_null(incidents, *by))
        .groupBy(F.struct(*by).alias("group"), "x", "y")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
    )
    best = _select_best_medoids(
        points, _fit_sample_medoids(points, k, samples, sample_size, seed), k
    )
    improving = best
    for iteration in itertools.count():
        improving = {
            group: scored for group, scored in improving.items() if scored.cost
        }
        if not improving:
            break
        result = _select_best_medoids(
            points,
            _generate_swap_candidates(points, improving, k, f"swap {seed} {iteration}"),
            k,
        )
        gains = {
            group: 1 - scored.cost / best[group].cost
            for group, scored in result.items()
        }
        improving = {
            group: scored
            for group, scored in result.items()
            if gains[group] > tolerance
        }
        best |= {group: min(scored, best[group]) for group, scored in result.items()}

    rows = [
        (
            group,
            centre_no,
            medoid.id,
            medoid.x,
            medoid.y,
            n,
            sum(sizes),
            cost / sum(sizes) / _SCALE_FACTOR,
        )
        for group, (cost, medoids, sizes) in best.items()
        for centre_no, (medoid, n) in enumerate(zip(medoids, sizes), 1)
    ]
    columns_ddl = "centre_no int, id long, x double, y double, n long, group_rows long"
    result = _build_group_table(points, rows, f"{columns_ddl}, mean_distance double")
    return result.select("group.*", *result.columns[1:])


def priority_samples(
    points: DataFrame, importance: Column, size: int, seed: str
) -> DataFrame:
    """Sample up to `size` points per `group` and `sample`, weighted by `importance`.

    Uses priority sampling (Duffield, Lund and Thorup, 2007).
    """
    priority = F.col("importance") / uniform(seed, "sample", "id")
    prioritized = points.withColumn("importance", importance).withColumn(
        "priority", priority
    )
    return top_n_per_group(
        prioritized, [F.desc("priority"), "id"], size, ["group", "sample"]
    )


def _fit_sample_medoids(
    points: DataFrame, k: int, samples: int, sample_size: int, seed: int
) -> list[tuple[tuple, list[_Medoid]]]:
    """Run PAM on each sample of each group and return the resulting medoid sets.

    Sampling favours points with many incidents or far from the centroid. A uniform sample would
    miss a small, distant cluster even when it accounts for much of the total distance.
    """
    ship_library(points.sparkSession)
    n = F.col("n")

    def with_group_means(df: DataFrame, **exprs: Column) -> DataFrame:
        means = df.groupBy("group").agg(
            *[F.sum(n * expr) / F.sum(n) for expr in exprs.values()]
        )
        columns_ddl = ", ".join(f"{name} double" for name in exprs)
        means_lookup = _build_group_table(
            points, collect_bounded(means, MAX_GROUPS, "groups"), columns_ddl
        )
        return df.join(F.broadcast(means_lookup), "group")

    x = F.col("x") * _SCALE_FACTOR
    y = F.col("y") * _SCALE_FACTOR
    centroid_distance = F.hypot(x - F.col("mean_x"), y - F.col("mean_y"))
    enriched = with_group_means(
        with_group_means(points, mean_x=x, mean_y=y), mean_away=centroid_distance
    )
    importance = n * (
        1 + F.coalesce(F.try_divide(centroid_distance, "mean_away"), F.lit(0.0))
    )
    replicated = enriched.withColumn(
        "sample", F.explode(F.sequence(F.lit(1), F.lit(samples)))
    )
    sampled = priority_samples(
        replicated, importance, sample_size + 1, f"medoids {seed}"
    )

    def fit_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("turn")
        threshold = (
            sample["priority"][sample_size].as_py()
            if len(sample) > sample_size
            else 0.0
        )
        x, y = batch_to_numpy(sample[:sample_size], ["x", "y"]).T * _SCALE_FACTOR
        n, importance = batch_to_numpy(sample[:sample_size], ["n", "importance"]).T
        weights = n * np.maximum(1, threshold / importance)
        return sample.take(
            _run_pam(np.hypot(x[:, None] - x, y[:, None] - y), weights, k)
        )

    medoids_by_sample = defaultdict(list)
    for row in (
        sampled.groupBy("group", "sample")
        .applyInArrow(fit_sample, sampled.schema)
        .collect()
    ):
        medoids_by_sample[row.group, row.sample].append(_Medoid(row.x, row.y, row.id))
    return [
        (group, sorted(medoids)) for (group, _), medoids in medoids_by_sample.items()
    ]


def _generate_swap_candidates(
    points: DataFrame, best: dict[tuple, _ScoredMedoids], k: int, seed: str
) -> list[tuple[tuple, list[_Medoid]]]:
    """Return every medoid set obtained by swapping one medoid for a sampled point.

    Half of the points are sampled by their contribution to the cost, to find missed clusters, and
    half by proximity to the current medoids, to fine-tune their positions.
    """
    min_distance = F.least(*_distances(k), F.lit(None))
    n = F.col("n")
    non_medoids = _join_candidates(
        points, [(group, scored.centres) for group, scored in best.items()]
    )
    non_medoids = non_medoids.filter(min_distance > 0).withColumn(
        "sample", F.explode(F.lit(["far", "near"]))
    )
    importance = F.when(F.col("sample") == "far", n * min_distance).otherwise(
        n / min_distance
    )
    sampled = priority_samples(
        non_medoids, importance, _NUM_SWAP_CANDIDATES, seed
    ).select("group", "x", "y", "id")
    return [
        (group, sorted({*best[group].centres, _Medoid(*point)} - {removed}))
        for group, *point in set(sampled.collect())
        for removed in best[group].centres
    ]


def _select_best_medoids(
    points: DataFrame, candidates: list[tuple[tuple, list[_Medoid]]], k: int
) -> dict[tuple, _ScoredMedoids]:
    """Score each candidate medoid set on all points of its group and return the best per group."""
    min_distance = F.array_min("distances")
    clusters = (
        _join_candidates(points, candidates)
        .withColumn("distances", F.array(*_distances(k)))
        .groupBy("trial", F.array_position("distances", min_distance) - 1)
        .agg(F.sum("n"), F.sum(F.col("n") * min_distance))
    )
    sizes = np.zeros((len(candidates), k), int)
    costs = np.zeros((len(candidates), k))
    for candidate_idx, medoid_idx, n, distance in clusters.collect():
        sizes[candidate_idx, medoid_idx], costs[candidate_idx, medoid_idx] = n, distance
    scored_by_group = defaultdict(list)
    for (group, medoids), cost, cluster_sizes in zip(
        candidates, costs.sum(axis=1), sizes.tolist()
    ):
        # Round the cost so that floating-point summation order can't break ties.
        scored_by_group[group].append(
            _ScoredMedoids(float(f"{cost:.10e}"), medoids, cluster_sizes)
        )
    return {group: min(scored_sets) for group, scored_sets in scored_by_group.items()}


def _join_candidates(
    points: DataFrame, candidates: list[tuple[tuple, list[_Medoid]]]
) -> DataFrame:
    rows = [
        (
            group,
            candidate_idx,
            [
                (medoid.x * _SCALE_FACTOR, medoid.y * _SCALE_FACTOR)
                for medoid in medoids
            ],
        )
        for candidate_idx, (group, medoids) in enumerate(candidates)
    ]
    candidates_df = _build_group_table(
        points, rows, "trial int, centres array<struct<x: double, y: double>>"
    )
    return points.join(F.broadcast(candidates_df), "group")


def _distances(k: int) -> list[Column]:
    """Return a point's distance to each of `centres`, padded with nulls if there are fewer than `k`."""
    medoids = [F.get("centres", index) for index in range(k)]
    return [
        F.hypot(*[F.col(axis) * _SCALE_FACTOR - medoid[axis] for axis in "xy"])
        for medoid in medoids
    ]


def _build_group_table(
    points: DataFrame, rows: Sequence[tuple], columns_ddl: str
) -> DataFrame:
    schema = f"{points.select('group').schema.toNullable().toDDL()}, {columns_ddl}"
    return create_small_df(points.sparkSession, rows, schema)


def _run_pam(distances: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """Run PAM: add medoids greedily, then swap one at a time until the cost stops decreasing."""

    def add_best_medoid(selected: list[int]) -> tuple[float, list[int]]:
        min_distances = distances[selected].min(axis=0, initial=np.inf)
        costs = np.minimum(distances, min_distances) @ weights
        costs[selected] = np.nan
        return np.nanmin(costs), [*selected, int(np.nanargmin(costs))]

    cost, medoids = np.inf, []
    for _ in range(min(k, len(weights))):
        cost, medoids = add_best_medoid(medoids)
    while True:
        swaps = (
            add_best_medoid([m for m in medoids if m != removed]) for removed in medoids
        )
        new_cost, new_medoids = min(swaps)
        if not new_cost < cost * (1 - 1e-12):
            return medoids
        cost, medoids = new_cost, new_medoids
