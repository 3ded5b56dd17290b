"""Test approximate densities, contours and medoids against reference computations."""

from __future__ import annotations

import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.cluster import create_small_df
from blotter.plans import maps
from blotter.sources.inputs import load
from blotter.spatial import density
from blotter.spatial.contours import contour_polygons, contour_segments
from blotter.spatial.density import Grid
from blotter.spatial.medoids import k_medoids, priority_samples
from tests import by_hand, town
from tests.tables import frame, get_executed_plan, table, collect_sorted_tuples


def make_strip_polygons(spark, heights):
    rows = [
        ("map", i, [float(height) for height in column])
        for i, column in enumerate(heights)
    ]
    bounds = (0.0, len(heights) - 1.0)
    strips_df = create_small_df(
        spark, rows, "name string, i int, densities array<double>"
    )
    return strips_df, ["name"], Grid(len(heights), bounds, bounds)


def compute_exact_kde(rows, grid_size):
    points = by_hand.numbers(rows)[["x", "y"]].dropna().to_numpy()
    x_kernels, y_kernels = (
        by_hand.normal_kernels(
            np.linspace(*bounds, grid_size), values, by_hand.bandwidth(values, 1.06)
        )
        for values, bounds in zip(points.T, [(-122.47, -122.37), (37.70, 37.81)])
    )
    return x_kernels @ y_kernels.T / len(points)


def test_density_surfaces_match_exact_kde_with_single_scan_and_expected_partitions(
    spark, town_dir, monkeypatch
):
    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    rows_scanned = spark.sparkContext.accumulator(0)
    incidents_df = load(spark, town_dir, "incidents")
    monkeypatch.setattr(density, "_POINTS_PER_TASK", 10)
    monkeypatch.setattr(density, "_LEAST_SHARD", 1)
    monkeypatch.setattr(density, "_FAN_IN", 8)
    inputs = {
        "incidents": incidents_df.mapInArrow(count_scanned_rows, incidents_df.schema)
    }
    surfaces_df = maps.violent_density_surfaces(spark, inputs, ["ROBBERY"], Grid(20))
    rows = town.rows("incidents").query("category == 'ROBBERY'")
    n_distinct_points = len(
        by_hand.numbers(rows)[["x", "y"]].dropna().drop_duplicates()
    )
    assert (
        f", {-(-2 * n_distinct_points // 10)}), REPARTITION_BY_NUM"
        in get_executed_plan(surfaces_df)
    )
    actual = frame(surfaces_df, "scope", "i", "j").density
    np.testing.assert_allclose(
        actual, np.tile(compute_exact_kde(rows, 20).ravel(), 2), atol=1e-6
    )
    assert rows_scanned.value == len(town.rows("incidents"))


def test_written_atlas_peak_densities_match_index(spark, town_dir, out):
    group_keys = ["scope", "facet", "period"]
    index_df = maps.violent_density_atlas(spark, town_dir, out, grid=Grid(10)).dropna()
    written_df = (
        out.read("density_atlas")
        .groupBy(group_keys)
        .agg(F.max("density"), F.count("*"))
    )
    assert collect_sorted_tuples(written_df) == [
        (*row, 100)
        for row in collect_sorted_tuples(index_df, *group_keys, "peak_density")
    ]


def test_map_report_matches_reference(spark, town_dir, out):
    report = frame(
        maps.chosen_categories_map_report(spark, town_dir, out), "layer", "step_no"
    )
    rows = town.rows("incidents").query("category == 'LARCENY/THEFT'")
    points = by_hand.numbers(rows)[["x", "y"]].dropna()
    surface = compute_exact_kde(rows, 100)
    for axis in "xy":
        counts, edges = np.histogram(points[axis], 30)
        assert report.n[report.layer == axis].tolist() == counts.tolist()
        np.testing.assert_allclose(report.threshold[report.layer == axis], edges[:-1])

    contour = report[report.layer == "contour"]
    levels = np.arange(1, 10) * surface.max() / 10
    np.testing.assert_allclose(contour.threshold, levels)
    assert contour.n.tolist() == [(surface >= level).sum() for level in levels]
    segments = out.read("contours").toPandas()
    lengths = (
        np.hypot(segments.x2 - segments.x1, segments.y2 - segments.y1)
        .groupby(segments.level_no)
        .sum()
    )
    np.testing.assert_allclose(contour.line_length, lengths)
    assert (out.read("points").count(), out.read("histograms").count()) == (
        len(points),
        60,
    )


@pytest.mark.parametrize(("category", "n_rows"), [("Assault", 60), ("NEVER SEEN", 0)])
def test_map_report_omits_contours_for_single_point_and_is_empty_without_points(
    spark, town_dir, category, n_rows
):
    report_df = maps.chosen_categories_map_report(
        spark, town_dir, categories=[category]
    )
    assert report_df.count() == n_rows


def test_approx_density_surface_is_within_tolerance_of_exact_kde(spark, town_dir):
    expected = compute_exact_kde(town.rows("incidents"), 100).ravel()
    actual = frame(maps.approx_density_surface(spark, town_dir), "i", "j").density
    assert (
        actual.min() >= 0 and np.abs(actual - expected).max() < 0.004 * expected.max()
    )


def test_approx_quartiles_are_input_values_within_one_rank(spark, town_dir):
    rows = town.labelled()
    groups = dict(
        list(rows[np.isfinite(rows.x) & np.isfinite(rows.y)].groupby("category"))
    )
    actual = maps.approx_coordinate_quartiles(spark, town_dir).collect()
    assert len(actual) == 2 * len(groups)
    for category, axis, n, minimum, *quartiles, maximum in actual:
        values = np.sort(groups[category][axis])
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert np.abs(np.flatnonzero(values == value) + 1 - quantile * n).min() <= 1


def test_zero_variance_group_is_indexed_without_density_surface(spark):
    rows = [
        {"category": "ROBBERY", "x": -122.4, "y": 37.7 + step / 100}
        for step in range(4)
    ]
    inputs = {"incidents": table(spark, "incidents", rows)}
    index = collect_sorted_tuples(maps.violent_density_atlas(spark, inputs))
    assert index == [(scope, "none", 0, 4, *[None] * 6) for scope in ("ALL", "ROBBERY")]
    assert maps.hotspot_regions(spark, inputs).isEmpty()


def test_saddle_cell_contours_separate_high_corners(spark):
    segments_df = contour_segments(
        *make_strip_polygons(spark, [[1, 0], [0, 1]]), levels=1
    )
    assert collect_sorted_tuples(
        segments_df, "from_edge", "to_edge", "x1", "y1", "x2", "y2"
    ) == [
        (1, 4, 0.5, 0, 0, 0.5),
        (2, 3, 1, 0.5, 0.5, 1),
    ]


def test_nested_contours_produce_polygon_with_hole_and_inner_polygon(spark):
    heights = np.ones((7, 7))
    heights[2:5, 2:5], heights[3, 3] = 0, 1
    polygons_df = contour_polygons(*make_strip_polygons(spark, heights), levels=1)
    assert collect_sorted_tuples(polygons_df, "polygon_no", "holes", "area") == [
        (1, 1, 36 - 8.5),
        (2, 0, 0.5),
    ]


def test_hotspot_polygons_have_closed_rings_and_area_decreases_with_level(
    spark, town_dir, out
):
    polygons = maps.hotspot_polygons(spark, town_dir, out, grid=Grid(40)).toPandas()
    areas = (
        polygons.groupby(["scope", "facet", "period", "level_no"]).area.sum().unstack()
    )
    assert areas.shape[1] == 9 and (np.diff(areas, axis=1) < 0).all()
    layer = spark.read.text(out.current("hotspot_layer").path).collect()
    features = [json.loads(line) for (line,) in layer]
    assert len(features) == len(polygons)
    for feature in features:
        rings = feature["geometry"]["coordinates"]
        assert all(len(ring) > 3 and ring[0] == ring[-1] for ring in rings)


def test_medoids_are_input_points_with_near_optimal_cost(spark, town_dir, out):
    centres = frame(
        maps.collar_medoid_centres(spark, town_dir, out), "collar", "centre_no"
    )
    rows = town.labelled().assign(
        collar=lambda df: df.category.map(town.COLLAR_BY_CATEGORY)
    )
    rows = rows[np.isfinite(rows.x) & np.isfinite(rows.y)].dropna(subset="collar")
    assert out.read("collar_points").count() == len(rows)
    for collar, group in rows.groupby("collar"):
        medoids = centres[centres.collar == collar]
        candidates = group.groupby(["x", "y"], as_index=False).id.min()
        distances = np.hypot(
            *(candidates[[axis]].to_numpy() - group[axis].to_numpy() for axis in "xy")
        )
        pairs = itertools.combinations(distances, 2)
        optimal_cost = min(
            np.minimum(distances, np.minimum(*pair)).mean(axis=1).min()
            for pair in pairs
        )
        is_medoid = candidates.id.isin(medoids.id)
        assert (
            candidates[is_medoid].values.tolist()
            == medoids[["x", "y", "id"]].values.tolist()
        )
        assert (
            medoids.n.tolist()
            == np.bincount(distances[is_medoid].argmin(axis=0)).tolist()
        )
        np.testing.assert_allclose(
            medoids.mean_distance, distances[is_medoid].min(axis=0).mean()
        )
        assert medoids.mean_distance.max() <= 1.05 * optimal_cost and set(
            medoids.collar_rows
        ) == {len(group)}


def test_medoids_handle_distant_outlier_and_fewer_distinct_points_than_k(spark):
    points = np.random.default_rng(0).normal(size=(20_000, 2)).tolist()
    rows = [
        *[("many", *point) for point in points],
        ("many", 1e5, 0.0),
        *[("one", 1.0, 2.0)] * 3,
    ]
    incidents_df = table(
        spark, "incidents", [dict(zip(("district", "x", "y"), row)) for row in rows]
    )
    centres = collect_sorted_tuples(
        k_medoids(incidents_df, ["district"]), "district", "centre_no", "x", "n"
    )
    assert centres[2:] == [("many", 3, 1e5, 1), ("one", 1, 1.0, 3)]


def test_swaps_on_full_dataset_refine_medoids_from_poor_sample(spark):
    points = (
        np.random.default_rng(0).normal(size=(3000, 2))
        + np.tile([0, 9, 30], 1000)[:, None]
    )
    incidents_df = table(
        spark, "incidents", [{"district": "A", "x": x, "y": y} for x, y in points]
    )
    actual = k_medoids(incidents_df, ["district"], samples=1, sample_size=3).first()
    assert actual.mean_distance < 1.1 * np.sqrt(np.pi / 2)


def test_medoids_handle_extreme_coordinates_without_overflow(spark):
    points = [(1.7e308, 1e308)] * 3 + [
        (-1.7e308, 0.0),
        (0.0, 0.0),
        (1.0, 0.0),
        (3.0, 0.0),
    ]
    incidents_df = table(
        spark, "incidents", [{"district": "A", "x": x, "y": y} for x, y in points]
    )
    centres = collect_sorted_tuples(
        k_medoids(incidents_df, ["district"]), "x", "n", "mean_distance"
    )
    expected_distance = pytest.approx(3 / 7)
    assert centres == [
        (-1.7e308, 1, expected_distance),
        (1, 3, expected_distance),
        (1.7e308, 3, expected_distance),
    ]


def test_priority_sampling_applies_limit_before_shuffle(spark):
    points_df = spark.range(2000).withColumns(
        {"group": F.col("id") % 2, "sample": F.col("id") % 3}
    )
    assert ", 1000, Partial" in get_executed_plan(
        priority_samples(points_df, F.col("id"), 1000, "seed")
    )
    with pytest.raises(ValueError, match="fewer than 1000"):
        k_medoids(points_df, ["group"], sample_size=1000)
