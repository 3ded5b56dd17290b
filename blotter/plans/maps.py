"""Jobs that build map layers: points, cluster centres, densities, contours and hotspots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import materialize, run_concurrently
from blotter.functions.calendar import weekday_number
from blotter.operators.counts import (
    POOLED_SCOPE,
    filter_by_category_rank,
    count_by,
    explode_facets,
    explode_scopes,
)
from blotter.operators.joins import lookup_join
from blotter.operators.quantiles import approximate_quartiles, unpivot_values
from blotter.operators.sampling import DEFAULT_SEED, sample_rows
from blotter.operators.selection import (
    filter_categories,
    labelled,
    filter_finite_coordinates,
)
from blotter.operators.summaries import histograms
from blotter.plans.categories import (
    DEFAULT_CATEGORIES,
    CATEGORIES_BY_COLLAR,
    VIOLENT_CATEGORIES,
    load_collar_taxonomy,
)
from blotter.sources.inputs import Inputs, load
from blotter.sources.outputs import Output, resolve_output_folder
from blotter.spatial import contours, density
from blotter.spatial.density import Grid
from blotter.spatial.medoids import k_medoids
from blotter.spatial.regions import cell_profiles, find_hotspot_regions

FINE_GRID = Grid(200)
COARSE_GRID = Grid(100)

# Densities below this threshold are stored as zero.
DENSITY_FLOOR = 1e-6

# The top twelve categories, excluding the catch-all category at rank 2.
MAPPED_RANKS = (1, *range(3, 14))

_SCOPE_KEY = ["scope"]
_ATLAS_KEY = ["scope", "facet", "period"]


def top_categories_map_points(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    ranks: Sequence[int] = MAPPED_RANKS,
) -> DataFrame:
    """Write the point layer for the most frequent categories."""
    out = resolve_output_folder(spark, output)
    incidents = load(spark, inputs, "incidents", rejects=out)
    points = filter_by_category_rank(
        filter_finite_coordinates(incidents), count_by(incidents, "category"), ranks
    )
    layer = points.select("id", "category", "category_rank", "x", "y")
    return out.write("top_category_points", layer)


def chosen_categories_map_points(
    spark: SparkSession, inputs: Inputs, categories: Sequence[str] = DEFAULT_CATEGORIES
) -> DataFrame:
    """Return the point layer for the given categories."""
    incidents = filter_categories(load(spark, inputs, "incidents"), categories)
    return filter_finite_coordinates(incidents).select("id", "category", "x", "y")


def map_point_sample(
    spark: SparkSession, inputs: Inputs, size: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a fixed-size random sample of incidents for an overview map."""
    incidents = load(spark, inputs, "incidents").select(
        "id", "ts", "category", "x", "y"
    )
    return sample_rows(incidents, size, seed)


def coordinate_histograms(
    spark: SparkSession,
    inputs: Inputs,
    bins: int = 30,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Compute marginal histograms of longitude and latitude, optionally filtered by category."""
    incidents = _filter_optional_categories(
        load(spark, inputs, "incidents"), categories
    )
    return histograms(filter_finite_coordinates(incidents), ["x", "y"], bins)


def approx_coordinate_quartiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate coordinate quartiles per category in one pass, with relative rank error 1/5,000."""
    points = filter_finite_coordinates(labelled(load(spark, inputs, "incidents")))
    values = unpivot_values(
        points, {"x": F.col("x"), "y": F.col("y")}, "axis", ["category"]
    )
    return approximate_quartiles(values, ["category", "axis"])


def grid_cell_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the incident count, top category and peak hour for each grid cell."""
    return cell_profiles(load(spark, inputs, "incidents"))


def collar_medoid_centres(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    k: int = 3,
    samples: int = 5,
    sample_size: int = 400,
) -> DataFrame:
    """Find representative locations of white-collar and blue-collar offences using k-medoids."""
    out = resolve_output_folder(spark, output)
    taxonomy = load_collar_taxonomy(spark, inputs).filter(
        F.col("collar").isin(*CATEGORIES_BY_COLLAR)
    )
    incidents = filter_finite_coordinates(load(spark, inputs, "incidents", rejects=out))
    with_collar = lookup_join(
        incidents.select("id", "category", "x", "y"), taxonomy, ["category"], "inner"
    )
    points = out.write("collar_points", with_collar, ["collar"])
    medoids = k_medoids(points, ["collar"], k, samples, sample_size)
    centres = medoids.withColumnRenamed("group_rows", "collar_rows")
    return out.write("collar_centres", centres, ["collar"])


def violent_density_surfaces(
    spark: SparkSession,
    inputs: Inputs,
    categories: Sequence[str] = VIOLENT_CATEGORIES,
    grid: Grid = FINE_GRID,
) -> DataFrame:
    """Estimate the density of violent offences on the zoomed map, pooled and per category."""
    violent_incidents = filter_categories(load(spark, inputs, "incidents"), categories)
    points = explode_scopes(density.distinct_points(violent_incidents, ["category"]))
    return density.grid_nodes(
        density.density_maps(points, _SCOPE_KEY, grid), grid, DENSITY_FLOOR
    )


def violent_density_atlas(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    categories: Sequence[str] = VIOLENT_CATEGORIES,
    grid: Grid = FINE_GRID,
) -> DataFrame:
    """Write density maps of violent offences by weekday, hour and month, and return an index.

    Each map has its own bandwidths and is normalized to unit mass. The index lists each map's
    size, peak density and mass within the grid bounds.
    """
    out = resolve_output_folder(spark, output)
    atlas_points = _build_atlas_points(
        load(spark, inputs, "incidents", rejects=out), categories
    )
    bandwidths = density.estimate_bandwidths(atlas_points, _ATLAS_KEY)
    strips = materialize(
        density.density_strips(atlas_points, bandwidths, _ATLAS_KEY, grid)
    )
    nodes = density.grid_nodes(strips, grid, DENSITY_FLOOR)
    out.write("density_atlas", nodes, ["scope", "facet"])
    peaks = density.map_peaks(strips, _ATLAS_KEY, grid, DENSITY_FLOOR)
    return bandwidths.drop("points").join(peaks, _ATLAS_KEY, "left")


def approx_density_surface(
    spark: SparkSession, inputs: Inputs, grid: Grid = COARSE_GRID
) -> DataFrame:
    """Approximate the density of all incidents to plotting accuracy by merging nearby points."""
    points = _pooled_points(load(spark, inputs, "incidents"))
    bandwidths = density.estimate_bandwidths(points, _SCOPE_KEY)
    merged = density.merge_nearby_points(points, bandwidths, _SCOPE_KEY)
    strips = density.density_strips(merged, bandwidths, _SCOPE_KEY, grid)
    return density.grid_nodes(strips, grid).drop(*_SCOPE_KEY)


def density_contour_segments(
    spark: SparkSession,
    inputs: Inputs,
    levels: int = 9,
    grid: Grid = COARSE_GRID,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Compute density contour segments that outline hotspots, optionally filtered by category."""
    points = _pooled_points(
        _filter_optional_categories(load(spark, inputs, "incidents"), categories)
    )
    strips = density.density_maps(points, _SCOPE_KEY, grid)
    return contours.contour_segments(strips, _SCOPE_KEY, grid, levels).drop(*_SCOPE_KEY)


def chosen_categories_map_report(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    levels: int = 9,
    bins: int = 30,
    grid: Grid = COARSE_GRID,
) -> DataFrame:
    """Write the points, density contours and marginal histograms for the given categories.

    Returns one row per layer and step. `x` and `y` rows hold a bin's lower edge and count.
    `contour` rows hold a level, the number of grid nodes at or above it and its total line length.
    """
    out = resolve_output_folder(spark, output)
    incidents = filter_finite_coordinates(
        filter_categories(load(spark, inputs, "incidents", rejects=out), categories)
    )
    points = out.write("points", incidents.select("id", "category", "x", "y"))

    def write_histograms() -> DataFrame:
        bin_counts = out.write(
            "histograms", histograms(points, ["x", "y"], bins).coalesce(1)
        )
        return bin_counts.select(
            "axis", "bin_no", "lower_edge", "n", F.lit(None).cast("double")
        )

    def write_contours() -> DataFrame:
        strips = materialize(
            density.density_maps(_pooled_points(points), _SCOPE_KEY, grid)
        )
        segments = out.write(
            "contours", contours.contour_segments(strips, _SCOPE_KEY, grid, levels)
        )
        summary = contours.level_summary(strips, segments, _SCOPE_KEY, levels)
        return summary.select(
            F.lit("contour"), "level_no", "level", "n_high", "line_length"
        )

    histogram_summary, contour_summary = run_concurrently(
        spark, [write_histograms, write_contours]
    )
    return histogram_summary.union(contour_summary).toDF(
        "layer", "step_no", "threshold", "n", "line_length"
    )


def hotspot_polygons(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    categories: Sequence[str] = VIOLENT_CATEGORIES,
    levels: int = 9,
    grid: Grid = FINE_GRID,
) -> DataFrame:
    """Build contour polygons for each violent-offence map and write them as a GeoJSON layer."""
    out = resolve_output_folder(spark, output)
    atlas_points = _build_atlas_points(
        load(spark, inputs, "incidents", rejects=out), categories
    )
    strips = density.density_maps(atlas_points, _ATLAS_KEY, grid)
    contour_polygons = contours.contour_polygons(strips, _ATLAS_KEY, grid, levels)
    polygons = out.write("hotspot_polygons", contour_polygons)
    with out.publishing("hotspot_layer") as path:
        contours.to_geojson_features(polygons).write.text(path)
    return polygons


def hotspot_regions(
    spark: SparkSession,
    inputs: Inputs,
    categories: Sequence[str] = VIOLENT_CATEGORIES,
    grid: Grid = FINE_GRID,
) -> DataFrame:
    """Return each violent-offence hotspot region with its extent, peak and incident count."""
    points = _pooled_points(
        filter_categories(load(spark, inputs, "incidents"), categories)
    )
    nodes = density.grid_nodes(density.density_maps(points, _SCOPE_KEY, grid), grid)
    return find_hotspot_regions(nodes, points, _SCOPE_KEY, grid).drop(*_SCOPE_KEY)


def _filter_optional_categories(
    incidents: DataFrame, categories: Sequence[str] | None
) -> DataFrame:
    return incidents if categories is None else filter_categories(incidents, categories)


def _pooled_points(incidents: DataFrame) -> DataFrame:
    # Constant folding would drop a literal from the join keys, turning hash joins into nested loops.
    return density.distinct_points(incidents).withColumn(
        "scope", F.explode(F.array(F.lit(POOLED_SCOPE)))
    )


def _build_atlas_points(incidents: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Aggregate incidents into distinct points first, then explode them by facet and scope."""
    periods = {
        "weekday": weekday_number(F.col("day_of_week")),
        "hour": F.hour("ts"),
        "month": F.month("ts"),
    }
    with_periods = filter_categories(incidents, categories).withColumns(periods)
    points = density.distinct_points(with_periods, ["category", *periods])
    return explode_scopes(
        explode_facets(points, {"none": F.lit(0)} | {p: F.col(p) for p in periods})
    )
