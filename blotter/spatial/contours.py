"""Density contours: marching squares as column expressions, then ring and polygon assembly."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from blotter.cluster import get_default_parallelism, ship_library
from blotter.functions.levels import array_literal
from blotter.spatial.density import Grid

# Cell corners as (i, j) offsets, in anticlockwise order. Edge k + 1 runs from corner k to the next,
# so the edges are 1 south, 2 east, 3 north and 4 west.
_CORNERS = {"sw": (0, 0), "se": (1, 0), "ne": (1, 1), "nw": (0, 1)}

# Edge endpoints in increasing index order, so adjacent cells interpolate the same crossing.
_EDGES = {1: ("sw", "se"), 2: ("se", "ne"), 3: ("nw", "ne"), 4: ("sw", "nw")}

_POLYGON_SCHEMA = pa.schema(
    {
        "polygon_no": pa.int32(),
        "holes": pa.int32(),
        "vertices": pa.int32(),
        "area": pa.float64(),
        "geometry": pa.string(),
    }
)

# Decimal places in output coordinates, giving roughly centimetre precision.
_COORDINATE_DECIMALS = 7


def _marching_squares_segments(case: int) -> list[dict[str, int]]:
    """Return a cell's segments for `case`, a bitmask of the corners at or above the level.

    Each run of adjacent high corners is bounded by one segment, directed with the run on its left.
    """
    is_high = [bool(case >> corner & 1) for corner in range(4)]
    segments = []
    for run_end in (
        corner
        for corner in range(4)
        if is_high[corner] and not is_high[(corner + 1) % 4]
    ):
        prev_low = next(
            corner for corner in range(run_end, run_end - 4, -1) if not is_high[corner]
        )
        segments.append({"start_edge": run_end + 1, "end_edge": prev_low % 4 + 1})
    return segments


def _directed_segments(strips: DataFrame, by: Sequence[str], levels: int) -> DataFrame:
    """Return the directed contour segments, from `start` to `end`, for each level and cell.

    Each endpoint is a struct of the cell `edge` it crosses and its fractional grid indices `i`, `j`.
    """
    map_window = Window.partitionBy(*by)
    strip_pairs = strips.select(
        *by,
        "i",
        F.col("densities").alias("west"),
        F.lead("densities").over(map_window.orderBy("i")).alias("east"),
        F.max(F.array_max("densities")).over(map_window).alias("peak"),
    ).where(F.col("east").isNotNull())
    j, level = F.col("j"), F.col("level")
    corners = {
        name: F.col("east" if di else "west")[j + dj]
        for name, (di, dj) in _CORNERS.items()
    }
    case = sum(
        (F.col(name) >= level).cast("int") * 2**bit for bit, name in enumerate(_CORNERS)
    )
    segments_by_case = array_literal(
        [_marching_squares_segments(bits) for bits in range(16)],
        "array<struct<start_edge: int, end_edge: int>>",
    )

    def interpolate_crossing(edge: Column) -> Column:
        branches = []
        for edge_no, (from_corner, to_corner) in _EDGES.items():
            fraction = (level - F.col(from_corner)) / (
                F.col(to_corner) - F.col(from_corner)
            )
            coordinates = [
                (F.col(axis) + start + fraction * (end - start)).alias(axis)
                for axis, start, end in zip(
                    "ij", _CORNERS[from_corner], _CORNERS[to_corner]
                )
            ]
            branches.append(
                F.when(edge == edge_no, F.struct(edge.alias("edge"), *coordinates))
            )
        return F.coalesce(*branches)

    return (
        strip_pairs.withColumn("j", F.explode(F.sequence(F.lit(0), F.size("west") - 2)))
        .select(
            *by,
            "i",
            "j",
            "peak",
            *[value.alias(name) for name, value in corners.items()],
        )
        .where(F.greatest(*_CORNERS) >= F.col("peak") / (levels + 1))
        .withColumn("level_no", F.explode(F.sequence(F.lit(1), F.lit(levels))))
        .withColumn("level", F.col("level_no") * F.col("peak") / (levels + 1))
        .select("*", F.inline(segments_by_case[case]))
        .select(
            *by,
            "level_no",
            "level",
            "i",
            "j",
            interpolate_crossing(F.col("start_edge")).alias("start"),
            interpolate_crossing(F.col("end_edge")).alias("end"),
        )
    )


def contour_segments(
    strips: DataFrame, by: Sequence[str], grid: Grid, levels: int = 9
) -> DataFrame:
    """Return per-cell contour segments at `levels` evenly spaced levels below each map's peak.

    A segment runs from (x1, y1) on `from_edge` to (x2, y2) on the higher-numbered `to_edge`.
    """
    from_point = F.least("start", "end")
    to_point = F.greatest("start", "end")
    return _directed_segments(strips, by, levels).select(
        *by,
        "level_no",
        "level",
        "i",
        "j",
        from_point["edge"].alias("from_edge"),
        to_point["edge"].alias("to_edge"),
        grid.x_at(from_point["i"]).alias("x1"),
        grid.y_at(from_point["j"]).alias("y1"),
        grid.x_at(to_point["i"]).alias("x2"),
        grid.y_at(to_point["j"]).alias("y2"),
    )


def level_summary(
    strips: DataFrame, segments: DataFrame, by: Sequence[str], levels: int = 9
) -> DataFrame:
    """Return `n_high` (nodes at or above the level) and `line_length` per map and contour level."""
    peak = F.max(F.array_max("densities")).over(Window.partitionBy(*by))
    high_count = F.size(
        F.filter("densities", lambda density: density >= F.col("level"))
    )
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    lengths = segments.groupBy(*by, "level_no").agg(F.sum(length).alias("line_length"))
    return (
        strips.withColumn("peak", peak)
        .withColumn("level_no", F.explode(F.sequence(F.lit(1), F.lit(levels))))
        .withColumn("level", F.col("level_no") * F.col("peak") / (levels + 1))
        .groupBy(*by, "level_no", "level")
        .agg(F.sum(high_count).alias("n_high"))
        .join(lengths, [*by, "level_no"], "left")
        .fillna(0.0, ["line_length"])
    )


def contour_polygons(
    strips: DataFrame, by: Sequence[str], grid: Grid, levels: int = 9
) -> DataFrame:
    """Return the regions at or above each contour level as GeoJSON polygons with holes.

    Regions that reach the grid boundary are closed along it. Polygons are numbered by descending
    area. Each map and level is assembled in a single task; the grid size bounds its segment count.
    """
    ship_library(strips.sparkSession)
    padded_size = grid.nodes + 2

    def edge_id(endpoint_col: str) -> Column:
        """Return an edge id that is the same in both cells sharing the edge."""
        edge = F.col(endpoint_col)["edge"]
        i = F.col("i") + (edge == 2).cast("int")
        j = F.col("j") + (edge == 3).cast("int")
        return (i.cast("long") * padded_size + j) * 2 + edge % 2

    def unpad_and_clamp(index: Column) -> Column:
        return F.least(F.greatest(index - 1, F.lit(0)), F.lit(grid.nodes - 1))

    keys = [*by, "level_no", "level"]
    links = _directed_segments(_pad_with_zeros(strips, by, grid), by, levels).select(
        *keys,
        edge_id("start").alias("edge"),
        edge_id("end").alias("next_edge"),
        grid.x_at(unpad_and_clamp(F.col("start.i"))).alias("x"),
        grid.y_at(unpad_and_clamp(F.col("start.j"))).alias("y"),
    )
    schema = StructType(
        [*links.select(*keys).schema, *from_arrow_schema(_POLYGON_SCHEMA)]
    )

    def build_polygons(group: pa.Table) -> pa.Table:
        polygons = pa.Table.from_pylist(
            list(_assemble_polygons(list(_trace_rings(group)))), _POLYGON_SCHEMA
        )
        key_table = group.select(keys).take(np.zeros(len(polygons), int))
        return pa.table(
            [*key_table.columns, *polygons.columns], [*keys, *_POLYGON_SCHEMA.names]
        )

    return (
        links.repartition(get_default_parallelism(links), *keys)
        .groupBy(*keys)
        .applyInArrow(build_polygons, schema)
    )


def _pad_with_zeros(strips: DataFrame, by: Sequence[str], grid: Grid) -> DataFrame:
    """Pad each map with a border of zeros so that every contour closes. Indices increase by 1."""
    i, zero = F.col("i"), F.array(F.lit(0.0))
    border = F.array_repeat(F.lit(0.0), grid.nodes + 2)
    padded_indices = F.sequence(
        i + (i > 0).cast("int"), i + 1 + (i == grid.nodes - 1).cast("int")
    )
    padded_values = F.when(
        i.between(1, grid.nodes), F.concat(zero, "densities", zero)
    ).otherwise(border)
    exploded_df = strips.select(*by, F.explode(padded_indices).alias("i"), "densities")
    return exploded_df.withColumn("densities", padded_values)


def _trace_rings(links: pa.Table) -> Iterator[np.ndarray]:
    """Follow `edge` to `next_edge` links and yield closed rings (last vertex equals first)."""
    links = links.sort_by("edge")
    successors = np.searchsorted(links["edge"], links["next_edge"]).tolist()
    vertices = np.column_stack([links["x"], links["y"]])
    for start in range(len(successors)):
        path, current = [], start
        while successors[current] is not None:
            path.append(current)
            successors[current], current = None, successors[current]
        if path:
            ring = vertices[[*path, start]]
            yield ring[np.append(True, np.diff(ring, axis=0).any(axis=1))]


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    (x1, y1), (x2, y2) = (ring[:-1] - point).T, (ring[1:] - point).T
    crosses_ray = ((y1 > 0) != (y2 > 0)) & ((x1 * y2 - x2 * y1 > 0) == (y2 > y1))
    return bool(crosses_ray.sum() % 2)


def _assemble_polygons(rings: list[np.ndarray]) -> Iterator[dict]:
    """Assign each hole (clockwise) to the smallest exterior ring (anticlockwise) containing it."""
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        next(
            (polygon for polygon in polygons if _contains_point(polygon[0], hole[0])),
            [],
        ).append(hole)
    areas = [sum(map(_signed_area, polygon)) for polygon in polygons]
    for polygon_no, index in enumerate(
        np.argsort(np.negative(areas), kind="stable"), 1
    ):
        coordinates = [
            ring.round(_COORDINATE_DECIMALS).tolist() for ring in polygons[index]
        ]
        geometry = {"type": "Polygon", "coordinates": coordinates}
        yield {
            "polygon_no": polygon_no,
            "holes": len(coordinates) - 1,
            "vertices": sum(len(ring) - 1 for ring in coordinates),
            "area": areas[index],
            "geometry": json.dumps(geometry, separators=(",", ":")),
        }


def to_geojson_features(polygons: DataFrame) -> DataFrame:
    """Format each polygon as a single-line GeoJSON feature, with other columns as properties."""
    properties = F.to_json(
        F.struct(*[name for name in polygons.columns if name != "geometry"])
    )
    template = '{"type":"Feature","properties":%s,"geometry":%s}'
    return polygons.select(
        F.format_string(template, properties, "geometry").alias("feature")
    )
