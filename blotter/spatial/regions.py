"""Hotspot detection via connected components of a density map, and per-grid-cell summaries."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cluster import materialize, ship_library
from blotter.features.enrichment import with_grid_cell
from blotter.functions.numeric import CELL_DEGREES
from blotter.operators.counts import get_most_frequent, count_by, roll_up_counts
from blotter.operators.selection import filter_not_null, filter_map_window
from blotter.spatial.density import Grid


def find_hotspot_regions(
    nodes: DataFrame,
    points: DataFrame,
    by: Sequence[str],
    grid: Grid,
    factor: float = 2.0,
) -> DataFrame:
    """Find the connected regions whose density exceeds `factor` times their group's mean.

    A region is identified by its smallest (i, j) node. Incidents are counted per nearest node in
    a distributed aggregation; only a group's hot nodes, bounded by the grid size, are shuffled to
    a single task for connected-component labelling.
    """
    ship_library(nodes.sparkSession)
    nearest_node = grid.nearest_node(F.col("x"), F.col("y"))
    node_counts = roll_up_counts(
        filter_map_window(points, grid.x_range, grid.y_range), *by, *nearest_node
    )
    hot_nodes = (
        nodes.withColumn("mean", F.avg("density").over(Window.partitionBy(*by)))
        .filter(F.col("density") > factor * F.col("mean"))
        .select(*by, "i", "j", "density")
        .join(node_counts, [*by, "i", "j"], "left")
    )
    labelled_schema = StructType(
        [*hot_nodes.schema, *StructType.fromDDL("first_i int, first_j int")]
    )
    return (
        hot_nodes.groupBy(*by)
        .applyInArrow(_label_connected_components, labelled_schema)
        .groupBy(*by, "first_i", "first_j")
        .agg(
            F.count("*").alias("nodes"),
            F.max("density").alias("peak_density"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_incidents"),
        )
    )


def _label_connected_components(hot: pa.Table) -> pa.Table:
    """Label each node with the smallest node of its component, using a 4-connected flood fill."""
    nodes = list(zip(hot["i"].to_pylist(), hot["j"].to_pylist()))
    labels = dict.fromkeys(nodes)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            i, j = node = stack.pop()
            if node in labels and labels[node] is None:
                labels[node] = start
                stack += [(i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)]
    for name, indices in zip(("first_i", "first_j"), zip(*labels.values())):
        hot = hot.append_column(name, pa.array(indices, pa.int32()))
    return hot


def cell_profiles(incidents: DataFrame, step: float = CELL_DEGREES) -> DataFrame:
    """Return each grid cell's incident count, top category and its share, and peak hour."""
    cell_key = ["cell_x", "cell_y"]
    gridded = with_grid_cell(filter_map_window(incidents, (-180, 180), (-90, 90)), step)
    counts = materialize(
        count_by(gridded, *cell_key, "category", F.hour("ts").alias("hour"))
    )

    def get_cell_mode(column: str) -> DataFrame:
        return get_most_frequent(
            roll_up_counts(filter_not_null(counts, column), *cell_key, column),
            cell_key,
            column,
        )

    return (
        roll_up_counts(counts, *cell_key)
        .join(
            get_cell_mode("category").withColumnRenamed("n", "top_n"), cell_key, "left"
        )
        .join(get_cell_mode("hour").drop("n"), cell_key, "left")
        .select(
            *cell_key,
            "n",
            F.col("category").alias("top_category"),
            (F.col("top_n") / F.col("n")).alias("top_share"),
            F.col("hour").alias("peak_hour"),
        )
    )
