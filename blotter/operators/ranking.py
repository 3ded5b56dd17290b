"""Ranks, running totals and order statistics for groups that are too large for one task.

A plain window sorts each group in a single task. These operators split the sort order into
ranges of bounded size, process each range independently, and add offsets from a small table of
per-range totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.cluster import materialize
from blotter.operators.joins import lookup_join


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition on `order_by` and add `_range`, the partition id, non-decreasing in that order."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, by: Sequence[str]
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `turn`.

    `order_by` must have no ties. Up to the session's window group limit threshold, Spark applies
    the limit per partition before the shuffle. Above it, a window would send each whole group to
    one task, so rows are ranked by range partition instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "turn", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked = with_running_totals(df, order_by, {"turn": F.lit(1)}, by)
    return ranked.filter(F.col("turn") <= limit).select(
        *df.columns, F.col("turn").cast("int")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each entry of `sums`, add its per-group running total `<name>` and total `<name>_total`."""
    partitioned = with_range_partition_id(df, [*by, *order_by]).withColumn(
        "_slice", F.struct("_range", *by)
    )
    totals = partitioned.groupBy("_slice").agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    group_window = Window.partitionBy(*[f"_slice.{key}" for key in by])
    cumulative_window = group_window.orderBy("_slice._range")
    offsets = totals.select(
        "_slice",
        *[
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"_{name}_before")
            for name in sums
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
    )
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {f"_{name}": F.sum(expr).over(slice_window) for name, expr in sums.items()}
        )
        .join(offsets, "_slice")
        .select(
            *df.columns,
            *[
                (F.col(f"_{name}_before") + F.col(f"_{name}")).alias(name)
                for name in sums
            ],
            *[f"{name}_total" for name in sums],
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by `order_by`, using a single range shuffle."""
    return with_sequential_index(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), output_col
    )


def with_sequential_index(df: DataFrame, output_col: str) -> DataFrame:
    """Materialize `df` and add a 1-based index in its current row order, without shuffling it.

    `monotonically_increasing_id` is consecutive within a partition, so only one offset per
    partition has to be computed from the partition sizes and broadcast.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(id_cols))
    partition_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("n"), F.max(output_col).alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("_range")) - F.col("last")
    offsets = F.broadcast(partition_stats.select("_range", offset.alias("_shift")))
    row_number = (F.col(output_col) + F.col("_shift")).alias(output_col)
    return indexed.join(offsets, "_range").select(*df.columns, row_number)


def values_at_ranks(
    df: DataFrame,
    by: Sequence[str],
    ranks_fn: Callable[[Column], Column],
    merge_equal: bool = False,
) -> DataFrame:
    """Find the values at the given ranks of each group without sorting the whole group.

    `df` has the columns `by`, `value`, a row count `n` and `_range`, which must be non-decreasing
    in `value` within a group. `ranks_fn` maps a group's size to an array of 1-based ranks.
    Per-range row counts identify the ranges that contain those ranks, and only those are sorted.
    Set `merge_equal` to pre-aggregate duplicate values when many rows may share one.

    Returns `by`, `n` (the group size) and `picks`, a map from each rank's index in the array to
    the value at that rank. Out-of-range ranks have no entry.
    """
    keyed = df.select(F.struct(*by).alias("_group"), "_range", "value", "n")
    group_window = Window.partitionBy("_group")
    range_stats = (
        keyed.groupBy("_group", "_range")
        .agg(F.sum("n").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("_range")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )
    target_ranges = (
        range_stats.select(
            "*", F.posexplode(ranks_fn(F.col("total"))).alias("index", "rank")
        )
        .withColumn("rank", F.col("rank") - F.col("before"))
        .filter(F.col("rank").between(1, F.col("size")))
        .groupBy("_group", "_range", "total")
        .agg(F.collect_list(F.struct("index", "rank")).alias("wanted"))
    )
    range_window = Window.partitionBy("_group", "_range").orderBy("value")
    cumulative_count = F.sum("n").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = lookup_join(keyed, target_ranges, ["_group", "_range"], "inner")
    if merge_equal:
        candidates = candidates.groupBy(*candidates.drop("n").columns).agg(
            F.sum("n").alias("n")
        )
    return (
        candidates.withColumn("upto", cumulative_count)
        .select("_group", "total", "value", "n", "upto", F.inline("wanted"))
        .filter(F.col("rank").between(F.col("upto") - F.col("n") + 1, F.col("upto")))
        .groupBy("_group", F.col("total").alias("n"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("index", "value"))).alias(
                "picks"
            )
        )
        .select("_group.*", "n", "picks")
    )
