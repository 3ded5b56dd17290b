"""Aggregations by patrol context: district, day part, month and ten-day period, over all years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import day_decade, day_part
from blotter.operators.counts import get_most_frequent, count_by
from blotter.operators.selection import filter_not_null

CONTEXT_COLUMNS = ("district", "day_part", "month", "day_decade")


def with_context_columns(incidents: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return incidents.withColumns(
        {"day_part": day_part(ts), "month": F.month(ts), "day_decade": day_decade(ts)}
    )


def context_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per context as `n`, skipping rows with a null district or timestamp."""
    return count_by(
        with_context_columns(filter_not_null(incidents, "district", "ts")),
        *CONTEXT_COLUMNS,
    )


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per category, context and calendar date."""
    valid_df = with_context_columns(
        filter_not_null(incidents, "category", "district", "ts")
    )
    date = F.col("ts").cast("date").alias("incident_date")
    return count_by(
        valid_df, "category", "district", "day_part", date, "month", "day_decade"
    )


def dominant_categories(incidents: DataFrame) -> DataFrame:
    """Return each context's category with the top daily count, plus `peak_count` and `peak_date`."""
    peaks = get_most_frequent(
        daily_counts(incidents), CONTEXT_COLUMNS, "category", "incident_date"
    )
    return peaks.select(
        *CONTEXT_COLUMNS,
        "category",
        F.col("n").alias("peak_count"),
        F.col("incident_date").alias("peak_date"),
    )
