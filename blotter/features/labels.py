"""Class discovery and label encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cluster import collect_bounded
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import with_global_row_number
from blotter.operators.selection import filter_not_null

# Bounded because a submission has one column per class.
MAX_CLASSES = 10_000


def collect_classes(df: DataFrame, label_col: str = "category") -> list[str]:
    """Collect the distinct non-null labels, sorted by code point."""
    rows = collect_bounded(
        filter_not_null(df, label_col).select(label_col).distinct(),
        MAX_CLASSES,
        "classes",
    )
    return sorted(name for (name,) in rows)


def with_label_codes(df: DataFrame, label_col: str = "category") -> DataFrame:
    """Add `label_code`, the label's 1-based index in sorted order, and the count `n_classes`."""
    codes_df = with_global_row_number(
        filter_not_null(df, label_col).select(label_col).distinct(),
        [label_col],
        "label_code",
    )
    return lookup_join(df, codes_df, [label_col]).select(
        *df.columns,
        F.col("label_code").cast("int"),
        F.lit(codes_df.count()).alias("n_classes"),
    )
