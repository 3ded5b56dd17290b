"""Numeric expressions that safely handle nulls, NaN and infinities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side length of a map grid cell in degrees, roughly 500 metres.
CELL_DEGREES = 0.005


def is_finite(value: Column) -> Column:
    """Check that `value` is finite, using two comparisons to allow predicate pushdown.

    Spark orders NaN above infinity, so the upper bound also excludes NaN.
    """
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    return F.when(is_finite(value), value.cast("double")).otherwise(0.0)


def safe_stddev(value: Column) -> Column:
    """Aggregate to the sample standard deviation, or null for a constant column or on overflow."""
    return F.when(F.min(value) < F.max(value), finite_or_null(F.stddev_samp(value)))


def to_single_precision(value: Column) -> Column:
    """Round to about seven significant digits to bound cardinality as the row count grows."""
    return F.coalesce(finite_or_null(value.cast("float").cast("double")), value)


def cell_index(coordinate: Column, step: float = CELL_DEGREES) -> Column:
    """Return `coordinate / step` rounded half to even, or null if it does not fit in a bigint."""
    index = F.rint(coordinate / step)
    return F.when((index >= -(2.0**63)) & (index < 2.0**63), index.cast("long"))
