"""Quantiles and moments for groups of any size.

Spark's exact `percentile` keeps all of a group's distinct values in one aggregation buffer, and
the number of distinct coordinates grows with the data. These operators never collect a whole
group in one buffer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import materialize
from blotter.functions.levels import array_literal
from blotter.functions.numeric import safe_stddev, finite_or_null, to_single_precision
from blotter.operators.counts import count_by
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import (
    with_range_partition_id,
    values_at_ranks,
    with_running_totals,
)
from blotter.operators.selection import filter_not_null

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BRACKET_ACCURACY = 2_000


def unpivot_values(
    df: DataFrame,
    values: Mapping[str, Column],
    variable_col: str,
    id_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot `values` into rows of `id_cols`, the key as `variable_col` and a double `value`."""
    entries = [
        F.struct(F.lit(key).alias(variable_col), value.cast("double").alias("value"))
        for key, value in values.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*entries)))


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null `value` per group and range-partition the result."""
    return with_range_partition_id(
        count_by(filter_not_null(df, "value"), *by, "value"), [*by, "value"]
    )


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    merge_equal: bool = False,
) -> DataFrame:
    """Return `n` and exact `quantiles` for each group in the output of `value_counts`.

    Quantiles are linearly interpolated at position p * (n - 1).
    """
    probability_array = array_literal(probabilities, "double")

    def get_adjacent_ranks(n: Column) -> Column:
        return F.concat(
            F.transform(probability_array, lambda p: F.floor(p * (n - 1)) + 1),
            F.transform(probability_array, lambda p: F.ceil(p * (n - 1)) + 1),
        )

    def interpolate(p: Column, index: Column) -> Column:
        low = F.col("picks")[index]
        high = F.col("picks")[index + len(probabilities)]
        position = p * (F.col("n") - 1)
        return low + (position - F.floor(position)) * (high - low)

    order_stats = values_at_ranks(counts, by, get_adjacent_ranks, merge_equal)
    return order_stats.select(
        *by, "n", F.transform(probability_array, interpolate).alias("quantiles")
    )


def equal_frequency_quantiles(
    counts: DataFrame, by: Sequence[str], num_bins: int
) -> DataFrame:
    """Return one row per `quantile` that splits a group into `num_bins` equal-frequency bins.

    `counts` holds distinct values with their counts `n`. Quantiles are interpolated as in
    `exact_quantiles`. This scales to many bins because each value's own rank range determines
    which quantiles it contributes to.
    """
    ranked = with_running_totals(counts, ["value"], {"upto": F.col("n")}, by)
    prev_index = F.col("upto") - F.col("n") - 1
    next_index = F.col("upto")
    last_index = F.col("upto_total") - 1
    bins_per_rank = num_bins / F.greatest(last_index, F.lit(1))
    steps = F.sequence(
        F.floor(prev_index * bins_per_rank), F.ceil(next_index * bins_per_rank)
    )
    position = F.col("step") / num_bins * last_index
    weight = F.least(position - prev_index, next_index - position, F.lit(1.0))
    return (
        ranked.withColumn("step", F.explode(steps))
        .filter(F.col("step").between(1, num_bins - 1) & (weight > 0))
        .groupBy(*by, "step")
        .agg(F.sum(weight * F.col("value")).alias("quantile"))
    )


def describe_distribution(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics of `value` per group, in two scans with minimal shuffle.

    Returns `n_rows`, the non-null count `n`, minimum, q1, median, mean, q3, maximum and the sample
    standard deviation `sd` (null for a constant group). The first scan uses a quantile sketch to
    bracket each quartile narrowly. The second clamps values outside the brackets to the bracket
    bounds, which preserves the quartiles and leaves under 1% of the distinct values to rank.
    """
    value = F.col("value")
    margin = 3 / _BRACKET_ACCURACY
    keyed = df.select(F.struct(*by).alias("_key"), value)
    probabilities = [p + sign * margin for p in QUARTILES.values() for sign in (-1, 1)]
    summary = materialize(
        keyed.groupBy("_key").agg(
            F.count("*").alias("n_rows"),
            F.count(value).alias("n"),
            F.min(value).alias("minimum"),
            F.avg(value).alias("mean"),
            F.max(value).alias("maximum"),
            safe_stddev(value).alias("sd"),
            F.percentile_approx(value, probabilities, _BRACKET_ACCURACY).alias("ends"),
        )
    )
    bounds = [F.col("ends")[index] for index in range(len(probabilities))]
    # Don't clamp small groups: a bracket may not cover both ranks that a quartile lies between.
    clamped = F.when(value.isNull() | (F.col("n") < 2 * _BRACKET_ACCURACY), value)
    for low, high in reversed(list(batched(bounds, 2))):
        clamped = clamped.when(value >= low, F.least(value, high))
    bracketed = lookup_join(
        keyed, summary.select("_key", "n", "ends"), ["_key"], "inner"
    )
    counts = value_counts(
        bracketed.withColumn("value", clamped.otherwise(bounds[0])), ["_key"]
    )
    quartiles = exact_quantiles(counts, ["_key"], list(QUARTILES.values())).drop("n")
    return (
        summary.join(quartiles, "_key", "left")
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUARTILES)}
        )
        .select(
            "_key.*",
            "n_rows",
            "n",
            "minimum",
            "q1",
            "median",
            "mean",
            "q3",
            "maximum",
            "sd",
        )
    )


def weighted_spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact `n`, `q1`, `q3` and `sd` per group, weighting each finite `value` by `n`.

    Also returns the row count as `rows`. Values are bucketed by their single-precision rounding,
    which has bounded cardinality, and only the buckets around a quartile are sorted.
    """
    value, n = F.col("value"), F.col("n")
    bucketed = df.withColumn("_range", to_single_precision(value))
    quartiles = exact_quantiles(bucketed, by, [0.25, 0.75], merge_equal=True).drop("n")
    q1, q3 = (F.col("quantiles")[index] for index in range(2))
    # Shift by a quartile to avoid catastrophic cancellation when the mean is large.
    sum_of_squares = F.sum(n * (value - q1) ** 2) - F.sum(
        n * (value - q1)
    ) ** 2 / F.sum(n)
    sd = finite_or_null(F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)))
    aggregations = {
        "rows": F.count("*"),
        "n": F.sum(n),
        "q1": F.max(q1),
        "q3": F.max(q3),
        "sd": sd,
    }
    joined = lookup_join(df, quartiles, by, "inner")
    return joined.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )


def approximate_quartiles(
    df: DataFrame, by: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Estimate the quartiles of `value` in one pass, with a rank error of at most n / `accuracy`."""
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return df.groupBy(*by).agg(
        F.count("value").alias("n"),
        F.min("value").alias("minimum"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("maximum"),
    )
