"""Frequencies: rankings, Pareto shares, facets and cross-tabulations.

A `counts` argument is a pre-aggregated DataFrame with a row count column `n`. A job builds that
aggregate in a single pass over the incidents, and all downstream operators work on it.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.cluster import collect_bounded, create_small_df
from blotter.functions.levels import array_literal
from blotter.operators.ranking import with_running_totals

POOLED_SCOPE = "ALL"

MAX_CROSSTAB_COLUMNS = 10_000


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def roll_up_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll counts up to fewer keys."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def with_pareto_stats(
    counts: DataFrame, key: str, by: Sequence[str] = (), few: int = 0
) -> DataFrame:
    """Add `rank` (by descending n, then `key`), `share` and `cumulative_share` within groups.

    If `counts` has at most `few` rows, it is ranked in one task instead of being range-partitioned.
    """
    order = [F.desc("n"), F.asc(key)]
    sums = {"rank": F.lit(1), "covered": F.col("n")}
    if few and len(head_rows := counts.take(few + 1)) <= few:
        window = Window.partitionBy(*by)
        running_totals = {
            name: F.sum(expr).over(window.orderBy(*order))
            for name, expr in sums.items()
        }
        small_df = create_small_df(
            counts.sparkSession, head_rows, counts.schema
        ).coalesce(1)
        ranked = small_df.withColumns(
            running_totals | {"covered_total": F.sum("n").over(window)}
        )
    else:
        ranked = with_running_totals(counts, order, sums, by)
    return ranked.select(
        *counts.columns,
        "rank",
        (F.col("n") / F.col("covered_total")).alias("share"),
        (F.col("covered") / F.col("covered_total")).alias("cumulative_share"),
    )


def top_categories(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` categories by count, with `n` and `category_rank`; break ties by name."""
    order = [F.desc("n"), F.asc("category")]
    totals = roll_up_counts(counts.filter(F.col("category").isNotNull()), "category")
    rank = F.row_number().over(Window.orderBy(*order))
    return totals.orderBy(*order).limit(top_n).withColumn("category_rank", rank)


def filter_by_category_rank(
    df: DataFrame, counts: DataFrame, ranks: Iterable[int]
) -> DataFrame:
    """Keep rows whose category has one of the given ranks in `counts`, adding `category_rank`."""
    ranks = list(ranks)
    top = top_categories(counts, max(ranks, default=0))
    selected = top.filter(F.col("category_rank").isin(ranks)).drop("n")
    return df.join(F.broadcast(selected), "category")


def filter_top_categories(counts: DataFrame, top_n: int) -> DataFrame:
    """Filter `counts` to the `top_n` most frequent categories."""
    return filter_by_category_rank(counts, counts, range(1, top_n + 1)).drop(
        "category_rank"
    )


def get_most_frequent(
    counts: DataFrame, by: Sequence[str], *value_columns: str
) -> DataFrame:
    """Return each group's row with the largest `n`; ties go to the smallest `value_columns`."""
    best = F.min(F.struct((-F.col("n")).alias("minus_n"), *value_columns)).alias("best")
    max_count = (-F.col("best.minus_n")).alias("n")
    return (
        counts.groupBy(*by)
        .agg(best)
        .select(*by, *[f"best.{name}" for name in value_columns], max_count)
    )


def explode_facets(df: DataFrame, periods: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per facet with a non-null period, adding `facet` and `period`."""
    facets = [
        F.struct(F.lit(facet).alias("facet"), period.alias("period"))
        for facet, period in periods.items()
    ]
    return df.select("*", F.inline(F.array(*facets))).filter(
        F.col("period").isNotNull()
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into two, with `scope` set to `POOLED_SCOPE` and to the row's category."""
    return df.withColumn("scope", F.explode(F.array(F.lit(POOLED_SCOPE), "category")))


def facet_counts(
    counts: DataFrame, facets: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts over several named grouping sets; columns outside a `facet` are null.

    A row with a null value is excluded only from the facets that group by that column.
    """
    columns = list(
        dict.fromkeys(column for facet_cols in facets.values() for column in facet_cols)
    )

    def matches_facet(facet_cols: Sequence[str]) -> Column:
        conditions = [
            F.col(c).isNotNull() if c in facet_cols else F.grouping(c) == 1
            for c in columns
        ]
        return reduce(operator.and_, conditions, F.lit(True))

    facet = F.coalesce(
        *[
            F.when(matches_facet(facet_cols), name)
            for name, facet_cols in facets.items()
        ]
    )
    return (
        counts.groupingSets(
            [[*by, *facet_cols] for facet_cols in facets.values()], *by, *columns
        )
        .agg(facet.alias("facet"), F.sum("n").alias("n"))
        .filter(F.col("facet").isNotNull())
        .select(*by, "facet", *columns, "n")
    )


def crosstab_levels(counts: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a cross-tabulation's pivot column."""
    values = counts.select(column).filter(F.col(column).isNotNull()).distinct()
    rows = collect_bounded(values, MAX_CROSSTAB_COLUMNS, f"values of {column}")
    return sorted(value for (value,) in rows)


def wide_crosstab(
    counts: DataFrame, row: str, column: str, levels: Sequence
) -> DataFrame:
    """Pivot to one row per value of `row` and one column per level, filling missing pairs with 0."""
    wide = counts.groupBy(row).pivot(column, list(levels)).sum("n")
    return wide.fillna(0, wide.columns[1:])


def melt_crosstab(
    wide: DataFrame, column: str, levels: Sequence, level_type: str = "int"
) -> DataFrame:
    """Unpivot a `wide_crosstab` result to its first column, `column` and `n`, keeping zeros."""
    cells = F.array(*[wide[index + 1] for index in range(len(levels))]).cast(
        "array<long>"
    )
    counts_by_level = F.map_from_arrays(array_literal(levels, level_type), cells)
    return wide.select(wide[0], F.explode(counts_by_level).alias(column, "n"))
