"""Filter, categorize and union incidents. Filters use plain predicates to allow pushdown."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numeric import is_finite


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("category").isNotNull())


def filter_finite_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows where both coordinates are finite."""
    return df.filter(is_finite(F.col("x")) & is_finite(F.col("y")))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_categories(df: DataFrame, categories: str | Iterable[str]) -> DataFrame:
    category_names = [categories] if isinstance(categories, str) else list(categories)
    return df.filter(F.col("category").isin(category_names))


def exclude_categories(
    df: DataFrame, categories: Iterable[str], keep_null: bool = False
) -> DataFrame:
    category = F.col("category")
    is_included = category.isNotNull() & ~category.isin(list(categories))
    return df.filter(is_included | category.isNull() if keep_null else is_included)


def filter_map_window(
    df: DataFrame, x_range: tuple[float, float], y_range: tuple[float, float]
) -> DataFrame:
    """Keep points or grid nodes inside a bounding box, bounds included."""
    return df.filter(F.col("x").between(*x_range) & F.col("y").between(*y_range))


def with_taxonomy(
    df: DataFrame, taxonomy: DataFrame, group_col: str, default: str
) -> DataFrame:
    """Add `group_col` from a lookup table with one row per category, falling back to `default`."""
    joined = df.join(taxonomy.select("category", group_col), "category", "left")
    return joined.withColumn(group_col, F.coalesce(group_col, F.lit(default)))


def union_incident_sources(
    labelled_df: DataFrame, unlabelled_df: DataFrame
) -> DataFrame:
    """Union labelled and unlabelled incidents. Their ids can collide, so `source` is part of the key."""
    return labelled_df.select(F.lit("labelled").alias("source"), "*").unionByName(
        unlabelled_df.select(F.lit("unlabelled").alias("source"), "*"),
        allowMissingColumns=True,
    )
