"""Helpers for building and comparing small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.cluster import create_small_df
from blotter.sources.schemas import TABLE_SCHEMAS


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table from partial rows. Missing columns are null; ids default to 1, 2, ..."""
    schema = TABLE_SCHEMAS[name]
    full_rows = [
        [{"id": row_id, **row}.get(c) for c in schema]
        for row_id, row in enumerate(rows, 1)
    ]
    return create_small_df(
        spark, full_rows, ", ".join(f"{c} {dtype}" for c, dtype in schema.items())
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def frame(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_columns or ["id"]), ignore_index=True)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_format_arrow_type(c.type) for c in actual.columns] == [
        _format_arrow_type(c.type) for c in expected.columns
    ]
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-8, 1e-9, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def _format_arrow_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
