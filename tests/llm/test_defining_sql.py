from __future__ import annotations

import duckdb
import pytest

from blotter.llm import queries
from blotter.llm.corpus import TABLES
from tests.tables import assert_same_rows


@pytest.mark.parametrize(
    "name", ["exact_duplicate_groups", "url_verdicts", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(queries.get_reference_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)
