"""Tests that joining documents to decisions too large to broadcast matches a regular join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.llm.corpus import DocumentDecisions, to_keyed_rows
from blotter.operators import joins
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.tables import collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    return to_keyed_rows(
        documents(
            spark, [*((i, generate_text(i, 5)) for i in range(2000)), *edge_case_rows()]
        )
    )


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
def test_join_shuffles_few_unmatched_rows(rows, never_broadcast, monkeypatch, how):
    def spy_salted_join(left_df, *args):
        shuffled_counts.append(left_df.count())
        return salted_join(left_df, *args)

    shuffled_counts = []
    salted_join = joins.salted_join
    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    matched_df = rows.filter(F.coalesce(F.col("key.doc_id") % 20, F.lit(5)) == 5)
    decisions = DocumentDecisions(
        matched_df.select("key", F.length("row.text").alias("verdict")).distinct()
    )

    actual_df = decisions.join(rows, how)
    expected_df = rows.join(decisions.table, "key", how)
    columns = ["row.doc_id", "row.text", *expected_df.columns[2:]]
    assert actual_df.columns == expected_df.columns and collect_sorted_tuples(
        actual_df, *columns
    ) == collect_sorted_tuples(expected_df, *columns)
    assert matched_df.count() <= sum(shuffled_counts) < 1.5 * matched_df.count()
