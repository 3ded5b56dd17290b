from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.cluster import materialize, create_small_df
from blotter.llm.bloom import MAX_BITS
from blotter.llm.exact_dedup import (
    find_repeated_cells,
    find_exact_duplicates,
    build_duplicate_filter,
)
from tests.llm.corpora import documents, sort_rows, edge_case_rows
from tests.tables import get_executed_plan, collect_sorted_tuples

ROWS = [
    *[
        (doc_id, "the common one" if doc_id % 3 == 0 else f"text {doc_id % 500}")
        for doc_id in range(700)
    ],
    (701, "The common one"),
    (702, "the common one "),
    *edge_case_rows(),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def test_duplicate_groups_match_reference_without_python_udfs(spark):
    result_df = find_exact_duplicates(documents(spark, ROWS))
    assert collect_sorted_tuples(result_df) == sort_rows(reference_exact_dedup(ROWS))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_matches_reference_with_saturated_filter_and_salted_join(
    spark, never_broadcast
):
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, ROWS), max_bits=100)
    ) == sort_rows(reference_exact_dedup(ROWS))


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    digest_col = F.when(F.col("id") < 200, F.col("id") % 100).otherwise(F.col("id"))
    digests_df = spark.range(20_000).withColumn("digest", digest_col)
    for max_bits in (MAX_BITS, 2**15):
        candidates_df = digests_df.where(
            build_duplicate_filter(digests_df, 32, max_bits).might_contain(digest_col)
        )
        ids = {row.id for row in candidates_df.collect()}
        assert set(range(200)) <= ids and len(ids) < 500


@pytest.mark.parametrize("partitions", [1, 7])
def test_page_merge_finds_repeated_cells_in_one_shuffle(spark, partitions):
    randrange = random.Random(0).randrange
    cells = [randrange(300) * 2**33 + randrange(40) for _ in range(6000)] + [5] * 3001
    cells_df = materialize(
        create_small_df(spark, zip(cells), "cell long").repartition(partitions)
    )
    result_df = find_repeated_cells(cells_df)
    assert re.findall(
        r"hashpartitioning\(([a-z]+)#\d+L, \d+\)", get_executed_plan(result_df)
    ) == ["page"]
    assert get_executed_plan(result_df).count(
        "hashpartitioning"
    ) == 1 and "partial_collect_set" in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df) == sorted(
        (cell,) for cell, count in Counter(cells).items() if count > 1
    )


def test_filter_size_scales_with_duplicates_up_to_max_bits(spark):
    def filter_size(n_distinct, max_bits=MAX_BITS):
        digests_df = spark.range(20_000).select(
            (F.col("id") % n_distinct).alias("digest")
        )
        return build_duplicate_filter(digests_df, 32, max_bits).size

    assert 16 * filter_size(20_000) <= filter_size(10_000)
    assert filter_size(10_000, 5000) == filter_size(10_000, 4096) == 4096


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
