from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.cluster import create_small_df
from blotter.llm.decontamination import (
    SHARD_BYTES,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from blotter.llm.wu_manber import PatternSet
from tests.llm.corpora import documents, sort_rows, edge_case_rows, generate_text
from tests.tables import get_executed_plan, collect_sorted_tuples

LONG_ITEM_WORDS = generate_text(1, 30, "bb").split()
BENCHMARK_ITEMS = [
    (2, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[5:20])),
    (10, "Quick, brown FOX!"),
    (None, "é9"),
    (4, None),
    (5, " ?! "),
    (2, " ".join(LONG_ITEM_WORDS)),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 9)} {', '.join(LONG_ITEM_WORDS[3:17]).upper().replace('Ü', 'ü')}\n{generate_text(2, 5)}",
    ),
    (2, " ".join(LONG_ITEM_WORDS[:9])),
    (3, " ".join(LONG_ITEM_WORDS[9:18])),
    (4, "the quick_brown fox, the quick brown foxes"),
    (5, "É9 é9 xé9"),
    *[(6, " ".join(LONG_ITEM_WORDS))] * 2,
    *edge_case_rows(),
]


def reference_contamination(text, items, window):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item, n = tokenize(item), min(window, len(tokenize(item)))
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ()
        for start in (
            i
            for i in range(len(doc_words) - n + 1)
            if tuple(doc_words[i : i + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), sorted(hit_positions), sorted(matched_ids)


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@settings(deadline=None)
@given(st.text("ab", max_size=60), st.data())
def test_pattern_search_finds_all_occurrences(unit, data):
    text = (unit * 30 + "c" + unit[::-1]).encode()
    span_strategy = st.tuples(st.integers(0, len(text) - 1), st.integers(1, 50))
    starts, lengths = np.array(
        data.draw(st.lists(span_strategy, min_size=1, max_size=8))
    ).T
    source = text + b"a" * 50
    patterns = [
        source[start : start + length] for start, length in zip(starts, lengths)
    ]
    positions = range(len(text))
    expected = [
        (i, pattern_id)
        for i in positions
        for pattern_id, p in enumerate(patterns)
        if text.startswith(p, i)
    ]
    pattern_set = PatternSet(source, starts, lengths)
    assert pattern_set.originals.tolist() == [
        patterns.index(pattern) for pattern in patterns
    ]
    actual = [
        (position, pattern_id)
        for position, canonical_id in pattern_set.occurrences(text)
        for pattern_id in np.flatnonzero(pattern_set.originals == canonical_id)
    ]
    assert sorted(actual) == expected


TEXTS = st.lists(st.text("aAbé \n,\0", max_size=30), max_size=5)


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_index_search_matches_reference(texts, items, window):
    index = BenchmarkIndex(
        [(str(item_id), item.encode()) for item_id, item in enumerate(items)], window
    )
    expected = [
        reference_contamination(text, list(enumerate(items)), window) for text in texts
    ]
    assert index.search([text.encode() for text in texts]) == expected


COMMON_PREFIX = "which of the following statements about the passage is"


@pytest.mark.parametrize(
    ("items", "text"),
    [
        (
            [f"{COMMON_PREFIX} w{i} x{i}" for i in range(3000)],
            f"so {COMMON_PREFIX} w17 {COMMON_PREFIX} w2999 y",
        ),
        (
            [f"{COMMON_PREFIX} true x{i}" for i in range(3000)],
            f"{COMMON_PREFIX} true, {COMMON_PREFIX} true",
        ),
        (["0 " * 3000], "1 " + "0 " * 25),
    ],
    ids=["one opening", "one window in all items", "one word over and over"],
)
def test_large_hash_bucket_needs_few_comparisons(monkeypatch, items, text):
    def spy_pattern(pattern_set, index):
        comparisons.append(index)
        return original_pattern(pattern_set, index)

    index = BenchmarkIndex(
        [(str(item_id), item.encode()) for item_id, item in enumerate(items)], 10
    )
    comparisons = []
    original_pattern = PatternSet.pattern
    monkeypatch.setattr(PatternSet, "pattern", spy_pattern)
    assert index.search([text.encode()]) == [
        reference_contamination(text, enumerate(items), 10)
    ]
    assert 0 < len(comparisons) < 300


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 150])
def test_edge_case_rows_with_single_and_multiple_shards(spark, shard_bytes):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), 10, shard_bytes
    )
    rows = collect_sorted_tuples(
        result_df, "doc_id", "n_words", "hit_words", "item_ids"
    )
    assert rows == sort_rows(
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS, 10))
        for doc_id, text in ROWS
    )
    assert (1, 28, list(range(9, 23)), ["10", "2"]) in rows


def test_clean_rows_are_unchanged_and_udf_runs_once(spark):
    docs_df = documents(spark, ROWS[:10])
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert collect_sorted_tuples(clean_df, "doc_id", "n_words") == [
        (doc_id, "mine") for doc_id in (2, 3, 9000, 9001, 9002)
    ]
    assert (
        clean_df.columns == docs_df.columns
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, ROWS[:7]), benchmark(spark, [])).count() == 7
    )
