from __future__ import annotations

import hashlib
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import queries, synchronising
from blotter.llm.periodic_runs import collapse_runs
from blotter.llm.synchronising import find_runs
from tests.llm.corpora import documents, sort_rows, edge_case_rows, generate_text
from tests.tables import get_executed_plan, collect_sorted_tuples

# Nested repeats, truncated at arbitrary offsets. The small alphabet makes runs overlap.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=9),
    lambda inner: st.builds(
        lambda prefix, root, repeats, offset, suffix: (
            prefix + (root * repeats)[offset:] + suffix
        )[:1500],
        inner,
        inner,
        st.integers(1, 6),
        st.integers(0, 9),
        inner,
    ),
    max_leaves=12,
)


def find_runs_brute_force(symbols, min_words=0):
    """Find periodic runs by checking every period at every position."""
    period_by_span, symbols = {}, np.asarray(symbols)
    for period in range(1, len(symbols) // 4 + 1):
        matches = np.pad(symbols[period:] == symbols[:-period], 1)
        spans = np.flatnonzero(np.diff(matches)).reshape(-1, 2) + [0, period]
        is_long = np.diff(spans)[:, 0] >= max(4 * period, min_words)
        for start, end in spans[is_long].tolist():
            period_by_span.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_expected_summary(doc_id, words):
    word_ids = {word: i for i, word in enumerate(words)}
    runs = find_runs_brute_force([word_ids[word] for word in words], 6)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped),
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *[hashlib.sha256(t.encode()).hexdigest() for t in texts],
    )


def assert_all_runs_found(sequences):
    expected = [
        [i, *run]
        for i, sequence in enumerate(sequences)
        for run in find_runs_brute_force(sequence)
    ]
    assert (
        find_runs([np.array(sequence, int) for sequence in sequences]).tolist()
        == expected
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(NESTED_REPEATS_STRATEGY, max_size=4))
def test_nested_repeats_match_brute_force(sequences):
    assert_all_runs_found(sequences)


def test_detection_threshold_is_four_repeats_for_every_period():
    rng, sequences = np.random.default_rng(0), []
    for period in range(1, 140):
        for root in (
            rng.integers(0, 50, period),
            np.arange(period) == rng.integers(period),
        ):
            repeated = np.tile(root, 4).tolist()
            sequences += [repeated, repeated[1:], [99, *repeated, 99], repeated]
    assert_all_runs_found(sequences)


def test_synchronising_positions_are_sparse_in_highly_periodic_text(monkeypatch):
    def spy_positions(windows, scale, runs):
        positions[scale] = select_positions(windows, scale, runs)
        return positions[scale]

    positions = {}
    select_positions = synchronising.synchronising_positions
    monkeypatch.setattr(synchronising, "synchronising_positions", spy_positions)
    passage = np.random.default_rng(0).integers(0, 1000, 5000)
    find_runs([np.concatenate([passage, np.tile([1, 2], 5000), passage])])
    for scale in (8, 64, 256):
        assert 0 < len(positions[scale]) < 3 * 10_000 / scale
        first, second = (
            {*positions[scale] - offset} & {*range(5000 - 2 * scale)}
            for offset in (0, 15_000)
        )
        assert first == second


def test_collapse_keeps_one_period_and_preserves_whitespace(spark):
    rows = [
        (1, " so\tno no no no no no\nend\n"),
        (2, "a b,  " * 4 + "a"),
        (3, "x x x x x"),
    ]
    collapsed_df = collapse_runs(documents(spark, rows))
    assert collect_sorted_tuples(collapsed_df) == [
        (1, [(1, 6, 1)], " so\tno\nend\n"),
        (2, [(0, 9, 2)], "a b,"),
        (3, [], "x x x x x"),
    ]
    strict_df = collapse_runs(documents(spark, rows), min_repeats=5, min_words=0)
    assert collect_sorted_tuples(strict_df, "doc_id", "runs") == [
        (1, [(1, 6, 1)]),
        (2, []),
        (3, [(0, 5, 1)]),
    ]
    with pytest.raises(ValueError, match="fewer than 4 periods"):
        collapse_runs(collapsed_df, min_repeats=3)


def test_edge_cases_and_ties_match_reference(spark):
    tied = "a b " * 6 + "c " * 6 + "d e f " * 6
    nested = ("é " * 7 + "\x1c \xa0 ") * 5
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 1000] + [
        (1, tied),
        (2, nested),
    ]
    actual = collect_sorted_tuples(queries.summarize_runs(documents(spark, rows)))
    assert actual == sort_rows(
        compute_expected_summary(doc_id, words_of(text)) for doc_id, text in rows
    )
    assert actual[1][:6] == (1, 3, 0, 12, 2, 6000)


def test_handles_long_texts_and_periods_without_shuffle(spark):
    passage = " ".join(
        f"{word}{i % 7}" for i, word in enumerate(generate_text(1, 50_001).split())
    )
    texts = [(1, f"{passage} " * 4), (2, "ha " * 300_000), (3, passage)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert collect_sorted_tuples(collapse_runs(docs)) == [
        (1, [(0, 200_004, 50_001)], f"{passage} "),
        (2, [(0, 300_000, 1)], "ha "),
        (3, [], passage),
    ]
    assert "Exchange" not in get_executed_plan(queries.summarize_runs(docs))


def test_empty_input(spark):
    assert queries.summarize_runs(documents(spark, [])).collect() == []
