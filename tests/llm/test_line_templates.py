from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from blotter import files
from blotter.llm import corpus, queries
from blotter.llm.corpus import load_table
from blotter.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)
from blotter.operators.joins import LookupTable
from tests.llm.corpora import documents, sort_rows, edge_case_rows, generate_text
from tests.tables import get_executed_plan, collect_sorted_tuples

TREE = TemplateTree(min_documents=3)
NAMES = "Ann Bo Cy Di Ed Flo".split()

ROWS = [
    *[
        (
            i,
            f"Posted by {name} on {i + 3} May\n{generate_text(i, 20)}\n\n  All   rights reserved\r",
        )
        for i, name in enumerate(NAMES)
    ],
    (10, "again and again\n" * 50),
    (11, "only two have this"),
    (12, "only two have this"),
    *[(20 + i, f"In the {generate_text(i, 6, 'bb')}") for i in range(6)],
    (30, "All rights reserved"),
    *[
        (100 + i, f"{generate_text(i, 2)}\n{generate_text(i % 40, 3)} x{i}")
        for i in range(150)
    ],
    *edge_case_rows(),
]


def mask_line(line):
    return tuple(
        "<*>" if re.search("[0-9]", t) else t
        for t in re.findall(r"\S+", line, re.ASCII)
    )


def reference_templates(docs_by_line, min_support):
    """Map masked lines to templates by iterative voting, then assign unmatched lines by core tokens.

    `docs_by_line` maps each masked line to its documents, with one entry per occurrence.
    """
    literals = {
        line: [
            (pos, token, len(line), line[:2])
            for pos, token in enumerate(line)
            if token != "<*>"
        ]
        for line in docs_by_line
    }
    pending = {
        line: ((len(line), line[:2]), fields) for line, fields in literals.items()
    }
    templates = {}
    template_by_core = {}
    frequent_by_line = {}
    for iteration in itertools.takewhile(lambda _: pending, itertools.count()):
        votes, candidates, matched_groups = Counter(), defaultdict(list), set()
        for line, (group, fields) in pending.items():
            vote_keys = [(group, field) for field in ["all", *fields]]
            votes.update(dict.fromkeys(vote_keys, len(docs_by_line[line])))
        for line, (group, fields) in pending.items():
            ranked = sorted(fields, key=lambda field: (-votes[group, field], field))
            frequent = [
                field for field in ranked if votes[group, field] >= min_support(line)
            ]
            if 0 < (core_size := -(-3 * len(literals[line]) // 5)) <= len(frequent):
                is_majority = (
                    2 * votes[group, frequent[core_size - 1]] > votes[group, "all"]
                )
                core = frozenset(frequent[:core_size])
                candidates[(group, iteration) if is_majority else core].append(
                    (line, group, frequent, core)
                )
                frequent_by_line.setdefault(line, set(frequent))
        for template, members in candidates.items():
            supporting_docs = {
                row for line, *_ in members for row in docs_by_line[line]
            }
            for line, group, _, core in members:
                if len(supporting_docs) >= min_support(line):
                    templates[line] = template_by_core[core] = template
                    matched_groups.add(group)
        pending = {
            line: (
                group if group in matched_groups else (group, frequent[-1]),
                frequent,
            )
            for line, group, frequent, _ in itertools.chain(*candidates.values())
            if line not in templates
            and (
                group in matched_groups
                or votes[group, frequent[-1]] < votes[group, "all"]
            )
        }
    fallback_templates = {
        line: template_by_core[c]
        for line, frequent in frequent_by_line.items()
        for c in template_by_core
        if c <= frequent
    }
    return fallback_templates | templates


def reference_line_dedup(rows, keep_first, min_documents=3):
    docs_by_line = defaultdict(list)
    docs_by_template = defaultdict(set)
    for row in set(rows):
        for line in (row[1] or "").split("\n"):
            docs_by_line[mask_line(line)].append(row)
    templates = reference_templates(
        docs_by_line, lambda masked_line: 2 if len(masked_line) > 50 else min_documents
    )
    for masked_line, template in templates.items():
        docs_by_template[template].update(docs_by_line[masked_line])

    for row in rows:
        lines = [] if row[1] is None else row[1].split("\n")
        retained_lines = [
            line
            for line in lines
            if not (template := templates.get(mask_line(line)))
            or (keep_first and sort_rows(docs_by_template[template])[0][1] == row[1])
        ]
        yield row[0], row[1] and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


def test_variable_fields_become_wildcards(spark):
    result_df = find_recurring_lines(documents(spark, ROWS[:16]), TREE)
    assert collect_sorted_tuples(
        result_df.select("template", "n_documents").distinct()
    ) == [
        ("All rights reserved", 7),
        ("Posted by <*> on <*> May", 6),
    ]


def test_low_cardinality_and_skewed_fields_become_wildcards(spark):
    likes = [
        f"Our reader {a} likes this and so does {b}"
        for a in NAMES[:3]
        for b in NAMES[3:]
    ]
    edits = [f"Last edit by {name} today" for name in ["Ann"] * 9 + ["Zed"]]
    result_df = find_recurring_lines(documents(spark, enumerate(likes + edits)), TREE)
    assert collect_sorted_tuples(result_df.groupBy("template").count()) == [
        ("Last edit by <*> today", 10),
        ("Our reader <*> likes this and so does <*>", 9),
    ]


def make_word(prefix, number):
    return prefix + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def generate_bylines(pattern, count, values=100):
    # The names and cities are synthetic.
    randrange = random.Random(pattern).randrange
    return [
        pattern.format(
            make_word("N", randrange(values)), make_word("C", randrange(values))
        )
        for _ in range(count)
    ]


def template_counts(spark, lines):
    result_df = find_recurring_lines(documents(spark, enumerate(lines)))
    return dict(collect_sorted_tuples(result_df.groupBy("template").count()))


@pytest.mark.parametrize("count", [100, 2000])
def test_finds_second_template_in_leaf_of_any_size(spark, count):
    staff_line = "Posted by staff for all our readers"
    lines = (
        generate_bylines("Posted by {} in {} with love", count)
        + [staff_line] * 2 * count
    )
    expected = {"Posted by <*> in <*> with love": count, staff_line: 2 * count}
    assert template_counts(spark, lines) == expected


def test_finds_minority_templates_with_shared_field_values(spark):
    pattern_counts = {
        "Posted by {} in {} with love": 700,
        "Posted by {} near {} this morning": 700,
        "Posted by staff for all our readers": 900,
        "Posted by {} from {} last night": 6,
    }
    lines = [
        line
        for pattern, count in pattern_counts.items()
        for line in generate_bylines(pattern, count)
    ]
    lines += ["Posted by staff in Cb with love", "Posted by Nb about Cb and such"]
    pattern_counts["Posted by {} in {} with love"] += 1
    # In this leaf, every name and city is more frequent than any template-specific token.
    for i in range(40):
        pattern = f"Sent to {{}} {make_word('x', i)} {{}} {make_word('y', i)} {make_word('z', i)}"
        lines, pattern_counts[pattern] = (
            lines + generate_bylines(pattern, 8, values=10),
            8,
        )
    expected = {
        pattern.format("<*>", "<*>"): count for pattern, count in pattern_counts.items()
    }
    assert template_counts(spark, lines) == expected


def test_drops_long_lines_shared_by_two_documents(spark):
    long_line = generate_text(1, 51)
    edited_line = generate_text(2, 80)
    short_line = generate_text(3, 50)
    single_doc_line = generate_text(4, 60)
    footers = [
        long_line,
        long_line,
        f"{edited_line} yes",
        f"{edited_line} no",
        *[short_line] * 4,
        f"{single_doc_line}\n{single_doc_line}",
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 200, 'bb')}\n{line}")
        for doc_id, line in enumerate(footers)
    ]
    result_df = drop_recurring_lines(documents(spark, rows))
    expected = [
        (doc_id, generate_text(doc_id, 200, "bb")) for doc_id in range(4)
    ] + rows[4:]
    assert collect_sorted_tuples(result_df, "doc_id", "text") == expected


def test_line_dedup_matches_reference_without_python_udfs(spark):
    docs_df = documents(spark, ROWS)
    result_df = drop_recurring_lines(docs_df, TREE)
    rows = collect_sorted_tuples(result_df, "doc_id", "text", "n_lines", "n_dropped")
    assert rows == sort_rows(reference_line_dedup(ROWS, keep_first=False))
    assert {
        (0, generate_text(0, 20) + "\n", 4, 2),
        (30, "", 1, 1),
        (*ROWS[6], 51, 0),
    } <= set(rows)
    assert (
        result_df.columns == [*docs_df.columns, "n_dropped"]
        and result_df.first().row == "mine"
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_keep_first_retains_first_occurrences_with_salted_joins(spark, never_broadcast):
    result_df = drop_recurring_lines(documents(spark, ROWS), TREE, keep_first=True)
    rows = collect_sorted_tuples(result_df, "doc_id", "text", "n_lines", "n_dropped")
    assert rows == sort_rows(reference_line_dedup(ROWS, keep_first=True))
    assert (*ROWS[0], 4, 0) in rows


def test_numeric_lines_without_shared_words_form_no_template(spark):
    unrelated = [
        "12 34 56 apples pears",
        "5mg 10ml 2x daily dose",
        "2020 4.5% 7bn revenue grew",
    ]
    unrelated += ["1 2 3 go now", "9 8 7 lift off", *[f"{i} {i}" for i in range(9)]]
    log_lines = [f"{i}:00 {i} user {name} left" for i, name in enumerate(NAMES)]
    assert template_counts(spark, unrelated + log_lines) == {
        "<*> <*> user <*> left": len(NAMES)
    }


def test_query_matches_reference_and_keeps_first_occurrences(spark, sample_dir):
    rows = collect_sorted_tuples(
        load_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_tuples(queries.template_line_dedup(spark, sample_dir))
    assert actual == sort_rows(
        reference_line_dedup(rows, keep_first=True, min_documents=5)
    )
    duplicate_texts = {
        text for text, count in Counter(text for _, text in rows).items() if count > 1
    }
    assert (
        duplicate_texts & {text for _, text, *_ in actual}
        and sum(row[-1] for row in actual) > 100
    )


def test_total_broadcast_size_stays_within_threshold(spark, monkeypatch):
    original_join = LookupTable.join
    broadcast_sizes = []

    def spy_join(lookup, df, how="left"):
        broadcast_sizes.append(lookup.size * lookup._is_small)
        return original_join(lookup, df, how)

    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 16_000)
    monkeypatch.setattr(LookupTable, "join", spy_join)
    lines = [f"{generate_text(i // 2, 60)} {NAMES[i % 2]}" for i in range(300)]
    assert find_recurring_lines(documents(spark, enumerate(lines))).count() == len(
        lines
    )
    assert sum(broadcast_sizes) <= corpus.BROADCAST_BYTES


def test_masked_line_tables_are_not_auto_broadcast(spark, monkeypatch):
    def spy_join(left, right, on=None, how=None):
        joined_df = original_join(left, right, on, how)
        # Skip the salted join's hot-key list: its size is bounded, so it is safe to broadcast.
        if "_hot" not in right.columns:
            join_strategies.add(
                re.search(r"\w+Join", get_executed_plan(joined_df)).group()
            )
        return joined_df

    docs_df = documents(spark, ROWS[:16])
    join_strategies = set()
    original_join = type(docs_df).join
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(type(docs_df), "join", spy_join)
    assert (
        sum(row.n_dropped for row in drop_recurring_lines(docs_df, TREE).collect())
        == 13
    )
    assert join_strategies == {"SortMergeJoin"}


def test_line_text_is_not_left_in_checkpoints_or_temp_files(
    spark, monkeypatch, tmp_path
):
    docs_df = documents(spark, ROWS[:16])
    checkpointed_schemas = []
    original_checkpoint = type(docs_df).checkpoint
    original_temporary_folder = files.temporary_folder

    def spy_checkpoint(df):
        checkpointed_schemas.append(df.schema.simpleString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs_df), "checkpoint", spy_checkpoint)
    monkeypatch.setattr(
        files,
        "temporary_folder",
        lambda *_: original_temporary_folder(spark, str(tmp_path)),
    )
    result_df = drop_recurring_lines(docs_df, TREE)
    assert checkpointed_schemas and not [
        schema for schema in checkpointed_schemas if "string" in schema
    ]
    assert not list(tmp_path.iterdir())
    assert sum(row.n_dropped for row in result_df.collect()) == 13


def test_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).count() == 0
