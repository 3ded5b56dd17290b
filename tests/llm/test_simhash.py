from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.cluster import create_small_df
from blotter.llm import queries, simhash
from blotter.llm.components import connected_components
from tests.llm.corpora import documents, sort_rows, edge_case_rows, generate_text
from tests.tables import collect_sorted_tuples


def compute_reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(values, distance):
    pairs = itertools.combinations(values, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


@pytest.fixture(scope="module")
def corpus():
    """Return rows with their expected fingerprints and components, computed by all-pairs comparison."""
    near_duplicates = [
        (100 * seed + n, f"{generate_text(seed, 400)} {n}")
        for seed in range(5)
        for n in range(12)
    ]
    rows = [
        *near_duplicates,
        *[(600 + i, "One  TWO") for i in range(40)],
        (599, "one two"),
        *edge_case_rows(),
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )

    def get_component_id(fp):
        ids = (
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fp] and doc_id is not None
        )
        return min(ids, default=None)

    assert max(map(len, components.values())) > 2
    return (
        rows,
        [
            (doc_id, fp, get_component_id(fp))
            for (doc_id, _), fp in zip(rows, fingerprints)
        ],
        components,
    )


@settings(deadline=None)
@given(st.text("abAÉé \t\n\x0b\x1c\xa0\x85𝒳", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_components_match_brute_force(spark, corpus):
    rows, expected, _ = corpus
    actual = simhash.find_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == sort_rows(expected)


def test_keeps_exactly_one_row_per_component(spark, corpus, never_broadcast):
    rows, expected, components = corpus
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    component_ids = {
        min(components[fp]): component_id for _, fp, component_id in expected
    }
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        zip(component_ids.values())
    )
    assert deduplicated_df.columns == docs.columns


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_are_within_distance_and_preserve_components(spark, distance):
    rng = random.Random(distance)
    bits = [
        -(2**63),
        *[2**bit for bit in (0, 1, 5, 17, 31, 32, 40, 47, 50, 55, 58, 61, 62)],
    ]
    values = {sum(rng.sample(bits, rng.randint(0, 8))) for _ in range(120)}
    fingerprints_df = create_small_df(spark, zip(values), "fingerprint long")
    edges = collect_sorted_tuples(simhash.find_similar_pairs(fingerprints_df, distance))
    pairs = find_pairs_within_distance(values, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, pairs))
    assert find_connected_components(values, edges) == find_connected_components(
        values, pairs
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [
        *itertools.pairwise(range(40)),
        *[(1000, 1001 + i) for i in range(300)],
        (-1, -2),
    ]
    roots = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert len(roots) == 343 and len(set(roots.values())) == 3
    assert all(roots[a] == roots[b] for a, b in edges)


def test_query_formats_fingerprints_as_hex(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")["doc_id", "text"].take(60)
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.simhash_components(spark, sample_dir).collect()
    }
    assert all(
        rows_by_id[doc_id].fingerprint == f"{compute_reference_fingerprint(t):016x}"
        for doc_id, t in texts.items()
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
