from __future__ import annotations

import hashlib
import itertools
import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm import queries
from blotter.llm.alignment import (
    DEFAULT_FILE_B,
    Aligner,
    align_tokens,
    count_token_pairs,
    with_corpus_support,
)
from blotter.llm.corpus import load_table
from blotter.llm.csr import CsrMatrix
from blotter.llm.token_bytes import TokenizerFile
from blotter.llm.tokens import DEFAULT_TOKENIZER_FILE, read_tokenizer
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    with_clashing_columns,
)
from tests.tables import get_executed_plan, collect_sorted_tuples

FRAGMENTS = [
    *"  \n\t\r\0\xa0\xad'é7.,𝒳▁",
    "the",
    "ing",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "你好",
]


@cache
def plain_tokenizers():
    tokenizer_a = Tokenizer.from_str(read_tokenizer())
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE_B}"
    )
    # The first 256 vocabulary entries are single bytes; bytes that map to themselves come first.
    byte_tokens = [tokenizer_a.id_to_token(token_id) for token_id in range(256)]
    byte_values = sorted(range(256), key=lambda byte: chr(byte) not in byte_tokens)
    return tokenizer_a, tokenizer_b, dict(zip(byte_tokens, byte_values))


@cache
def aligner(link):
    files = (
        TokenizerFile.read(None, name)
        for name in (DEFAULT_TOKENIZER_FILE, DEFAULT_FILE_B)
    )
    return Aligner(*[file.load() for file in files], link)


def reference_tokens(text):
    """Return each tokenizer's tokens as (token ID, start byte, end byte) tuples."""
    tokenizer_a, tokenizer_b, char_to_byte = plain_tokenizers()
    if not text:
        return [], []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    tokens_a = [
        (token_id, bytes(map(char_to_byte.get, token)))
        for token_id, token in zip(encoded.ids, encoded.tokens)
    ]
    tokens_b = [
        (
            token_id,
            (
                bytes.fromhex(piece[3:5])
                if tokenizer_b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            ),
        )
        for token_id, piece in zip(
            tokenizer_b.encode(text), tokenizer_b.encode(text, out_type=str)
        )
    ]
    if any(
        b"".join(token_bytes for _, token_bytes in tokens) != f" {text}".encode()
        for tokens in (tokens_a, tokens_b)
    ):
        return [], []
    return with_byte_ranges(tokens_a), with_byte_ranges(tokens_b)


def with_byte_ranges(tokens):
    ends = itertools.accumulate(len(token_bytes) for _, token_bytes in tokens)
    return [
        (token_id, end - len(token_bytes), end)
        for (token_id, token_bytes), end in zip(tokens, ends)
    ]


def reference_groups(tokens_a, tokens_b):
    boundaries = {end for *_, end in tokens_a} & {end for *_, end in tokens_b}
    grouped_ids = []
    for tokens in (tokens_a, tokens_b):
        grouped_ids.append(
            "".join(
                f"{token_id}{' ' if end in boundaries else ','}"
                for token_id, _, end in tokens
            ).split()
        )
    return sorted(boundaries), ";".join(map("|".join, zip(*grouped_ids, strict=True)))


def reference_summary(rows):
    aligned = []
    for doc_id, text in rows:
        tokens_a, tokens_b = reference_tokens(text)
        id_b_by_end = {end: token_id for token_id, _, end in tokens_b}
        aligned.append(
            (
                doc_id,
                tokens_a,
                tokens_b,
                [
                    (token_id, id_b_by_end[end])
                    for token_id, _, end in tokens_a
                    if end in id_b_by_end
                ],
            )
        )
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for doc_id, tokens_a, tokens_b, links in aligned:
        boundaries, groups = reference_groups(tokens_a, tokens_b)
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        sizes = map(len, (tokens_a, tokens_b, boundaries, links))
        yield doc_id, *sizes, n_best, sum(map(counts.get, links)), digest


@given(st.tuples(*[st.integers(0, 7)] * 3), st.integers(0, 1000))
def test_sparse_matmul_matches_dense(sizes, seed):
    def to_csr(dense):
        starts = np.append(0, np.count_nonzero(dense, axis=1).cumsum())
        return CsrMatrix(starts, np.nonzero(dense)[1], dense[dense > 0], dense.shape[1])

    rng = np.random.default_rng(seed)
    left, right = (rng.integers(-6, 4, (n, sizes[2])).clip(0) * 1.0 for n in sizes[:2])
    actual = to_csr(left) @ to_csr(right).transposed()
    expected = to_csr(left @ right.T)
    for attr in ("starts", "columns", "values", "width"):
        np.testing.assert_array_equal(getattr(actual, attr), getattr(expected, attr))


@pytest.mark.parametrize("link", ["overlap", "end", "group"])
@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_links_match_brute_force_comparison(link, texts):
    prefixed_texts = pa.array([text and f" {text}" for text in texts], pa.binary())
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": prefixed_texts})
    actual = pa.Table.from_batches(aligner(link).align(batch)).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        tokens_a, tokens_b = reference_tokens(text)
        boundaries, groups = reference_groups(tokens_a, tokens_b)
        is_linked = {
            "overlap": lambda x, y: x[1] < y[2] and y[1] < x[2],
            "end": lambda x, y: x[2] == y[2],
            "group": lambda x, y: np.searchsorted(boundaries, x[2])
            == np.searchsorted(boundaries, y[2]),
        }[link]
        links = [
            (i, j)
            for i, x in enumerate(tokens_a)
            for j, y in enumerate(tokens_b)
            if is_linked(x, y)
        ]
        assert [row["ids_a"], row["ids_b"]] == [
            [token_id for token_id, *_ in tokens] for tokens in (tokens_a, tokens_b)
        ]
        assert (row["cuts"], row["groups"]) == (boundaries, groups)
        assert list(zip(row["link_a"], row["link_b"], strict=True)) == links
        pair_counts = {(pair["id_a"], pair["id_b"]): pair["n"] for pair in row["pairs"]}
        assert pair_counts == Counter(
            (tokens_a[i][0], tokens_b[j][0]) for i, j in links
        )


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = load_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_sorted_tuples(
        queries.token_alignment(spark, sample_dir)
    ) == sort_rows(reference_summary(rows))


def test_edge_case_rows_when_counts_are_too_large_to_broadcast(spark, never_broadcast):
    rows = [*edge_case_rows(), (1, "a▁b"), (2, "<|endoftext|> </s>")]
    null_columns = {name: F.lit(None) for name in ("lang", "source", "n_chars")}
    inputs = {"documents": documents(spark, rows).withColumns(null_columns)}
    actual = collect_sorted_tuples(queries.token_alignment(spark, inputs))
    assert actual == sort_rows(reference_summary(rows))
    assert {row[0] for row in actual if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {
        1,
        9000,
        9001,
    }


def test_tied_pairs_are_all_best_and_other_columns_pass_through(spark):
    pairs_expr = "array(struct(id AS id_a, 5L AS id_b, if(id < 2, 3, 1) AS n)) AS pairs"
    aligned_df = with_clashing_columns(
        spark.range(3).selectExpr("id AS row_no", pairs_expr)
    )
    assert collect_sorted_tuples(count_token_pairs(aligned_df)) == [
        (0, 5, 3, True),
        (1, 5, 3, True),
        (2, 5, 1, False),
    ]
    actual = collect_sorted_tuples(
        with_corpus_support(aligned_df), "row_no", "count", "n_best", "count_sum"
    )
    assert actual == [(0, "mine", 3, 9), (1, "mine", 3, 9), (2, "mine", 0, 1)]


def test_invalid_utf8_yields_no_tokens_and_alignment_avoids_shuffle(spark):
    # The text is deliberately invalid UTF-8.
    result_df = align_tokens(spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text"))
    assert collect_sorted_tuples(result_df) == [
        (1, [], [], [], "", [], [], [])
    ] and "Exchange" not in get_executed_plan(result_df)


def test_empty_input(spark):
    assert with_corpus_support(align_tokens(documents(spark, []))).collect() == []
