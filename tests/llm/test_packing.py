from __future__ import annotations

import itertools
import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import queries
from blotter.llm.packing import (
    PackingSettings,
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    assemble_sequences,
)
from blotter.llm.tokens import ID_TYPE, TextEncoder, read_tokenizer
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.tables import get_executed_plan

FRAGMENTS = [*" \n\t\r\xa0\x85\x1c 　᠎a'é7.,×𝒳", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer())


def unpacked(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


def make_piece(doc_id, length):
    return Piece(doc_id, 0, length, np.arange(length, dtype=ID_TYPE).tobytes(), length)


def pack_sequences(lengths, **settings):
    packer = SumOfSquaresPacker(PackingSettings(**settings))
    closed = [
        sequence
        for doc_id, n in enumerate(lengths)
        for sequence in packer.add(make_piece(doc_id, n))
    ]
    return [*closed, *packer.close()]


def get_sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.binary())[1:])
    assert list(map(unpacked, encoded)) == list(map(ids_of, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = json.dumps(
        {**json.loads(read_tokenizer()), "normalizer": {"type": "NFKD"}}
    )
    expected = (
        Tokenizer.from_str(definition).encode("ﬁne café", add_special_tokens=False).ids
    )
    (ids,) = TextEncoder(definition).encode(pa.array(["ﬁne café"], pa.binary()))
    assert unpacked(ids) == expected


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_level_minimises_sum_of_squares(counts, size):
    def placement_cost(level):
        updated_counts = Counter(dict(enumerate(counts, 1)))
        updated_counts.update({level: -1, level + size: 1})
        return sum(updated_counts[i] ** 2 for i in range(1, 10))

    packer = SumOfSquaresPacker(PackingSettings(capacity=10))
    packer.counts[1:10] = counts
    feasible_levels = [
        level for level in range(11 - size) if level == 0 or counts[level - 1]
    ]
    assert packer.best_level(size) == min(reversed(feasible_levels), key=placement_cost)


@given(st.lists(st.integers(1, 40)), st.sampled_from([0, 0.1, 1]), st.integers(1, 9))
def test_each_token_is_packed_exactly_once(lengths, max_padding, max_open):
    sequences = pack_sequences(
        lengths, capacity=16, max_padding=max_padding, max_open=max_open
    )
    assert all(0 < sum(p.length for p in sequence) <= 16 for sequence in sequences)
    pieces = sorted(itertools.chain(*sequences))
    assert all(
        unpacked(p.ids) == list(range(p.start, p.start + p.length)) != []
        for p in pieces
    )
    packed_tokens = [
        (p.doc_id, position) for p in pieces for position in unpacked(p.ids)
    ]
    assert packed_tokens == [
        (doc_id, position) for doc_id, n in enumerate(lengths) for position in range(n)
    ]


def test_packing_without_padding_limit_is_dense_and_splits_no_documents():
    lengths = random.Random(1).choices(range(1, 60), k=5000)
    sequences = pack_sequences(lengths, capacity=100, max_padding=1)
    assert sum(map(len, sequences)) == 5000 and 100 * len(sequences) < 1.01 * sum(
        lengths
    )


def test_every_piece_is_placed_by_best_level(monkeypatch):
    def spy_best_level(packer, size, may_open):
        level = best_level(packer, size, may_open)
        selections[level, size] += 1
        return level

    selections = Counter()
    best_level = SumOfSquaresPacker.best_level
    monkeypatch.setattr(SumOfSquaresPacker, "best_level", spy_best_level)
    lengths = random.Random(1).choices(range(40, 90), k=200)
    sequences = pack_sequences(lengths, capacity=100, max_padding=0)
    sizes_by_sequence = [[p.length for p in sequence] for sequence in sequences]
    placements = Counter(
        pair
        for sizes in sizes_by_sequence
        for pair in zip(itertools.accumulate([0, *sizes]), sizes)
    )
    assert placements <= selections and len(sequences) == -(-sum(lengths) // 100)


@pytest.mark.parametrize(("words", "tasks"), [(10, 1), (600_000, 4)])
def test_task_count_scales_with_bytes_not_rows(spark, words, tasks):
    text_expr = f"repeat(id || ' ab', {words}) AS text"
    docs = spark.range(0, 4, 1, 4).selectExpr("id AS doc_id", text_expr)
    assert (
        pack_documents(docs).selectExpr("sequence_id >> 32").distinct().count() == tasks
    )


def test_sample_corpus_is_fully_packed_without_shuffle(spark, sample_dir, ids_of):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    rows = sorted(pieces_df.collect())
    packed_counts = defaultdict(int)
    texts = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts}
    for row in rows:
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(ids[row.doc_id]),
        )
        packed_counts[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : packed_counts[row.doc_id]]
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    lengths = get_sequence_lengths(rows).values()
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
    assert "Exchange" not in get_executed_plan(pieces_df)


def test_edge_case_rows_are_assembled_into_padded_sequences(spark, ids_of):
    rows = [*edge_case_rows(), (1, generate_text(1, 90))]
    pieces_df = pack_documents(
        documents(spark, rows), PackingSettings(512, max_padding=1)
    ).cache()
    lengths = get_sequence_lengths(pieces_df.collect())
    token_counts = Counter()
    for row in assemble_sequences(pieces_df, 512, pad_id=70_000).collect():
        ids = unpacked(row.ids)
        padding = 0 if row.length.bit_count() == 1 else 512 - row.length
        assert (
            row.length == lengths[row.sequence_id]
            and ids[row.length :] == [70_000] * padding
        )
        token_counts.update(ids[: row.length])
    pieces_df.unpersist()
    assert token_counts == Counter(
        token for _, text in rows for token in [*ids_of(text), 1]
    )


def test_empty_input(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).count() == 0
