from __future__ import annotations

import pytest

import corpus_pipeline
from blotter.cluster import create_small_df
from blotter.llm.corpus import TABLES
from tests.llm.corpora import edge_case_rows, generate_text, with_clashing_columns

SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TABLES["documents"].items())
BENCHMARK_QUESTION = generate_text(999, 25, "bb")


def tables(spark, data_dir, rows):
    docs_df = with_clashing_columns(create_small_df(spark, rows, SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path, out):
    clean_texts = {doc_id: generate_text(doc_id, 300, "bb") for doc_id in range(20)}
    bad_texts = {
        30: "1234 5678",
        31: "Page 9 of 9",
        32: clean_texts[10].upper().replace("Ü", "ü"),
        33: f"{generate_text(33, 90, 'bb')} {BENCHMARK_QUESTION}",
    }
    texts = (
        clean_texts
        | {doc_id: f"{clean_texts[doc_id]}\nPage {doc_id} of 9" for doc_id in range(6)}
        | bad_texts
    )
    rows = [(doc_id, text, "bb", None, None) for doc_id, text in texts.items()]
    rows += [
        (doc_id, text, "aa" if doc_id else None, "odd", 0)
        for doc_id, text in edge_case_rows()
    ]
    packed_df = corpus_pipeline.run(spark, tables(spark, tmp_path, rows), out)

    remaining_ids = {row[0] for row in rows}
    removed_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert out.read(name).dtypes == list(TABLES["documents"].items())
        stage_rows = out.read(name).collect()
        removed_by_stage[name], remaining_ids = remaining_ids - {
            row.doc_id for row in stage_rows
        }, {row.doc_id for row in stage_rows}
    assert removed_by_stage.pop("language_id") - {9003} == {30, 9000, 9001, 9002}
    assert removed_by_stage == {
        "line_dedup": {31},
        "near_dedup": {32},
        "decontamination": {33},
    }
    assert {
        row.doc_id: row.text for row in stage_rows if row.doc_id in clean_texts
    } == clean_texts | {0: texts[0]}
    assert all(row.n_chars == len(row.text) for row in stage_rows) and len(
        set(stage_rows)
    ) == len(stage_rows)
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == remaining_ids


def test_removes_duplicate_of_first_document_with_recurring_line(spark):
    footer = generate_text(99, 40, "bb")
    texts = [f"{generate_text(seed, 30, 'bb')}\n{footer}" for seed in [*range(6), 0]]
    rows = [(doc_id, text, "bb", None, None) for doc_id, text in enumerate(texts)]
    line_deduped_df = corpus_pipeline.drop_template_lines(
        spark, create_small_df(spark, rows, SCHEMA), ""
    )
    actual = corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, "").collect()
    assert {row.doc_id: footer in row.text for row in actual} == {
        doc_id: doc_id == 0 for doc_id in range(6)
    }


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("line_dedup", []),
        ("near_dedup", [9001, 9002]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, removed
):
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()]
    docs_df = with_clashing_columns(create_small_df(spark, rows, SCHEMA))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, tables(spark, tmp_path, [])
    )
    remaining_ids = {doc_id for (doc_id,) in result_df.select("doc_id").collect()}
    assert [row[0] for row in rows if row[0] not in remaining_ids] == removed
    assert name == "packing" or result_df.dtypes == list(TABLES["documents"].items())


def test_line_dedup_stage_does_not_checkpoint_text(spark, monkeypatch):
    rows = [
        (doc_id, f"{generate_text(doc_id, 9)}\nPage {doc_id} of 9", "aa", None, None)
        for doc_id in range(6)
    ]
    docs_df = create_small_df(spark, rows, SCHEMA)
    checkpointed_schemas = []
    original_checkpoint = type(docs_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_schemas.append(df.schema.simpleString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs_df), "checkpoint", spy_checkpoint)
    line_deduped_df = corpus_pipeline.drop_template_lines(spark, docs_df, "")
    assert [row.doc_id for row in line_deduped_df.collect() if "Page" in row.text] == [
        0
    ]
    assert checkpointed_schemas and not [
        schema for schema in checkpointed_schemas if "string" in schema
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).count() == 0
