from __future__ import annotations

import itertools
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.cluster import create_small_df
from blotter.llm import crf, language, queries
from blotter.llm.corpus import fold, load_table
from blotter.llm.word_features import TokenizedTexts
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.tables import frame, collect_sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(30)
    ]
    rows += [(None, None, "aa"), (1, "123", "dd"), (2, "unlabelled", None)]
    return language.fit_language_model(
        with_clashing_columns(create_small_df(spark, rows, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_forward_backward_matches_sum_over_all_paths(stretch):
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5, 3])
    emissions = rng.normal(0, 2, (3, 12))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(12), lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        scores = emissions[paths, positions].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(emissions, transitions, lengths, stretch)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_tokenizes_letter_runs_in_any_script():
    tokenized = TokenizedTexts.of(["Ab1ab, 𝒳é", "", "€", "ЛА ла"])
    assert tokenized.counts.tolist() == [3, 0, 0, 2] and tokenized.numbers.tolist() == [
        0,
        0,
        1,
        2,
        2,
    ]
    assert tokenized.spans.tolist() == [[0, 2], [3, 5], [7, 9], [0, 2], [3, 5]]


def test_code_switched_text_is_split_at_language_boundary(spark, model):
    first = generate_text(100, 40, "aa") + " shike"
    second = "brunost " + generate_text(100, 20, "bb")
    docs_df = documents(spark, [(1, f"{first} - {second}")])
    prediction = (
        language.identify_language(docs_df, model, with_spans=True).first().language
    )
    end = len(first) + 3 + len(second)
    assert list(map(tuple, prediction.spans)) == [
        (0, len(first), "aa"),
        (len(first) + 3, end, "bb"),
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(41 / 62, abs=0.02),
    )


def test_transitions_disambiguate_word_shared_by_two_languages(model):
    predictions = model.label(["kari ta sumo", "brunost ta veldra"], with_spans=True)
    assert [[lang for *_, lang in spans] for *_, spans in predictions] == [
        ["aa"],
        ["bb"],
    ]
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_long_text_is_scored_as_single_chain_of_per_word_emissions(model):
    words = " ".join(
        generate_text(i, 3, "aa" if i % 3 else "bb") + " ta no" for i in range(150)
    ).split()
    emissions = np.hstack(
        [model.emissions(TokenizedTexts.of([word]).vocabulary) for word in words]
    ).T
    forward, backward = np.zeros((2, *emissions.shape))
    for t in range(1, len(words)):
        prev_scores = forward[t - 1] + emissions[t - 1]
        next_scores = backward[-t] + emissions[-t]
        forward[t] = np.logaddexp.reduce(model.transitions.T + prev_scores, axis=1)
        backward[-t - 1] = np.logaddexp.reduce(model.transitions + next_scores, axis=1)
    joint = forward + emissions + backward
    expected = np.exp(joint - np.logaddexp.reduce(joint, axis=1, keepdims=True)).T
    marginals, _ = crf.forward_backward(
        emissions.T, model.transitions, np.array([len(words)])
    )
    np.testing.assert_allclose(marginals, expected, atol=1e-4)
    assert model.label([" ".join(words)]) == [
        ("aa", pytest.approx(expected[0].mean(), abs=1e-4))
    ]


def test_tie_resolves_to_first_language(model):
    weight_fields = ("weights", "lexicon_weights", "transitions")
    zeroed_model = replace(
        model, **{name: 0 * getattr(model, name) for name in weight_fields}
    )
    assert zeroed_model.label(["ла ми"]) == [("aa", pytest.approx(1 / 3, abs=1e-4))]


def test_edge_case_rows(spark, model):
    docs_df = documents(spark, [*edge_case_rows(), (1, "12 €€ ́")])
    actual = collect_sorted_tuples(
        language.identify_language(docs_df, model), "doc_id", "language.lang_pred"
    )
    assert [doc_id for doc_id, lang in actual if lang == "und"] == [1, 9000, 9001, 9002]
    assert actual[0] == (None, "aa") and actual[-4:] == [
        (9004, "aa"),
        *[(9005, "aa")] * 3,
    ]
    assert model.label(["", "7"]) == [("und", 0.0)] * 2


def test_filters_out_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(7, 30, lang) for lang in SYLLABLES)
    docs_df = documents(
        spark, [(1, generate_text(50, 9, "cc")), (2, mixed_text), (3, None), (4, "42")]
    )
    assert collect_sorted_tuples(
        language.filter_by_language_score(docs_df, model), "doc_id", "language"
    ) == [(1, "mine")]


def test_predicts_held_out_fold_without_label_leakage(spark, sample_dir):
    docs_df = load_table(spark, sample_dir, "documents")
    predictions = frame(queries.language_predictions(spark, sample_dir), "doc_id")
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == frame(docs_df, "doc_id").lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all()

    masked_df = docs_df.withColumn(
        "lang", F.when(fold(4) == 2, "zz").otherwise(F.col("lang"))
    )
    rerun_df = queries.language_predictions(
        spark, {"documents": masked_df.repartition(5)}
    )
    assert frame(rerun_df, "doc_id").lang_pred.equals(predictions.lang_pred)


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = language.fit_language_model(
        create_small_df(spark, [], LABELLED_SCHEMA)
    )
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert (
        collect_sorted_tuples(
            language.identify_language(docs_df, empty_model), "language.*"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(
        language.filter_by_language_score(docs_df, empty_model), "doc_id"
    ) == [(1,)]
    assert language.identify_language(documents(spark, []), model).collect() == []
