from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.cluster import create_small_df
from blotter.llm import positive_unlabelled as pu
from blotter.llm import queries
from blotter.llm.corpus import fold, load_table
from blotter.llm.quality import score_quality
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.tables import frame


def make_positive_unlabelled_data(prior, n=4000):
    """Return positive samples, unlabelled samples with the given class prior, and the latter's true labels."""
    rng = np.random.default_rng(0)
    labels = rng.random(n) < prior
    points = [rng.normal(size=(n, 2)) + 3 * shift for shift in (1, labels[:, None])]
    return *[np.insert(rows, 0, 1, axis=1) for rows in points], labels


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negatives(prior):
    positive, unlabelled, labels = make_positive_unlabelled_data(prior)
    ranker = pu.fit_ranker(positive, unlabelled, 1e-3)
    counts = (
        np.histogram(pu.sigmoid(rows @ ranker), 500, (0, 1))[0]
        for rows in (positive, unlabelled)
    )
    estimated_prior = pu.estimate_prior(*counts)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    weights = pu.minimise_risk(ranker, positive, unlabelled, estimated_prior, 1e-3)
    assert ((unlabelled @ weights > 0) == labels).mean() > 0.96


def test_minimised_risk_matches_grid_search():
    def compute_objective(weights):
        (positive_risk, _), (negative_risk, _) = pu.compute_risks(
            np.array(weights), positive, unlabelled, 0.5
        )
        return positive_risk + max(negative_risk, 0) + 1e-4 * weights[1] ** 2 / 2

    positive, unlabelled = (
        rows[:, :2] for rows in make_positive_unlabelled_data(0.5, 500)[:2]
    )
    grid = itertools.product(np.linspace(-20, 0, 81), np.linspace(0, 12, 49))
    fitted = pu.minimise_risk(np.zeros(2), positive, unlabelled, 0.5, 1e-4)
    assert compute_objective(fitted) < min(map(compute_objective, grid)) + 1e-4


def test_risk_is_unbiased_and_gradient_matches_finite_difference():
    positive, unlabelled, labels = make_positive_unlabelled_data(0.6, 100_000)
    weights = np.array([-1.0, 0.5, 0.2])
    step = np.array([0, 1e-6, 0])
    baseline, perturbed = (
        pu.compute_risks(weights + delta, positive, unlabelled, labels.mean())
        for delta in (0, step)
    )
    assert baseline[1][0] == pytest.approx(
        (pu.sigmoid(unlabelled @ weights) * ~labels).mean(), abs=0.002
    )
    for (risk, gradient), (perturbed_risk, _) in zip(baseline, perturbed):
        assert perturbed_risk - risk == pytest.approx(gradient @ step, rel=1e-4)


def test_predicts_holdout_labels_without_leakage(spark, sample_dir):
    docs, labels = (
        load_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = frame(queries.quality_scores(spark, sample_dir), "doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(frame(labels, "doc_id"))
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9

    flipped = F.when(fold(5) == 0, 1 - F.col("quality")).otherwise(F.col("quality"))
    tables = {
        "documents": docs.repartition(5),
        "labels": labels.withColumn("quality", flipped),
    }
    assert frame(queries.quality_scores(spark, tables), "doc_id").equals(scores)


def test_edge_case_rows_are_scored_and_synthetic_junk_scores_low(spark):
    clean_rows = [(i, generate_text(i, 40 + i)) for i in range(300)]
    junk_rows = [
        (500 + i, "$$ ".join(generate_text(i, 60).split())) for i in range(100)
    ]
    trusted_df = create_small_df(
        spark, zip([*range(0, 300, 2), 0, None, -5]), "doc_id long"
    )
    scores = frame(
        score_quality(
            documents(spark, clean_rows + junk_rows + edge_case_rows()), trusted_df
        ),
        "doc_id",
    )
    assert len(scores) == 409 and scores.score.between(0, 1).all()
    assert (scores.score[:300] > 0.3).mean() > 0.97 and scores.score[
        300:400
    ].max() < 0.3


def test_empty_trusted_set_or_corpus(spark):
    empty_trusted_df = create_small_df(spark, [], "doc_id long")
    assert (
        score_quality(documents(spark, [(1, "a")]), empty_trusted_df).first().score
        == 0.5
    )
    assert score_quality(documents(spark, []), empty_trusted_df).count() == 0
