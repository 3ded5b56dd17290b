"""Tests for the capacity and optimality of neural networks, mixture models and kernel machines."""

from __future__ import annotations

import itertools
import pickle

import numpy as np
import pytest
from blotter.models.classifiers import predict
from blotter.models.fitting import fit
from blotter.models.resampling import whole
from blotter.models.storage import load_model
from blotter.models.training import TrainingSet
from blotter.plans import support_vectors
from blotter.plans.steps import load_labelled_incidents
from tests import by_hand, town
from tests.tables import frame, table

LABELLED_ROWS = town.labelled()
CLASSES, Y = by_hand.one_hot_targets(LABELLED_ROWS)


@pytest.fixture(scope="module")
def whole_town(spark, town_dir):
    with TrainingSet.of(
        whole(load_labelled_incidents(spark, town_dir))
    ) as training_set:
        yield training_set


def outputs(model, training_set) -> np.ndarray:
    scored_df = predict(model, training_set.resamples.rows, probabilities=True)
    return np.stack(frame(scored_df).probabilities)


def test_distance_percentiles_approximate_exact_pairwise_percentiles(spark, town_dir):
    z = by_hand.scaled_indicators(town.rows("incidents"), town.rows("incidents"))
    distances = ((z[:, None] - z) ** 2).sum(axis=2)
    actual = support_vectors.rbf_sigma_range(spark, town_dir).collect()
    assert [row.percentile for row in actual] == [90, 50, 10]
    for percentile, distance, sigma in actual:
        low, high = np.percentile(
            distances[distances > 0], [percentile - 1, percentile + 1]
        )
        assert low <= distance <= high and sigma == 1 / distance


def test_sigma_range_is_empty_for_identical_rows(spark):
    inputs = {"incidents": table(spark, "incidents", [{"district": "A"}] * 3)}
    assert support_vectors.rbf_sigma_range(spark, inputs).isEmpty()


def test_best_cost_maximises_holdout_accuracy(spark, town_dir, out):
    holdout = frame(support_vectors.rbf_svm_holdout(spark, town_dir, out)).query(
        "held_out"
    )
    accuracies = {
        str(cost): (holdout[f"predicted_{name}"] == holdout.observed).mean()
        for name, cost in support_vectors.COSTS.items()
    }
    report = out.read_report("held_out_grades")
    assert report["accuracy"] == pytest.approx(accuracies)
    assert accuracies[str(report["best_cost"])] == max(accuracies.values())
    assert max(accuracies.values()) > 2 * Y.mean(axis=0).max()


def test_cost_is_tuned_by_bootstrap_and_model_is_refitted(spark, town_dir, out):
    metrics = support_vectors.rbf_svm_tuning(
        spark, town_dir, out, resamples=3
    ).toPandas()
    mean_accuracy = metrics.groupby("cost").accuracy.mean()
    report = out.read_report("settings")
    assert len(metrics) == 9 and set(metrics.cost[metrics.is_best]) == {
        mean_accuracy.idxmax()
    }
    assert [trial["accuracy"] for trial in report["tried"]] == pytest.approx(
        mean_accuracy.tolist()
    )
    assert (
        report["best"] == {"cost": mean_accuracy.idxmax()}
        and report["tried"][0]["kappa"] > 0.2
    )

    z = by_hand.scaled_indicators(LABELLED_ROWS, LABELLED_ROWS)
    distances = ((z[:, None] - z) ** 2).sum(axis=2)
    low, high = np.percentile(distances[distances > 0], [88, 92])
    (sigma,) = set(metrics.sigma)
    assert low <= 1 / sigma <= high and 1 / load_model(out).design.width == sigma
