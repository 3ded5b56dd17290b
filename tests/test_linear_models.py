"""Tests that linear models converge to the same optimum as dense solvers and MLlib."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from blotter.features.indicators import IndicatorDesign
from blotter.functions.levels import encode_level
from blotter.plans import preparation, support_vectors
from blotter.plans.steps import load_labelled_incidents
from tests import by_hand, town
from tests.by_hand import indicators, one_hot_targets, add_intercept
from tests.tables import frame

LABELLED_ROWS = town.labelled()
CLASSES, Y = one_hot_targets(LABELLED_ROWS)


def get_true_class_probabilities(probabilities, classes):
    return (
        probabilities * (LABELLED_ROWS.category.to_numpy()[:, None] == classes)
    ).sum(axis=1)


def fit_reference_logistic(train_rows):
    (classes, y), x = one_hot_targets(train_rows), indicators(train_rows, train_rows)
    return classes, by_hand.logistic_probabilities(
        x, y, indicators(train_rows, LABELLED_ROWS)
    )


def compute_mllib_probabilities(spark, town_dir, **penalty_params):
    incidents_df = load_labelled_incidents(spark, town_dir)
    design = IndicatorDesign.fit(incidents_df)
    label = encode_level(F.col("category"), CLASSES.tolist()) - 1
    train_df = design.encode(incidents_df).withColumns(
        {"features": design.vector(), "label": label}
    )
    model = LogisticRegression(
        family="multinomial", maxIter=150, tol=1e-9, **penalty_params
    ).fit(train_df)
    scored_df = model.transform(train_df).select(
        "id", vector_to_array("probability").alias("p")
    )
    return np.stack(frame(scored_df).p)


def test_linear_svm_margins_match_reference(spark, town_dir):
    actual = frame(support_vectors.linear_svm_holdout(spark, town_dir))
    train_rows = LABELLED_ROWS[~actual.held_out]
    x, (_, y) = add_intercept(indicators(train_rows, train_rows)), one_hot_targets(
        train_rows
    )
    weights = by_hand.fit_one_vs_rest(
        x, y, lambda margin: -2 * np.maximum(1 - margin, 0), 2
    )
    expected = add_intercept(indicators(train_rows, LABELLED_ROWS)) @ weights
    np.testing.assert_allclose(actual.margin, expected.max(axis=1), atol=1e-3)


def test_pca_variances_match_svd(spark, town_dir):
    actual = frame(preparation.pca_variance_shares(spark, town_dir), "component")
    rows = town.rows("incidents")
    singular_values = np.linalg.svd(
        by_hand.scaled_indicators(rows, rows), compute_uv=False
    )
    np.testing.assert_allclose(
        actual.variance, singular_values**2 / (len(rows) - 1), atol=1e-9
    )
    assert actual.cumulative_percent.iloc[-1] == pytest.approx(100)
