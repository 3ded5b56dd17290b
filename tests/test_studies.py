"""Test input fingerprints and the memory budget for hyperparameter tuning."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from blotter.models.fitting import fit, fit_grid, build_param_grid
from blotter.models.resampling import whole
from blotter.models.training import TrainingSet
from blotter.plans.steps import load_labelled_incidents
from blotter.sources.inputs import fingerprint
from tests import town
from tests.tables import table, collect_sorted_tuples

MAJORITY_CLASS_SHARE = town.labelled().category.value_counts(normalize=True).max()


def test_fingerprint_depends_on_which_column_is_null(spark):
    x_only_df, y_only_df = (table(spark, "incidents", [{axis: 5.0}]) for axis in "xy")
    assert fingerprint(x_only_df) != fingerprint(y_only_df)
    assert fingerprint(x_only_df.union(x_only_df)) != fingerprint(
        y_only_df.union(y_only_df)
    )


def test_fit_grid_shares_memory_budget_across_lanes(spark, town_dir):
    def learner(sample, number):
        active_fits.add(number)
        peak_concurrency[sample.training.lanes] = max(
            len(active_fits), peak_concurrency.get(sample.training.lanes, 0)
        )
        yield partial(lambda weights, block: weights, np.zeros(50))
        active_fits.remove(number)

    active_fits, peak_concurrency = set(), {}
    for lanes in (1, 4):
        with TrainingSet.of(
            whole(load_labelled_incidents(spark, town_dir)), lanes=lanes
        ) as training_set:
            fit_grid(
                training_set,
                learner,
                build_param_grid(number=range(8)),
                pass_bytes=8 * 800,
            )
    assert peak_concurrency == {1: 8, 4: 2}
