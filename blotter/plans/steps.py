"""Shared training, scoring and reporting steps for the modelling jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import run_concurrently, ensure_min_partitions
from blotter.functions.levels import array_literal
from blotter.models.classifiers import Classifier, predict
from blotter.models.fitting import Learner, Setting, fit
from blotter.models.search import Tuned
from blotter.models.storage import save_model
from blotter.models.training import TrainingSet
from blotter.models.validation import (
    SettingComparison,
    held_out_confusion,
    held_out_predictions,
)
from blotter.operators import metrics
from blotter.operators.selection import union_incident_sources, labelled
from blotter.sources.inputs import Inputs, load
from blotter.sources.outputs import Output, OutputFolder
from blotter.sources.submissions import write_submission

SCORE_COLUMNS = ["observed", "predicted", "p_observed", "p_predicted"]


def load_labelled_incidents(
    spark: SparkSession, inputs: Inputs, rejects: Output = None
) -> DataFrame:
    return labelled(load(spark, inputs, "incidents", rejects=rejects))


def fit_and_save(
    out: OutputFolder, training: TrainingSet, learner: Learner, **setting: Any
) -> Classifier:
    """Fit a single model, release the training set and save the model."""
    with training:
        (model,) = fit(training, learner, **setting)
    save_model(out, model)
    return model


def fit_and_evaluate(
    out: OutputFolder, training: TrainingSet, learner: Learner, **setting: Any
) -> Classifier:
    """Like `fit_and_save`, but also report held-out accuracy, kappa and the confusion matrix."""
    with training:
        (model,) = fit(training, learner, **setting)
        confusion = held_out_confusion(training, [[model]])
    save_model(out, model)
    write_confusion(out, confusion)
    out.report("held_out_grades", **metrics.accuracy_kappa(confusion).first().asDict())
    return model


def refit_and_save_best(
    out: OutputFolder,
    training: TrainingSet,
    tuned: Tuned,
    learner: Learner,
    setting: Setting,
) -> None:
    """Refit the best setting on all rows and write its held-out predictions and confusion matrix."""
    run_concurrently(
        out.spark,
        [
            lambda: fit_and_save(out, training.of_all_rows(), learner, **setting),
            lambda: out.write(
                "held_out_predictions", held_out_predictions(training, tuned.models)
            ),
            lambda: write_confusion(out, tuned.confusion_of_best),
        ],
    )
    out.report("best_setting", **setting)


def score_labelled_rows(model: Classifier, labelled_df: DataFrame) -> DataFrame:
    """Add predictions to labelled rows and rename `category` to `observed`."""
    return predict(model, ensure_min_partitions(labelled_df)).withColumnRenamed(
        "category", "observed"
    )


def submit(
    out: OutputFolder,
    model: Classifier,
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
) -> DataFrame:
    """Write the submission and return the union of labelled and unlabelled predictions."""
    return union_incident_sources(
        score_labelled_rows(model, labelled_df),
        score_and_write_submission(out, model, unlabelled_df),
    )


def score_and_write_submission(
    out: OutputFolder, model: Classifier, unlabelled_df: DataFrame
) -> DataFrame:
    """Write the submission and return the scores of the unlabelled incidents.

    The scores are many times larger than the input rows, so they are recomputed rather than cached.
    """
    predictions = predict(
        model, ensure_min_partitions(unlabelled_df), probabilities=True
    )
    scores = predictions.select("id", "predicted", "p_predicted", "probabilities")
    write_submission(out, scores, model.classes)
    return scores


def write_confusion(out: OutputFolder, confusion: DataFrame) -> None:
    """Write the pooled confusion matrix in long format, and as a CSV with predictions as rows."""
    matrix = out.write("confusion", metrics.confusion_matrix(confusion))
    out.write_csv("confusion_matrix", metrics.format_confusion_matrix(matrix))


def report_correct_and_incorrect(
    out: OutputFolder, name: str, confusion: DataFrame
) -> None:
    outcomes = metrics.count_correct_and_incorrect(confusion).collect()
    stats = {is_correct: {"n": n, "share": share} for is_correct, n, share in outcomes}
    out.report(name, right=stats[True], wrong=stats[False])


def report_settings(
    out: OutputFolder, comparison: SettingComparison, grid: Sequence[Setting]
) -> list[dict[str, Any]]:
    """Report and return each setting with its mean `accuracy` and `kappa` across resamples.

    The report's `on_edge` lists parameters with at least three candidate values whose best value
    is the minimum or maximum, meaning the optimum may lie outside the grid.
    """
    mean_metrics = comparison.grades.groupBy("setting_no").agg(
        F.avg("accuracy"), F.avg("kappa")
    )
    results = [
        {**grid[setting_no - 1], "accuracy": accuracy, "kappa": kappa}
        for setting_no, accuracy, kappa in sorted(mean_metrics.collect())
    ]
    best = grid[comparison.best]
    param_values = {name: sorted({setting[name] for setting in grid}) for name in best}
    boundary_params = [
        name
        for name, values in param_values.items()
        if len(values) > 2 and best[name] not in values[1:-1]
    ]
    out.report("settings", tried=results, best=best, on_edge=boundary_params)
    return results


def with_setting_params(
    comparison: SettingComparison, grid: Sequence[Setting], **param_types: str
) -> DataFrame:
    """Return the comparison's metrics with a column added for each named hyperparameter."""
    setting_index = F.col("setting_no") - 1
    return comparison.grades.withColumns(
        {
            name: array_literal([s[name] for s in grid], dtype)[setting_index]
            for name, dtype in param_types.items()
        }
    )
