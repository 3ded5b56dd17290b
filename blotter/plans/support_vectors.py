"""Jobs that train support vector machine (SVM) classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import create_small_df, ensure_min_partitions
from blotter.models.classifiers import Classifier, score_distinct_rows, predict_encoded
from blotter.models.fitting import fit, fit_grid, build_param_grid
from blotter.models.kernel_svm import (
    KERNEL_ERROR,
    kernel_width,
    rbf_svm,
    squared_distance_quantiles,
)
from blotter.models.linear import linear_svm
from blotter.models.resampling import bootstrap, holdout, single_class_resamples
from blotter.models.search import FULL_SEARCH, Race, tune
from blotter.models.storage import save_model
from blotter.models.training import TrainingSet
from blotter.models.validation import compare_settings, held_out_confusion
from blotter.plans import steps
from blotter.sources.inputs import Inputs, load
from blotter.sources.outputs import Output, OutputFolder, resolve_output_folder

COSTS = {"half": 0.5, "one": 1.0, "two": 2.0}

_PERCENTILES = (90, 50, 10)


def linear_svm_holdout(
    spark: SparkSession, inputs: Inputs, output: Output = None, cost: float = 1.0
) -> DataFrame:
    """Fit linear SVMs on the indicator features and evaluate them on a holdout set."""
    out = resolve_output_folder(spark, output)
    split = holdout(steps.load_labelled_incidents(spark, inputs, out))
    model = steps.fit_and_evaluate(out, TrainingSet.of(split), linear_svm, cost=cost)
    margin = F.col("p_predicted").alias("margin")
    return steps.score_labelled_rows(model, split.rows).select(
        "id", "held_out", "observed", "predicted", margin
    )


def rbf_sigma_range(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate a sigma range for the RBF kernel exp(-sigma * d) from pairwise squared distances."""
    with TrainingSet.of(
        single_class_resamples(load(spark, inputs, "incidents"))
    ) as training:
        probabilities = [percentile / 100 for percentile in _PERCENTILES]
        distances = squared_distance_quantiles(training.samples[0], probabilities)
    rows = [(percentile, d, 1 / d) for percentile, d in zip(_PERCENTILES, distances)]
    return create_small_df(
        spark, rows, "percentile int, squared_distance double, sigma double"
    )


def rbf_svm_holdout(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    kernel_error: float = KERNEL_ERROR,
) -> DataFrame:
    """Fit RBF SVMs with three cost values and compare them on a holdout set."""
    out = resolve_output_folder(spark, output)
    split = holdout(steps.load_labelled_incidents(spark, inputs, out))
    costs = list(COSTS.values())
    with TrainingSet.of(split) as training:
        width = kernel_width(training.samples[0])
        learner = partial(rbf_svm, width=width, kernel_error=kernel_error)
        models = fit_grid(training, learner, build_param_grid(cost=costs))
        comparison = compare_settings(
            held_out_confusion(training, models), len(costs), 1
        )
    accuracies = {
        costs[row.setting_no - 1]: row.accuracy for row in comparison.grades.collect()
    }
    best_cost = costs[comparison.best]
    out.report("held_out_grades", width=width, accuracy=accuracies, best_cost=best_cost)
    _save_kernel_model(out, models[comparison.best][0])

    def add_predictions(df: DataFrame) -> DataFrame:
        for name, (model,) in zip(COSTS, models):
            prediction = F.col("predicted").alias(f"predicted_{name}")
            df = predict_encoded(model, df).select(*df.columns, prediction)
        return df

    scored_df = score_distinct_rows(
        training.design, split.rows, add_predictions
    ).withColumnRenamed("category", "observed")
    return scored_df.select(
        "id", "held_out", "observed", *[f"predicted_{name}" for name in COSTS]
    )


def rbf_svm_tuning(
    spark: SparkSession,
    inputs: Inputs,
    output: Output = None,
    costs: Sequence[float] = tuple(COSTS.values()),
    resamples: int = 25,
    kernel_error: float = KERNEL_ERROR,
    race: Race = FULL_SEARCH,
) -> DataFrame:
    """Tune the RBF SVM cost parameter by bootstrap accuracy and refit the best model.

    All fits share a kernel width estimated from the full dataset. Each fit has its own feature
    scaling and uses as many landmarks as needed to meet the `kernel_error` tolerance.
    """
    out = resolve_output_folder(spark, output)
    incidents = steps.load_labelled_incidents(spark, inputs, out)
    grid = build_param_grid(cost=costs)
    with (
        TrainingSet.of(
            bootstrap(ensure_min_partitions(incidents), resamples)
        ) as training,
        training.of_all_rows() as full_training,
    ):
        width = kernel_width(full_training.samples[0])
        learner = partial(rbf_svm, width=width, kernel_error=kernel_error)
        tuned = tune(training, learner, grid, race, out)
        _save_kernel_model(out, *fit(full_training, learner, **grid[tuned.best]))
    steps.report_settings(out, tuned, grid)
    sigma = F.lit(1 / width).alias("sigma")
    return steps.with_setting_params(tuned, grid, cost="double").select(
        "setting_no", "resample_no", "cost", sigma, "n_held_out", "accuracy", "is_best"
    )


def _save_kernel_model(out: OutputFolder, model: Classifier) -> None:
    """Save a kernel model and report its landmark count and kernel approximation error."""
    save_model(out, model)
    out.report(
        "kernel", landmarks=len(model.design.landmarks), error=model.design.error
    )
