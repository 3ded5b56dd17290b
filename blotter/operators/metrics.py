"""Evaluation metrics for predictions.

`confusion_counts` makes the only pass over the scored rows. The classification metrics all read
its result, a table with the grouping keys `by`, `predicted`, `observed` and `n`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.levels import encode_level
from blotter.operators.counts import MAX_CROSSTAB_COLUMNS, count_by, crosstab_levels
from blotter.operators.selection import filter_not_null

# Probabilities are clipped this far from 0 and 1 before taking the logarithm.
PROBABILITY_CLIP = 1e-15

# Mean accuracies within this tolerance are treated as tied.
ACCURACY_TIE_TOLERANCE = 1e-12


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per `predicted` and `observed` pair, ignoring rows where either is null."""
    return count_by(
        filter_not_null(scored, "predicted", "observed"), *by, "predicted", "observed"
    )


def _class_totals(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the observed, predicted and true positive (`tp`) counts per class."""
    exploded = confusion.select(
        *by,
        "n",
        (F.col("predicted") == F.col("observed")).alias("is_right"),
        F.posexplode(F.array("observed", "predicted")).alias("side", "category"),
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    is_observed = F.col("side") == 0
    return exploded.groupBy(*by, "category").agg(
        count_where(is_observed).alias("n_observed"),
        count_where(~is_observed).alias("n_predicted"),
        count_where(is_observed & F.col("is_right")).alias("tp"),
    )


def confusion_matrix(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the dense confusion matrix in long format: one row per class pair, even if n = 0.

    Counts are summed over keys of `confusion` that are not in `by`, such as the resample. A group
    with more than `MAX_CROSSTAB_COLUMNS` classes raises an error before they are collected.
    """
    is_within_limit = F.count("*").over(Window.partitionBy(*by)) <= MAX_CROSSTAB_COLUMNS
    limit_error = F.raise_error(f"more than {MAX_CROSSTAB_COLUMNS:,} classes")
    class_pairs = (
        confusion.select(
            *by, F.explode(F.array("predicted", "observed")).alias("category")
        )
        .distinct()
        .withColumn(
            "category",
            F.when(is_within_limit, F.col("category")).otherwise(limit_error),
        )
        .groupBy(*by)
        .agg(F.collect_set("category").alias("classes"))
        .withColumn("predicted", F.explode("classes"))
        .select(
            *by,
            "predicted",
            F.explode("classes").alias("observed"),
            F.lit(0).alias("n"),
        )
    )
    cells = confusion.select(*class_pairs.columns).unionByName(class_pairs)
    return cells.groupBy(*by, "predicted", "observed").agg(F.sum("n").alias("n"))


def format_confusion_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot one `confusion_matrix` for display: predicted classes as rows, observed as columns."""
    classes = crosstab_levels(matrix, "observed")
    counts = F.array_sort(F.collect_list(F.struct("observed", "n")))["n"].alias(
        "counts"
    )
    rows = (
        matrix.coalesce(1)
        .groupBy("predicted")
        .agg(counts)
        .sortWithinPartitions("predicted")
    )
    count_exprs = [f"counts[{index}]" for index in range(len(classes))]
    return rows.selectExpr("predicted", *count_exprs).toDF("predicted", *classes)


def count_correct_and_incorrect(confusion: DataFrame) -> DataFrame:
    """Return two rows, for `is_right` true and false, with their count `n` and `share`."""
    is_correct = F.col("predicted") == F.col("observed")

    def summarize_outcome(value: bool) -> Column:
        n = F.coalesce(F.sum(F.when(is_correct == value, F.col("n"))), F.lit(0))
        share = F.try_divide(n, F.sum("n"))
        return F.struct(
            F.lit(value).alias("is_right"), n.alias("n"), share.alias("share")
        )

    outcomes = confusion.agg(
        F.array(summarize_outcome(True), summarize_outcome(False)).alias("outcomes")
    )
    return outcomes.select(F.inline("outcomes"))


def accuracy_kappa(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n, n_right, accuracy and Cohen's kappa (null if chance agreement is 1) per group."""
    n = F.sum("n_observed")
    accuracy = F.sum("tp") / n
    agreeing_pairs = F.sum(F.col("n_observed").cast("double") * F.col("n_predicted"))
    chance_agreement = agreeing_pairs / (n.cast("double") * n)
    return (
        _class_totals(confusion, by)
        .groupBy(*by)
        .agg(
            F.coalesce(n, F.lit(0)).alias("n"),
            F.coalesce(F.sum("tp"), F.lit(0)).alias("n_right"),
            accuracy.alias("accuracy"),
            F.try_divide(accuracy - chance_agreement, 1 - chance_agreement).alias(
                "kappa"
            ),
        )
    )


def class_rates(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute tp, fp, fn, tn and the derived rates per class; 0 / 0 is null."""
    window = Window.partitionBy(*by)
    total = F.col("total")
    observed = F.col("n_observed")
    predicted = F.col("n_predicted")
    tp = F.col("tp")
    tn = total - observed - predicted + tp
    sensitivity = F.try_divide(tp, observed)
    specificity = F.try_divide(tn, total - observed)
    return (
        _class_totals(confusion, by)
        .withColumns(
            {
                "total": F.sum(observed).over(window),
                "most": F.max(observed).over(window),
            }
        )
        .select(
            *by,
            "category",
            "tp",
            (predicted - tp).alias("fp"),
            (observed - tp).alias("fn"),
            tn.alias("tn"),
            sensitivity.alias("sensitivity"),
            specificity.alias("specificity"),
            F.try_divide(tp, predicted).alias("positive_value"),
            F.try_divide(tn, total - predicted).alias("negative_value"),
            (observed / total).alias("prevalence"),
            (tp / total).alias("detection_rate"),
            ((sensitivity + specificity) / 2).alias("balanced_accuracy"),
            (F.col("most") / total).alias("no_information_rate"),
        )
    )


def summarize_resample_metrics(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize `accuracy_kappa` rows, one per resample, giving each resample equal weight."""
    return metrics.groupBy(*by).agg(
        F.count("*").alias("resamples"),
        F.sum("n_right").alias("n_right"),
        F.sum(F.col("n") - F.col("n_right")).alias("n_wrong"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_samp("accuracy").alias("sd_accuracy"),
        F.avg("kappa").alias("mean_kappa"),
    )


def flag_best_setting(
    summary: DataFrame, setting: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `is_best` for each group's highest `mean_accuracy`; ties go to the smallest `setting`."""
    window = Window.partitionBy(*by)
    is_tied = (
        F.col("mean_accuracy")
        >= F.max("mean_accuracy").over(window) - ACCURACY_TIE_TOLERANCE
    )
    best_setting = F.min(F.when(F.col("is_best"), F.col(setting))).over(window)
    return summary.withColumn("is_best", is_tied).withColumn(
        "is_best", F.col(setting) == best_setting
    )


def log_losses(probabilities: Column, true_class: Column) -> dict[str, Column]:
    """Return two log loss columns, given a probability array and the 1-based true class index.

    `multiclass_loss` is the negative log probability of the true class; `binary_sum_loss` is the
    sum of the one-vs-rest binary log losses over all classes.
    """

    def clip(p: Column) -> Column:
        return F.least(
            F.greatest(p, F.lit(PROBABILITY_CLIP)), F.lit(1 - PROBABILITY_CLIP)
        )

    def binary_log_loss(p: Column, index: Column) -> Column:
        return -F.log(F.when(index + 1 == true_class, clip(p)).otherwise(1 - clip(p)))

    class_losses = F.transform(probabilities, binary_log_loss)
    return {
        "multiclass_loss": -F.log(clip(F.get(probabilities, true_class - 1))),
        "binary_sum_loss": F.aggregate(
            class_losses, F.lit(0.0), lambda acc, x: acc + x
        ),
    }


def encode_class_labels(scored: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Encode `predicted` and `observed` as 1-based indices into `classes`; null if not listed."""
    return scored.withColumns(
        {name: encode_level(F.col(name), classes) for name in ("predicted", "observed")}
    )


def regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n, rmse and r_squared (squared correlation) of numeric `predicted` and `observed`."""
    predicted = F.col("predicted").cast("double")
    observed = F.col("observed").cast("double")
    variance_product = F.var_pop(predicted) * F.var_pop(observed)
    return (
        filter_not_null(scored, "predicted", "observed")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.avg((predicted - observed) ** 2)).alias("rmse"),
            F.try_divide(F.covar_pop(predicted, observed) ** 2, variance_product).alias(
                "r_squared"
            ),
        )
    )
