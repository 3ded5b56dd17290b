"""Validate and reconcile class probabilities from external models, keyed by model and incident."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.levels import decode_level
from blotter.operators.joins import lookup_join, salted_join

SCORE_KEY = ["model_name", "incident_id"]


def has_valid_probabilities(classes: Sequence[str]) -> Column:
    """Check that `probabilities` has exactly one value in [0, 1] per class. Never returns null."""
    in_range = F.forall("probabilities", lambda p: p.between(0.0, 1.0))
    return F.coalesce(
        (F.size("probabilities") == len(classes)) & in_range, F.lit(False)
    )


def with_prediction(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add `is_valid` and, for valid rows, the most probable class and its probability.

    Ties resolve to the first class in `classes`.
    """
    argmax_position = F.array_position("probabilities", F.col("p_predicted")).cast(
        "int"
    )
    return (
        scores.withColumn("is_valid", has_valid_probabilities(classes))
        .withColumn(
            "p_predicted", F.when(F.col("is_valid"), F.array_max("probabilities"))
        )
        .withColumn("predicted", decode_level(argmax_position, classes))
    )


def with_observed_category(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `observed`, the category of the scored incident, or null if there is none."""
    labels = incidents.select(
        F.col("id").alias("incident_id"), F.col("category").alias("observed")
    )
    return salted_join(scores, labels, ["incident_id"])


def reconcile_scores(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Deduplicate valid scores to one row per model and incident.

    `probabilities` is null if the duplicates conflict.
    """
    min_probabilities = F.min("probabilities")
    max_probabilities = F.max("probabilities")
    consensus = F.when(min_probabilities == max_probabilities, min_probabilities)
    valid = scores.filter(has_valid_probabilities(classes))
    return valid.groupBy(*SCORE_KEY).agg(consensus.alias("probabilities"))


def get_rejected_scores(
    scores: DataFrame, reconciled: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return the invalid or conflicting scores that `reconcile_scores` rejected, with a `reason`."""
    is_valid = has_valid_probabilities(classes)
    conflicting_keys = reconciled.filter(F.col("probabilities").isNull()).select(
        *SCORE_KEY
    )
    conflicting = lookup_join(
        scores.filter(is_valid), conflicting_keys, SCORE_KEY, "left_semi"
    )
    invalid = scores.filter(~is_valid).withColumn("reason", F.lit("invalid"))
    return invalid.unionByName(conflicting.withColumn("reason", F.lit("conflicting")))
