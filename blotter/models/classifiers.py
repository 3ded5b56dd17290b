"""Fitted classifiers and functions for scoring DataFrames."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.arrays import numpy_to_list_array
from blotter.cluster import get_default_parallelism, ship_library
from blotter.features.design import Design
from blotter.functions.levels import decode_level, encode_level
from blotter.operators.joins import lookup_join

# Sentinel score for a class with no training rows: it is never predicted and has zero probability.
NEVER = -1e30


@dataclass(frozen=True)
class Classifier(ABC):
    """Base classifier. Scores within `tie` of the maximum are tied, and ties go to the first class."""

    design: Design
    classes: list[str]
    tie: float = field(default=0.0, kw_only=True)

    @abstractmethod
    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Return (n_rows, n_classes) scores for encoded rows; higher means more likely."""

    @property
    def has_probabilities(self) -> bool:
        return True

    def outputs(self, scores: np.ndarray) -> np.ndarray:
        """Convert scores to per-class outputs, which are probabilities if the model supports them."""
        return softmax(scores)

    def winners(self, scores: np.ndarray) -> np.ndarray:
        if not self.tie:
            return scores.argmax(axis=1)
        return (scores >= scores.max(axis=1, keepdims=True) - self.tie).argmax(axis=1)


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """A classifier with one linear score per class. `link` maps scores to outputs."""

    weights: np.ndarray
    link: Literal["softmax", "sigmoid", "identity"] = "softmax"

    @property
    def has_probabilities(self) -> bool:
        return self.link != "identity"

    def scores(self, codes: np.ndarray) -> np.ndarray:
        return self.design.matrix(codes).times(self.weights)

    def outputs(self, scores: np.ndarray) -> np.ndarray:
        if self.link == "sigmoid":
            return softmax(-np.logaddexp(0, -scores))
        return scores if self.link == "identity" else softmax(scores)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def expand_to_all_classes(
    weights: np.ndarray, present_classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Expand weights fitted on `present_classes`, giving absent classes an intercept of `NEVER`."""
    expanded = np.zeros((len(weights), n_classes))
    expanded[0] = NEVER
    expanded[:, present_classes] = weights
    return expanded


def predict(model: Classifier, df: DataFrame, probabilities: bool = False) -> DataFrame:
    """Score a batch or streaming DataFrame without a shuffle.

    Adds `predicted`, plus the model's outputs for the predicted and observed classes, `p_predicted`
    and `p_observed`. If `probabilities` is set, also adds all outputs as an array in class order.
    """
    encoded_df = model.design.encode(df)
    return predict_encoded(model, encoded_df, probabilities).drop(*model.design.encoded)


def score_distinct_rows(
    design: Design, df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `score_fn` to the distinct encoded rows and join the new columns back to `df`.

    Useful when the model is expensive to evaluate and the design has few distinct rows.
    """
    encoded_df = design.encode(df)
    distinct_df = (
        encoded_df.select(*design.encoded)
        .distinct()
        .repartition(get_default_parallelism(df))
    )
    return lookup_join(encoded_df, score_fn(distinct_df), design.encoded, "inner").drop(
        *design.encoded
    )


def predict_deduplicated(model: Classifier, df: DataFrame) -> DataFrame:
    """Like `predict` with probabilities, but score each distinct encoded row only once."""
    scored_df = score_distinct_rows(
        model.design, df, partial(predict_encoded, model, probabilities=True)
    )
    category = _category_or_null(df)
    p_observed = F.coalesce(
        F.get("probabilities", encode_level(category, model.classes) - 1), F.lit(0.0)
    )
    return scored_df.withColumn("p_observed", F.when(category.isNotNull(), p_observed))


def predict_encoded(
    model: Classifier, df: DataFrame, probabilities: bool = False
) -> DataFrame:
    """Like `predict`, but for rows already encoded by the model's design."""
    ship_library(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    fields = {"number": "int", "p_predicted": "double", "p_observed": "double"}
    if probabilities:
        fields["probabilities"] = "array<double>"

    def score_batch(observed: pa.Array, *codes: pa.Array) -> pa.Array:
        scores = model_bc.value.scores(np.column_stack(codes))
        predicted = model_bc.value.winners(scores)
        outputs = model_bc.value.outputs(scores)
        row_indices = np.arange(len(scores))
        labels = np.asarray(observed)
        columns = [
            (predicted + 1).astype(np.int32),
            outputs[row_indices, predicted],
            np.where(labels > 0, outputs[row_indices, labels - 1], 0.0),
            numpy_to_list_array(outputs),
        ]
        return pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

    score_udf = F.arrow_udf(
        score_batch, ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )
    category = _category_or_null(df)
    observed = F.coalesce(encode_level(category, model.classes), F.lit(0))
    return df.withColumn("_scored", score_udf(observed, *model.design.encoded)).select(
        *df.columns,
        decode_level(F.col("_scored.number"), model.classes).alias("predicted"),
        "_scored.p_predicted",
        F.when(category.isNotNull(), F.col("_scored.p_observed")).alias("p_observed"),
        *(["_scored.probabilities"] if probabilities else []),
    )


def _category_or_null(df: DataFrame) -> Column:
    return F.col("category") if "category" in df.columns else F.lit(None).cast("string")
