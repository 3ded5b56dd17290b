"""Document quality classifier trained on trusted documents and unlabelled web text."""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.arrays import list_array_to_numpy
from blotter.cluster import materialize
from blotter.llm import positive_unlabelled as pu
from blotter.llm.batches import apply_text_udf
from blotter.llm.corpus import lookup_table, text_or_empty

# Non-ASCII bytes are classed as lowercase letters to avoid penalising any writing system.
# Unlisted bytes fall into an extra class for symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:?'\"()-",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _kind, _members in enumerate(_BYTE_CLASSES):
    _BYTE_TO_CLASS[list(_members)] = _kind

N_FEATURES = _N_BYTE_CLASSES**2 + 5

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Linear model over `text_features`, with its class prior (the fraction of good documents)."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(self.weights), lambda value, weight: value * weight
        )
        margin = F.aggregate(terms, F.lit(self.bias), lambda acc, x: acc + x)
        return (1 + F.tanh(margin / 2)) / 2


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Score each document from 0 to 1, using the `doc_id`s in `trusted` as the only labels.

    Returns one row per input row: `doc_id`, `score` and the estimated `class_prior`. Scores depend
    only on the text, so duplicate rows get the same score. Null text is treated as empty. With no
    trusted documents, every score is 0.5. Very long texts are processed in full, and empty input
    returns no rows.

    Texts are scanned once. The weights are fitted on at most `sample_size` trusted and `sample_size`
    unlabelled texts, while the class prior is estimated from the full data.
    """
    spark = docs.sparkSession
    features = apply_text_udf(
        spark, lambda texts: list(map(text_features, texts)), "array<float>"
    )
    features_df = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        features.alias("features"),
    )
    features_df = materialize(features_df)
    trusted_ids = lookup_table(trusted.select("doc_id").distinct(), "doc_id")
    model = fit_quality_model(
        trusted_ids.join(features_df, "left_semi"), features_df, sample_size
    )
    score = model.score(F.col("features"))
    return features_df.select(
        "doc_id", score.alias("score"), F.lit(model.prior).alias("class_prior")
    )


def fit_quality_model(
    positive: DataFrame, unlabelled: DataFrame, sample_size: int
) -> QualityModel:
    """Fit a model on the `features` of both DataFrames, deduplicating each by `text_hash`."""
    positive, unlabelled = (
        materialize(df.select("text_hash", "features").dropDuplicates(["text_hash"]))
        for df in (positive, unlabelled)
    )
    x_pos, x_unl = _sample_features(positive, sample_size), _sample_features(
        unlabelled, sample_size
    )
    if not len(x_pos):
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    # Floor the standard deviation so scaling doesn't amplify noise in near-constant features.
    mean = x_unl.mean(axis=0)
    std = np.maximum(x_unl.std(axis=0), 0.05)
    x_pos, x_unl = (np.insert((x - mean) / std, 0, 1.0, axis=1) for x in (x_pos, x_unl))

    def to_unscaled_model(weights: np.ndarray, prior: float) -> QualityModel:
        coefficients = weights[1:] / std
        return QualityModel(
            coefficients, float(weights[0] - coefficients @ mean), prior
        )

    ranker = pu.fit_ranker(x_pos, x_unl, penalty=2 / len(x_pos))
    ranker_score = to_unscaled_model(ranker, math.nan).score(F.col("features"))
    prior = pu.estimate_prior(
        _score_histogram(positive, ranker_score),
        _score_histogram(unlabelled, ranker_score),
    )
    # Warm-start from the ranker, shifting its intercept to accept a `prior` fraction of unlabelled rows.
    initial_weights = (
        ranker - np.quantile(x_unl @ ranker, 1 - prior) * np.eye(len(ranker))[0]
    )
    return to_unscaled_model(
        pu.minimise_risk(initial_weights, x_pos, x_unl, prior, penalty=1 / len(x_pos)),
        prior,
    )


def text_features(text: bytes) -> np.ndarray:
    """Compute language-agnostic features over the full text.

    The features are the square roots of the byte-class bigram frequencies and of the fractions of
    consecutively repeated words, distinct words and distinct lines, followed by the log text length
    and log mean word length.
    """
    byte_classes = _BYTE_TO_CLASS[np.frombuffer(b" " + text + b" ", np.uint8)]
    bigram_counts = np.bincount(
        byte_classes[:-1] * _N_BYTE_CLASSES + byte_classes[1:],
        minlength=_N_BYTE_CLASSES**2,
    )
    words = text.split() or [b""]
    lines = text.split(b"\n")
    repetition_ratios = [
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(set(words)) / len(words),
        len(set(lines)) / len(lines),
    ]
    sqrt_ratios = np.sqrt(
        np.append(bigram_counts / bigram_counts.sum(), repetition_ratios)
    )
    return np.append(sqrt_ratios, np.log1p([len(text), len(text) / len(words)])).astype(
        np.float32
    )


def _sample_features(df: DataFrame, sample_size: int) -> np.ndarray:
    """Deterministically sample the feature vectors with the smallest text hashes.

    Pre-filtering on the hash saves every task from sending its own top `sample_size` rows.
    """
    sort_key = F.pmod("text_hash", F.lit(2**53))
    candidates = df.filter(sort_key / 2**53 < 2 * sample_size / max(df.count(), 1))
    sample = (
        candidates.orderBy(sort_key).limit(sample_size).select("features").toArrow()
    )
    return list_array_to_numpy(sample["features"], N_FEATURES).astype(float)


def _score_histogram(df: DataFrame, score: Column) -> np.ndarray:
    counts = np.zeros(_SCORE_BINS + 1)
    for bin_index, count in df.groupBy(F.floor(score * _SCORE_BINS)).count().collect():
        counts[bin_index] = count
    return counts
