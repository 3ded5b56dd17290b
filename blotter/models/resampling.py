"""Resampling strategies that split labelled rows into training and evaluation sets.

A resample is stored as a count per row rather than a copy of the data: the number of times the row
is drawn for training, where zero means held out. All resamples of a study therefore fit in one
array column, and their models are trained in the same passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.draws import bootstrap_count
from blotter.operators.sampling import DEFAULT_SEED, with_bags, with_folds, with_holdout


@dataclass(frozen=True)
class Resamples:
    """A set of `count` resamples. `rows` has a `category` and a `draws` array with one entry per resample."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, draws: Sequence[Column]) -> Resamples:
        return cls(
            df.withColumn("draws", F.array(*draws).cast("array<int>")), len(draws)
        )

    @property
    def draws(self) -> list[Column]:
        return [F.expr(f"draws[{index}]") for index in range(self.count)]

    def drawn_rows(self, resample: int = 0) -> DataFrame:
        """Return the training rows of one resample, without repeating rows drawn more than once."""
        return self.rows.filter(F.col("draws")[resample] > 0)

    def only(self, indices: range) -> Resamples:
        draws = F.slice("draws", indices.start + 1, len(indices))
        return Resamples(self.rows.withColumn("draws", draws), len(indices))

    def and_whole(self) -> Resamples:
        """Append a resample containing every row, for fitting the final model."""
        draws = F.array_append("draws", 1)
        return Resamples(self.rows.withColumn("draws", draws), self.count + 1)


def whole(df: DataFrame) -> Resamples:
    return Resamples.of(df, [F.lit(1)])


def single_class_resamples(df: DataFrame) -> Resamples:
    """Assign all rows to a single class, for unsupervised analysis of the features."""
    return whole(df.withColumn("category", F.lit("")))


def holdout_resamples(df: DataFrame) -> Resamples:
    """Build a train/test split from the existing `held_out` column."""
    return Resamples.of(df, [~F.col("held_out")])


def holdout(
    df: DataFrame, train_fraction: float = 0.75, seed: int = DEFAULT_SEED
) -> Resamples:
    return holdout_resamples(with_holdout(df, train_fraction, seed))


def cross_validation(
    df: DataFrame,
    folds: int,
    repeats: int = 1,
    stratified: bool = True,
    seed: int = DEFAULT_SEED,
) -> Resamples:
    """Build repeated k-fold resamples, ordered by repeat and then by held-out fold."""
    folds_df = with_folds(df, folds, repeats, ["category"] if stratified else [], seed)
    splits = [(repeat, fold + 1) for repeat in range(repeats) for fold in range(folds)]
    return Resamples.of(
        folds_df, [F.expr(f"folds[{repeat}] != {fold}") for repeat, fold in splits]
    )


def bootstrap(
    df: DataFrame, n_resamples: int = 25, seed: int = DEFAULT_SEED
) -> Resamples:
    return Resamples.of(
        df,
        [
            bootstrap_count(seed, replicate, "id")
            for replicate in range(1, n_resamples + 1)
        ],
    )


def bags(
    df: DataFrame, n_resamples: int, fraction: float = 0.5, seed: int = DEFAULT_SEED
) -> Resamples:
    """Draw independent subsamples without replacement, each of exactly floor(fraction * n) rows."""
    bagged_df = with_bags(df, n_resamples, fraction, seed).withColumnRenamed(
        "bags", "draws"
    )
    return Resamples(bagged_df, n_resamples)
