"""The common interface for designs. A design maps an incident to a model's numeric features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from blotter.features.matrix import DesignMatrix

# Sentinel code for a missing or unseen level.
NULL_CODE = -1


@dataclass(frozen=True)
class Splits:
    """Candidate tree splits. Split s tests whether `column[s]` is in bins `first[s]` to `last[s]`.

    Bins are numbered consecutively across all columns. `fill` holds the bin used for NULL_CODE in
    each column, and `bin_of_code` maps every other code to its bin.
    """

    column: np.ndarray
    first: np.ndarray
    last: np.ndarray
    feature: list[str]
    threshold: list[float | None]
    fill: np.ndarray
    bins: int
    bin_of_code: np.ndarray


class Design(Protocol):
    """A design implements `matrix` for linear models and networks, `splits` for trees, or both."""

    @property
    def encoded(self) -> list[str]:
        """The names of the few compact, non-null columns that `encode` adds."""

    @property
    def spread_by(self) -> list[str]:
        """The encoded columns to use as partition keys for training rows.

        Empty if encoded rows are rarely duplicated, so that repartitioning is not worthwhile.
        """

    @property
    def names(self) -> list[str]:
        """The feature names, excluding the intercept."""

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the encoded columns using native expressions that run in the JVM."""

    def matrix(self, codes: np.ndarray) -> DesignMatrix:
        """Expand a task's encoded rows into a design matrix."""

    def splits(self) -> Splits:
        """Return the candidate tree splits for encoded rows."""


def encoded_column_names(count: int) -> list[str]:
    return [f"_f{index}" for index in range(count)]
