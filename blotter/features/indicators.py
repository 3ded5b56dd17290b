"""One-hot encoded designs, with one block of indicator columns per categorical factor."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from operator import itemgetter

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cluster import collect_bounded
from blotter.features.design import NULL_CODE, Splits, encoded_column_names
from blotter.features.matrix import DesignMatrix, PatternBlock, distinct_rows
from blotter.functions.calendar import WEEKDAYS
from blotter.functions.levels import array_literal
from blotter.functions.text import token
from blotter.operators.counts import count_by, facet_counts, explode_facets
from blotter.operators.selection import union_incident_sources

# Models hold width-by-width matrices in memory, so the design width must be bounded.
MAX_WIDTH = 10_000


@dataclass(frozen=True)
class Factor:
    """A categorical feature: an SQL `expression` of type `kind`, with fixed or learned levels."""

    name: str
    expression: str
    kind: str = "string"
    levels: Sequence | None = None


@dataclass(frozen=True)
class Factors:
    """The terms of a design: single factors, and feature crosses given as pairs of their names."""

    singles: Sequence[Factor]
    crosses: Sequence[Sequence[str]] = ()

    @property
    def names(self) -> list[str]:
        return [factor.name for factor in self.singles]

    def values(self) -> list[Column]:
        return [F.expr(factor.expression).alias(factor.name) for factor in self.singles]

    def levels_as_text(self) -> dict[str, Column]:
        """Return each block's level as a string column, formatted as in the indicator names."""
        levels = {
            factor.name: F.expr(factor.expression).cast("string")
            for factor in self.singles
        }
        pairs = {"_".join(pair): map(levels.get, pair) for pair in self.crosses}
        return levels | {
            name: token(*members, separator="|") for name, members in pairs.items()
        }

    def as_columns(self) -> Factors:
        """Return an equivalent spec that reads each factor from the column `values` produces."""
        return replace(
            self, singles=[replace(f, expression=f.name) for f in self.singles]
        )


YEAR = Factor("year", "year(ts)", "int")
WEEKDAY = Factor("weekday", "day_of_week", levels=WEEKDAYS)
HOUR = Factor("hour", "hour(ts)", "int")
DISTRICT = Factor("district", "district")
MONTH = Factor("month", "month(ts)", "int")

CALENDAR_AND_DISTRICT = Factors(
    (YEAR, WEEKDAY, HOUR, DISTRICT, MONTH), [("district", "year")]
)
WEEKDAY_AND_DISTRICT = Factors((WEEKDAY, DISTRICT))

# Requires the columns added by `blotter.operators.contexts`.
PATROL_CONTEXT = Factors(
    (
        DISTRICT,
        Factor("day_part", "day_part"),
        Factor("month", "month", "int"),
        Factor("day_decade", "day_decade", "int"),
    )
)


@dataclass(frozen=True)
class IndicatorDesign:
    """A fixed one-hot layout: one block per single factor, followed by one per feature cross.

    For each block, a row is encoded as the design column index of its active indicator. A level
    that is null or was not seen in training is encoded as NULL_CODE, which means all zeros.
    """

    factors: Factors
    levels: dict[str, list]

    @classmethod
    def fit(
        cls, df: DataFrame, factors: Factors = CALENDAR_AND_DISTRICT
    ) -> IndicatorDesign:
        """Learn the sorted levels of every block in one pass."""
        blocks = {factor.name: [factor.name] for factor in factors.singles}
        blocks |= {"_".join(pair): list(pair) for pair in factors.crosses}
        masked_cols = {
            factor.name: F.when(
                F.col(factor.name).isin(*factor.levels), F.col(factor.name)
            )
            for factor in factors.singles
            if factor.levels
        }
        counts_df = count_by(
            df.select(*factors.values()).withColumns(masked_cols), *factors.names
        )
        level_rows = collect_bounded(
            facet_counts(counts_df, blocks), MAX_WIDTH, "indicators"
        )
        levels = {
            block: sorted(
                itemgetter(*members)(row) for row in level_rows if row.facet == block
            )
            for block, members in blocks.items()
        }
        fixed = {
            factor.name: list(factor.levels)
            for factor in factors.singles
            if factor.levels
        }
        return cls(factors, levels | fixed)

    @classmethod
    def fit_treatment(
        cls, df: DataFrame, factors: Factors = WEEKDAY_AND_DISTRICT
    ) -> IndicatorDesign:
        """Fit a full-rank design of the single factors using treatment (dummy) coding.

        The first sorted level of each factor is dropped as its baseline.
        """
        full = cls.fit(df, Factors(factors.singles))
        return replace(
            full,
            levels={name: sorted(levels)[1:] for name, levels in full.levels.items()},
        )

    @property
    def width(self) -> int:
        return sum(len(levels) for levels in self.levels.values())

    @property
    def most_cells(self) -> int:
        """An upper bound on the number of distinct encoded rows."""
        return math.prod(len(levels) + 1 for levels in self.levels.values())

    @property
    def names(self) -> list[str]:
        return [
            (
                f"{block}={level}"
                if block in self.factors.names
                else f"{block}={level[0]}|{level[1]}"
            )
            for block, levels in self.levels.items()
            for level in levels
        ]

    @property
    def block_of_column(self) -> np.ndarray:
        sizes = [len(levels) for levels in self.levels.values()]
        return np.repeat(np.arange(len(sizes)), sizes)

    @property
    def encoded(self) -> list[str]:
        return encoded_column_names(len(self.levels))

    @property
    def is_crossed(self) -> np.ndarray:
        """A boolean mask of the blocks that are a feature cross or a member of one."""
        members = {
            name for pair in self.factors.crosses for name in (*pair, "_".join(pair))
        }
        return np.array([block in members for block in self.levels])

    @property
    def spread_by(self) -> list[str]:
        uncrossed = [
            name for name, crossed in zip(self.encoded, self.is_crossed) if not crossed
        ]
        return uncrossed or self.encoded

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each block's design column index, derived from the factors' level positions."""
        sizes = [len(levels) for levels in self.levels.values()]
        offsets = dict(zip(self.levels, accumulate(sizes, initial=0)))
        positions, columns = {}, []
        for factor in self.factors.singles:
            levels, name = array_literal(self.levels[factor.name], factor.kind), _place(
                factor.name
            )
            position = F.array_position(levels, F.expr(factor.expression))
            positions[name] = F.coalesce(position.cast("int"), F.lit(0))
            columns.append(
                F.expr(
                    f"if({name} > 0, {name} - 1 + {offsets[factor.name]}, {NULL_CODE})"
                )
            )
        for pair in self.factors.crosses:
            columns.append(self._crossed_column(*pair, offsets["_".join(pair)]))
        return (
            df.withColumns(positions)
            .withColumns(dict(zip(self.encoded, columns)))
            .drop(*positions)
        )

    def _crossed_column(self, first: str, second: str, offset: int) -> Column:
        """Look up a feature cross's design column index by its two factors' level positions."""
        first_levels = self.levels[first]
        second_levels = self.levels[second]
        lookup = np.full((len(first_levels) + 1, len(second_levels) + 1), NULL_CODE)
        for column, (a, b) in enumerate(self.levels[f"{first}_{second}"], offset):
            lookup[first_levels.index(a) + 1, second_levels.index(b) + 1] = column
        flat_index = F.col(_place(first)) * lookup.shape[1] + F.col(_place(second))
        return array_literal(lookup.ravel().tolist(), "int")[flat_index]

    def indices(self) -> dict[str, Column]:
        """Return each block's active design column index for encoded rows, or null if all zeros."""
        indices = (F.nullif(F.col(name), F.lit(NULL_CODE)) for name in self.encoded)
        return dict(zip(self.levels, indices))

    def indicators(self) -> Column:
        """Expand an encoded row into its full design row, as an array of 0s and 1s."""
        indicator_exprs = (
            f"int({self.encoded[block]} = {column})"
            for column, block in enumerate(self.block_of_column)
        )
        return F.expr(f"cast(array({', '.join(indicator_exprs)}) as array<int>)")

    def vector(self) -> Column:
        """Expand an encoded row into a feature vector for MLlib estimators."""
        return array_to_vector(self.indicators())

    def dense(self, codes: np.ndarray) -> np.ndarray:
        """Expand encoded rows into a dense matrix with a leading intercept column."""
        rows = np.zeros((len(codes), self.width + 1))
        np.put_along_axis(rows, codes.astype(np.intp) + 1, 1.0, axis=1)
        rows[:, 0] = 1.0
        return rows

    def matrix(self, codes: np.ndarray) -> DesignMatrix:
        def build_side(block_mask: np.ndarray, has_intercept: bool) -> PatternBlock:
            columns = np.flatnonzero(
                np.append(has_intercept, block_mask[self.block_of_column])
            )
            patterns, inverse = distinct_rows(codes[:, block_mask])
            return PatternBlock(
                columns, self.dense(patterns).take(columns, axis=1), inverse
            )

        return DesignMatrix(
            build_side(self.is_crossed, False), build_side(~self.is_crossed, True)
        )

    def splits(self) -> Splits:
        bins = np.arange(self.width)
        fill = np.full(len(self.levels), NULL_CODE)
        thresholds = [None] * self.width
        return Splits(
            self.block_of_column,
            bins,
            bins,
            self.names,
            thresholds,
            fill,
            self.width,
            bins,
        )


def compute_level_coverage(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    factors: Factors = CALENDAR_AND_DISTRICT,
) -> DataFrame:
    """Report the count and share of each block's raw levels per table, and which tables have them."""
    counts_df = count_by(
        union_incident_sources(labelled_df, unlabelled_df), "source", *factors.values()
    )
    levels = factors.as_columns().levels_as_text()
    totals = {"labelled": labelled_df.count(), "unlabelled": unlabelled_df.count()}
    n = {
        name: F.sum(F.when(F.col("source") == name, F.col("n")).otherwise(0))
        for name in totals
    }
    status = (
        F.when(n["labelled"] == 0, "unlabelled_only")
        .when(n["unlabelled"] == 0, "labelled_only")
        .otherwise("both")
    )
    return (
        explode_facets(counts_df, levels)
        .groupBy(F.col("facet").alias("block"), F.col("period").alias("level"))
        .agg(
            *[n[name].alias(f"n_{name}") for name in totals],
            *[
                F.try_divide(n[name], F.lit(totals[name])).alias(f"share_{name}")
                for name in totals
            ],
            status.alias("status"),
        )
    )


def _place(factor_name: str) -> str:
    return f"_{factor_name}_place"
