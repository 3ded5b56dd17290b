"""A compressed representation of one task's partition of a design matrix."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class PatternBlock:
    """A subset of design columns, stored as distinct row `patterns` and a pattern index per row."""

    columns: np.ndarray
    patterns: np.ndarray
    of_row: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the patterns by this block's weights, returning one row per pattern."""
        return self.patterns @ weights[self.columns]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum an array of shape (rows, k), grouped by each row's pattern."""
        sums = [
            np.bincount(self.of_row, column, len(self.patterns)) for column in values.T
        ]
        return np.column_stack(sums)


@dataclass(frozen=True)
class DesignMatrix:
    """A design matrix that stores each row as a pair of patterns. Column 0 is the intercept.

    A one-hot row combines one of a few hundred location-and-year patterns with one of a few
    thousand time-of-year patterns. Products are computed once per pattern, so each row costs two
    lookups regardless of the design's width. A numeric design has one pattern per row on the left
    and only the intercept on the right.
    """

    left: PatternBlock
    right: PatternBlock

    @classmethod
    def dense(cls, values: np.ndarray) -> DesignMatrix:
        n_rows, width = values.shape
        intercept = PatternBlock(
            np.array([0]), np.ones((1, 1)), np.zeros(n_rows, np.intp)
        )
        return cls(
            PatternBlock(np.arange(1, width + 1), values, np.arange(n_rows)), intercept
        )

    @property
    def sides(self) -> tuple[PatternBlock, PatternBlock]:
        return self.left, self.right

    @property
    def width(self) -> int:
        return len(self.left.columns) + len(self.right.columns)

    def squared(self) -> DesignMatrix:
        return DesignMatrix(
            *[replace(side, patterns=side.patterns**2) for side in self.sides]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute `X @ weights`."""
        product = self.left.times(weights).take(self.left.of_row, axis=0)
        product += self.right.times(weights).take(self.right.of_row, axis=0)
        return product

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute `X.T @ values` for an array of shape (rows, k)."""
        return self.from_pattern_totals(
            self.left.totals(values), self.right.totals(values)
        )

    def from_pattern_totals(
        self, left_totals: np.ndarray, right_totals: np.ndarray
    ) -> np.ndarray:
        """Compute `X.T @ values` from values pre-aggregated by each side's patterns."""
        product = np.empty((self.width, left_totals.shape[1]))
        product[self.left.columns] = self.left.patterns.T @ left_totals
        product[self.right.columns] = self.right.patterns.T @ right_totals
        return product

    def group_sums(
        self,
        row_indices: np.ndarray,
        groups: np.ndarray,
        weights: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Return the weighted sums of the selected rows by group, with shape (width, n_groups)."""

        def sum_by_pattern(side: PatternBlock) -> np.ndarray:
            flat_indices = side.of_row[row_indices] * n_groups + groups
            size = len(side.patterns) * n_groups
            return np.bincount(flat_indices.ravel(), weights.ravel(), size).reshape(
                -1, n_groups
            )

        return self.from_pattern_totals(
            sum_by_pattern(self.left), sum_by_pattern(self.right)
        )

    def pair_totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum row weights into a contingency table of left patterns by right patterns."""
        shape = len(self.left.patterns), len(self.right.patterns)
        flat_indices = self.left.of_row * shape[1] + self.right.of_row
        return np.bincount(flat_indices, weights, shape[0] * shape[1]).reshape(shape)

    def gram(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix `X.T @ diag(weights) @ X`."""
        pair_weights = self.pair_totals(weights)
        gram = np.empty((self.width, self.width))
        for side, totals in zip(
            self.sides, (pair_weights.sum(axis=1), pair_weights.sum(axis=0))
        ):
            gram[np.ix_(side.columns, side.columns)] = (
                side.patterns.T * totals
            ) @ side.patterns
        off_diagonal = self.left.patterns.T @ (pair_weights @ self.right.patterns)
        gram[np.ix_(self.left.columns, self.right.columns)] = off_diagonal
        gram[np.ix_(self.right.columns, self.left.columns)] = off_diagonal.T
        return gram


def distinct_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows of small integer codes (>= -1), returning unique rows and inverse indices."""
    row_keys = np.zeros(len(codes), np.int64)
    for column in codes.T:
        if row_keys.max(initial=0) >= 2**31:
            row_keys = np.unique(row_keys, return_inverse=True)[1]
        row_keys = row_keys * (int(column.max(initial=0)) + 2) + column + 1
    _, first_indices, row_keys = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    return codes[first_indices], row_keys
