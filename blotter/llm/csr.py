"""Compressed sparse row (CSR) matrices with transpose and multiplication, for token alignment."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from blotter.arrays import concat_ranges


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix of positive entries. Row r is `starts[r]:starts[r + 1]` of `columns` and `values`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(
        cls, starts: np.ndarray, columns: np.ndarray, width: int
    ) -> CsrMatrix:
        return cls(starts, columns, np.ones(len(columns)), width)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.arange(len(self.starts) - 1).repeat(np.diff(self.starts))

    def transposed(self) -> CsrMatrix:
        starts = _offsets(np.bincount(self.columns, minlength=self.width))
        order = np.argsort(self.columns, kind="stable")
        return CsrMatrix(
            starts, self.rows[order], self.values[order], len(self.starts) - 1
        )

    def __matmul__(self, other: CsrMatrix) -> CsrMatrix:
        """Multiply using Gustavson's algorithm (1978): each row is a weighted sum of `other`'s rows.

        The computation is vectorized over rows. Each has a dense accumulator spanning its first to
        last column, so time and memory are linear in the number of terms if the product is banded.
        """
        lengths = np.diff(other.starts)[self.columns]
        term_idx = concat_ranges(other.starts[self.columns], lengths)
        columns = other.columns[term_idx]
        products = self.values.repeat(lengths) * other.values[term_idx]
        term_offsets = _offsets(lengths)[self.starts]
        n_terms = np.diff(term_offsets)

        col_start, col_end = np.zeros((2, len(n_terms)), np.intp)
        nonempty_rows = np.flatnonzero(n_terms)
        col_start[nonempty_rows] = np.minimum.reduceat(
            columns, term_offsets[nonempty_rows]
        )
        col_end[nonempty_rows] = (
            np.maximum.reduceat(columns, term_offsets[nonempty_rows]) + 1
        )
        slot_offsets = _offsets(col_end - col_start)
        shifts = slot_offsets[:-1] - col_start
        accumulators = np.bincount(columns + shifts.repeat(n_terms), products)

        slots = np.flatnonzero(accumulators)
        starts = _offsets(accumulators != 0)[slot_offsets]
        return CsrMatrix(
            starts,
            slots - shifts.repeat(np.diff(starts)),
            accumulators[slots],
            other.width,
        )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum())
