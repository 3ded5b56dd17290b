"""First and second moments of a design matrix, used for standardisation and principal components."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class ClassMoments:
    """Per-class sums and sums of squares of X. Index 0 is the intercept."""

    class_sums: np.ndarray
    class_squares: np.ndarray

    @property
    def rows(self) -> float:
        return self.class_rows.sum()

    @property
    def class_rows(self) -> np.ndarray:
        return self.class_sums[0]

    @cached_property
    def present(self) -> np.ndarray:
        """Indices of the classes that have training rows."""
        return np.flatnonzero(self.class_rows)


@dataclass(frozen=True)
class Moments(ClassMoments):
    """Per-class sums and the Gram matrix X'X.

    The standardised features Z are never materialised, as that would make sparse rows dense. Since
    Z = X @ T for a small matrix T, weights and sums are transformed instead.
    """

    gram: np.ndarray

    @cached_property
    def means(self) -> np.ndarray:
        return self.gram[0, 1:] / self.rows

    @cached_property
    def scales(self) -> np.ndarray:
        """Inverse sample standard deviation per feature. Constant features get 0, which drops them."""
        population_variances = np.diag(self.gram)[1:] / self.rows - self.means**2
        variances = population_variances * self.rows / max(self.rows - 1, 1)
        return np.where(variances > 0, variances, np.inf) ** -0.5

    def raw_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert `weights` on Z to weights on X that produce the same scores."""
        coefficients = weights[1:] * self.scales[:, None]
        return np.vstack(
            [
                weights[0] - (self.means[:, None] * coefficients).sum(axis=0),
                coefficients,
            ]
        )

    def standardized_sums(self, sums: np.ndarray) -> np.ndarray:
        """Convert X'V to Z'V."""
        centred = sums[1:] - self.means[:, None] * sums[0]
        return np.vstack([sums[0], centred * self.scales[:, None]])

    @cached_property
    def standardized_gram(self) -> np.ndarray:
        return self.standardized_sums(self.standardized_sums(self.gram).T)

    def principal_variances(self, min_variance: float = 1e-8) -> np.ndarray:
        """Return the eigenvalues of the non-constant features' correlation matrix, largest first."""
        non_constant = np.flatnonzero(self.scales) + 1
        correlations = self.standardized_gram[np.ix_(non_constant, non_constant)] / max(
            self.rows - 1, 1
        )
        variances = np.linalg.eigvalsh(correlations)[::-1]
        return np.where(variances < min_variance, 0.0, variances)


def pseudo_inverse(covariance: np.ndarray, min_variance: float = 1e-11) -> np.ndarray:
    """Return the pseudo-inverse of a correlation-scale matrix, ignoring zero-variance directions.

    Such directions always exist because each full set of one-hot indicators sums to one.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    has_variance = eigenvalues > min_variance
    return (eigenvectors[:, has_variance] / eigenvalues[has_variance]) @ eigenvectors[
        :, has_variance
    ].T
