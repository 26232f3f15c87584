"""Sparse matrices of hashed features, with the matrix products needed by linear models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights``, which has one row per class and one column per bucket."""
        scores = [
            np.bincount(self.rows, self.values * row.take(self.buckets), self.count)
            for row in weights
        ]
        return np.array(scores).reshape(len(weights), self.count).T

    def slopes(self, errors: np.ndarray, num_buckets: int) -> np.ndarray:
        """Return the (classes, ``num_buckets``) gradient for ``errors`` of shape (rows, classes)."""
        return np.array(
            [
                np.bincount(
                    self.buckets, self.values * class_errors[self.rows], num_buckets
                )
                for class_errors in errors.T
            ]
        )
