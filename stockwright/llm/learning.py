"""Shared classifier utilities: bounded sampling, sparse matrices and gradient descent."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, *columns: Column | str) -> DataFrame:
    """Return ``columns`` for a deterministic, hash-based sample of at most ``size`` distinct rows.

    Rows are pre-filtered by hash before sorting, so only about ``2 * size`` rows are shuffled.
    """
    row_hash = F.xxhash64(*rows.columns)
    prefiltered_df = rows.filter(
        F.pmod(row_hash, F.lit(max(rows.count(), 1))) < 2 * size
    )
    sorted_df = (
        prefiltered_df.select(row_hash.alias("draw"), *columns)
        .distinct()
        .orderBy("draw")
    )
    return sorted_df.limit(size).drop("draw")


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix. Row ``i`` holds entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> SparseRows:
        """Build a matrix counting the occurrences of each (row, column) pair."""
        cells, counts = np.unique(
            rows.astype(np.int64) << 32 | columns, return_counts=True
        )
        bounds = np.searchsorted(cells, np.arange(num_rows + 1) << 32)
        return cls(bounds, cells & 0xFFFFFFFF, counts)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self), matrix.shape[1]))
        non_empty_rows = np.flatnonzero(np.diff(self.bounds))
        for index, weights in enumerate(matrix.T):
            terms = weights[self.columns] * self.values
            product[non_empty_rows, index] = np.add.reduceat(
                terms, self.bounds[non_empty_rows]
            )
        return product

    def take(self, rows: np.ndarray) -> SparseRows:
        """Return the selected rows as a sparse matrix."""
        row_lengths = np.diff(self.bounds)[rows]
        bounds = np.append(0, np.cumsum(row_lengths))
        entry_indices = np.arange(bounds[-1]) + np.repeat(
            self.bounds[rows] - bounds[:-1], row_lengths
        )
        return SparseRows(
            bounds, self.columns[entry_indices], self.values[entry_indices]
        )

    def compacted(self) -> tuple[np.ndarray, SparseRows]:
        """Return the indices of the non-empty columns and the matrix restricted to them."""
        is_used = np.bincount(self.columns) > 0
        reindexed_columns = (np.cumsum(is_used) - 1)[self.columns]
        return np.flatnonzero(is_used), SparseRows(
            self.bounds, reindexed_columns, self.values
        )

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transpose by ``matrix``, omitting the transpose's trailing empty rows."""
        terms = matrix[self.rows()] * self.values[:, None]
        return np.column_stack(
            [np.bincount(self.columns, column) for column in terms.T]
        )

    def dense(self, rows: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the selected rows as a dense array."""
        dense_matrix = np.zeros((len(rows), num_columns), np.float32)
        for dense_row, start, end in zip(
            dense_matrix, self.bounds[rows], self.bounds[rows + 1]
        ):
            dense_row[self.columns[start:end]] = self.values[start:end]
        return dense_matrix


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def softmax_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy loss with respect to the logits."""
    errors = softmax(logits)
    errors[np.arange(len(labels)), labels] -= 1
    return errors / len(labels)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, num_steps: int
    ) -> None:
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in parameters
        ]
        self._rate = learning_rate
        self._steps = num_steps
        self._step = 0

    def batches(
        self, num_examples: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator:
        """Yield a random minibatch of example indices for each training step."""
        return (
            rng.choice(num_examples, min(batch_size, num_examples), False)
            for _ in range(self._steps)
        )

    def descend(
        self, *gradients: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one in-place update step. ``rows`` limits the update of the first parameter only."""
        step_size = self._rate * (1 - self._step / self._steps)
        self._step += 1
        step_size *= (1 - 0.999**self._step) ** 0.5 / (1 - 0.9**self._step)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment[rows] = m = first_moment[rows] + 0.1 * (
                gradient - first_moment[rows]
            )
            second_moment[rows] = v = second_moment[rows] + 0.001 * (
                gradient * gradient - second_moment[rows]
            )
            parameter[rows] -= step_size * m / (np.sqrt(v) + 1e-10)
            rows = slice(None)
