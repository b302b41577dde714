"""Exact inner-product search that prunes pairs using per-segment means and standard deviations.

Over a segment of m components, x.y is m times the product of the two means, plus a residual of at
most m times the product of the two standard deviations (Hwang, Han and Ahn, 2012). Summing over
segments gives lower and upper bounds on the score, which tighten as the segments are subdivided.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stockwright.llm.batches import to_list_array

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Summaries are stored as float32, so bounds are widened by this fraction of |x| |y|.
_ROUNDING_TOLERANCE = 1e-6
# Below this percentage of all pairs, gathering the pairs is cheaper than a full matrix product.
_SPARSE_PERCENT = 2
_FIRST_ROWS, _PAIRS_AT_A_TIME = 64, 1 << 19


def summarise(vectors: pa.ListArray, widths: Sequence[int]) -> list[pa.ListArray]:
    """Return segment means, then standard deviations, per width. The last segment is zero-padded."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = _list_lengths(vectors)
    squared_norms = np.bincount(np.repeat(np.arange(len(lengths)), lengths), values**2)
    if squared_norms.max(initial=0) > HIGHEST / 2:
        raise ValueError(
            "a vector is so long that its scores may not fit; use a smaller scale"
        )
    positions = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    summaries = []
    for width in widths:
        segment_counts = -(lengths // -width)
        segments = np.zeros((segment_counts.sum(), width))
        segments.ravel()[
            np.repeat(np.cumsum(segment_counts) - segment_counts, lengths) * width
            + positions
        ] = values
        for statistic in (segments.mean(axis=1), segments.std(axis=1)):
            summaries.append(
                to_list_array(statistic.astype(np.float32), segment_counts)
            )
    return summaries


@dataclass(frozen=True)
class SegmentedVectors:
    """A matrix of integer row vectors, with segment summaries ordered from coarse to fine."""

    components: np.ndarray
    norms: np.ndarray
    # Means and standard deviations, pre-scaled by sqrt(width) so their products need no factor.
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, table: pa.Table, widths: Sequence[int], dimensions: int
    ) -> SegmentedVectors:
        """Load ``vector``, ``means_<width>`` and ``deviations_<width>``, sized to ``dimensions``."""

        def load_statistic(name: str, width: int) -> np.ndarray:
            values = as_matrix(table[f"{name}_{width}"], -(dimensions // -width))
            return values.astype(float) * width**0.5

        levels = [
            (load_statistic("means", width), load_statistic("deviations", width))
            for width in widths
        ]
        norms = np.linalg.norm(np.hstack(levels[0]), axis=1)
        return cls(as_matrix(table["vector"], dimensions), norms, levels)

    def __len__(self) -> int:
        return len(self.norms)

    def __getitem__(self, rows: slice) -> SegmentedVectors:
        levels = [(means[rows], deviations[rows]) for means, deviations in self.levels]
        return SegmentedVectors(self.components[rows], self.norms[rows], levels)


def as_matrix(
    lists: pa.ChunkedArray, num_columns: int, fill_value: int = 0
) -> np.ndarray:
    """Convert lists to matrix rows, truncating or padding each to ``num_columns`` elements."""
    lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    lengths = _list_lengths(lists)
    has_value = np.arange(num_columns) < lengths[:, None]
    matrix = np.full(has_value.shape, fill_value, values.dtype)
    flat_indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(num_columns)
    matrix[has_value] = values[flat_indices[has_value]]
    return matrix


def find_candidate_pairs(
    queries: SegmentedVectors,
    rows: SegmentedVectors,
    is_eligible: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eligible pairs whose bounds overlap their query's score range at every level."""
    margins = _ROUNDING_TOLERANCE * queries.norms * rows.norms.max()
    min_scores = min_scores - margins
    max_scores = max_scores + margins
    query_idx, row_idx = np.nonzero(is_eligible)
    for (means, deviations), (row_means, row_deviations) in zip(
        queries.levels, rows.levels
    ):
        centres = _inner_products(means, row_means, query_idx, row_idx)
        radii = _inner_products(deviations, row_deviations, query_idx, row_idx)
        overlaps = (centres + radii >= min_scores[query_idx]) & (
            centres - radii <= max_scores[query_idx]
        )
        query_idx = query_idx[overlaps]
        row_idx = row_idx[overlaps]
    return query_idx, row_idx


def exact_scores(
    queries: SegmentedVectors,
    rows: SegmentedVectors,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    """Compute the given pairs' inner products. Doubles are much faster, and exact below 2**53."""
    dtype = float if queries.norms.max() * rows.norms.max() < 2**52 else np.int64
    matrices = queries.components.astype(dtype), rows.components.astype(dtype)
    return _inner_products(*matrices, query_idx, row_idx).astype(np.int64)


class TopKTracker:
    """Tracks the top-k rows by score for each query and score range, breaking ties by row index."""

    def __init__(
        self, min_scores: np.ndarray, max_scores: np.ndarray, size: int
    ) -> None:
        self._floors = min_scores
        self._ceilings = max_scores
        self.scores = np.full((*min_scores.shape, size), LOWEST)
        self.rows = np.full(self.scores.shape, -1)

    def open_range(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's min and max score that could still enter any of its top-k lists."""
        min_scores = self._entry_scores()
        is_open = min_scores <= self._ceilings
        return (
            min_scores.min(axis=1, where=is_open, initial=HIGHEST),
            self._ceilings.max(axis=1, where=is_open, initial=LOWEST),
        )

    def offer(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into the top-k lists. Row indices must exceed those of earlier calls."""
        min_scores = self._entry_scores()[query_idx]
        max_scores = self._ceilings[query_idx]
        pair_idx, range_idx = np.nonzero(
            (min_scores <= scores[:, None]) & (scores[:, None] <= max_scores)
        )
        size = self.scores.shape[-1]
        all_scores = self.scores.reshape(-1, size)
        all_rows = self.rows.reshape(-1, size)
        target_list_ids = query_idx[pair_idx] * self._floors.shape[1] + range_idx
        updated_list_ids = np.unique(target_list_ids)
        list_ids = np.concatenate([np.repeat(updated_list_ids, size), target_list_ids])
        scores = np.concatenate(
            [all_scores[updated_list_ids].ravel(), scores[pair_idx]]
        )
        rows = np.concatenate([all_rows[updated_list_ids].ravel(), rows[pair_idx]])
        order = np.lexsort((rows, ~scores, list_ids))
        top_k_idx = order[
            np.searchsorted(list_ids[order], updated_list_ids)[:, None]
            + np.arange(size)
        ]
        all_scores[updated_list_ids], all_rows[updated_list_ids] = (
            scores[top_k_idx],
            rows[top_k_idx],
        )

    def _entry_scores(self) -> np.ndarray:
        return np.maximum(self._floors, self.scores[..., -1] + 1)


def growing_slices(rows: int, num_queries: int) -> Iterator[slice]:
    """Split rows into growing batches. Starting small gives each query an early pruning threshold."""
    boundaries = [0]
    max_batch_size = max(_PAIRS_AT_A_TIME // num_queries, 1)
    while boundaries[-1] < rows:
        boundaries.append(
            boundaries[-1] + min(boundaries[-1] + _FIRST_ROWS, max_batch_size)
        )
    return (slice(*bounds) for bounds in pairwise(boundaries))


def _inner_products(
    left_matrix: np.ndarray,
    right_matrix: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    if 100 * len(left_idx) < _SPARSE_PERCENT * len(left_matrix) * len(right_matrix):
        return np.einsum("ij,ij->i", left_matrix[left_idx], right_matrix[right_idx])
    return (left_matrix @ right_matrix.T).take(left_idx * len(right_matrix) + right_idx)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)
