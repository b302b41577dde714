"""Binary quantization of randomly rotated vectors, and locality-sensitive hashing into cells.

The codes and their error bound follow Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors
with a Theoretical Error Bound for Approximate Nearest Neighbor Search" (2024).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

MIN_CODE_BITS = 256
_DIRECTIONS_AT_A_TIME = 2048
_ROWS_AT_A_TIME = 1024


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Rows must be nonzero."""
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantizer:
    """Quantizes a unit vector to the nearest vertex of each of two randomly rotated hypercubes.

    A vertex divided by its correction factor is an unbiased estimate of the vector. The rotations
    are independent, so the inner product of one vector's first estimate and another's second is
    also unbiased. Two codes can therefore be compared without the original vectors.
    """

    def __init__(self, dimensions: int, seed: int) -> None:
        self.dimensions = dimensions
        self.bits = max(MIN_CODE_BITS, math.ceil(dimensions / 64) * 64)
        self.code_type = np.dtype(
            [("signs", np.uint8, (2, self.bits // 8)), ("factor", "<f4", 2)]
        )
        gaussian = np.random.default_rng([seed, dimensions]).normal(
            size=(2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        diagonal_signs = np.sign(np.linalg.diagonal(r))
        self._rotations = (q * diagonal_signs[:, None]).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as sign bits and a correction factor (cosine) per rotation."""
        codes = np.empty(len(unit_vectors), self.code_type)
        for rotation_idx, rotation in enumerate(self._rotations):
            rotated = unit_vectors @ rotation.T
            codes["signs"][:, rotation_idx] = np.packbits(rotated > 0, axis=1)
            codes["factor"][:, rotation_idx] = np.abs(rotated).sum(axis=1) / math.sqrt(
                self.bits
            )
        return codes

    def estimate(self, left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
        """Return unbiased inner product estimates for all pairs of left and right codes."""
        return self._decode(left_codes, 0) @ self._decode(right_codes, 1).T

    def standard_errors(
        self, left_codes: np.ndarray, right_codes: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return each estimate's standard error at ``cosine``. Closer pairs have lower error."""
        left_var = self._variances(left_codes, 0)[:, None]
        right_var = self._variances(right_codes, 1)
        # Variance comes from each error times the other vector, plus the product of both errors.
        first_order = (left_var + right_var) * (1 - cosine**2)
        return np.sqrt(
            first_order + left_var * right_var * max(self.dimensions - 2 + cosine**2, 0)
        )

    def _decode(self, codes: np.ndarray, rotation_idx: int) -> np.ndarray:
        signs = (
            np.unpackbits(codes["signs"][:, rotation_idx], axis=1).astype(np.float32)
            * 2
            - 1
        )
        scales = codes["factor"][:, rotation_idx, None] * math.sqrt(self.bits)
        return signs @ self._rotations[rotation_idx] / scales

    def _variances(self, codes: np.ndarray, rotation_idx: int) -> np.ndarray:
        """Return each decoded vector's variance along any direction orthogonal to the original."""
        return np.maximum(1 / codes["factor"][:, rotation_idx] ** 2 - 1, 0) / (
            self.bits - 1
        )


def nearest_cells(
    unit_vectors: np.ndarray, num_cells: int, num_probes: int, seed: int
) -> np.ndarray:
    """Return the ``num_probes`` cells onto which each vector has the largest projections.

    Each cell is a random Gaussian direction, so the correlation of two vectors' projections equals
    their cosine similarity in any dimension. Directions are generated from the seed in chunks and
    never stored.
    """
    rng = np.random.default_rng([seed, unit_vectors.shape[1], num_cells])
    top_scores = np.empty((len(unit_vectors), 0), np.float32)
    top_cells = np.empty((len(unit_vectors), 0), np.int32)
    slices = np.array_split(
        unit_vectors.astype(np.float32), len(unit_vectors) // _ROWS_AT_A_TIME + 1
    )
    for start in range(0, num_cells, _DIRECTIONS_AT_A_TIME):
        chunk_size = min(_DIRECTIONS_AT_A_TIME, num_cells - start)
        directions = rng.standard_normal(
            (unit_vectors.shape[1], chunk_size), np.float32
        )
        candidates = (_pop_top_k(rows @ directions, num_probes) for rows in slices)
        chunk_scores, chunk_cells = map(np.vstack, zip(*candidates))
        top_scores, top_indices = _pop_top_k(
            np.hstack([top_scores, chunk_scores]), num_probes
        )
        top_cells = np.take_along_axis(
            np.hstack([top_cells, start + chunk_cells]), top_indices, 1
        )
    return top_cells


def _pop_top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` values and their indices, setting them to -inf in ``values``."""
    rows = np.arange(len(values))
    shape = (len(values), k)
    top_values = np.empty(shape, values.dtype)
    top_indices = np.empty(shape, np.int32)
    # For small k and thousands of columns, repeated argmax is faster than argpartition.
    for rank in range(k):
        top_indices[:, rank] = max_indices = values.argmax(axis=1)
        top_values[:, rank] = values[rows, max_indices]
        values[rows, max_indices] = -np.inf
    return top_values, top_indices


def estimate_num_probes(num_cells: int, cosine: float, miss_rate: float) -> int:
    """Estimate the probes needed for a pair at ``cosine`` to share no cell at ``miss_rate``."""
    normal = NormalDist()
    std_dev = max(math.sqrt(1 - cosine**2), 1e-3)
    scores = []
    for num_probes in range(1, num_cells):
        # The typical projection onto the n-th best direction, which is also the top-n cutoff.
        scores.append(normal.inv_cdf(1 - num_probes / (num_cells + 1)))
        miss_probs = (
            normal.cdf((scores[-1] - cosine * score) / std_dev) for score in scores
        )
        if math.prod(miss_probs) <= miss_rate:
            return num_probes
    return num_cells
