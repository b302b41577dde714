"""Reduce cell skew in vector search by removing the dominant directions from the embeddings.

Real embeddings are anisotropic: they lie in a narrow cone, or in one per language or topic. All
vectors in a cone would be assigned to the same cells and compared pairwise. The cones' axes are the
top few principal components of a sample, and removing them distributes the vectors evenly (Mu and
Viswanath, "All-but-the-Top", 2018). Unlike clustering, this introduces no partition boundary that
could separate two similar vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Minimum number of dissimilar vectors needed for a representative sample.
MIN_SAMPLE_SIZE = 200
# Maximum number of axes per vector dimension, which bounds the data sent to every task.
MAX_AXES = 256
# Similar pairs must stay at or above this cosine, or they would need too many probes to share a cell.
_MIN_COSINE = 0.7
# Vectors that would retain this fraction of their squared norm are already isotropic enough.
_ISOTROPY_THRESHOLD = 0.8


@dataclass(frozen=True)
class IsotropyTransform:
    """Projects the orthonormal ``axes`` out of unit vectors, down to a squared norm of ``floor``."""

    axes: np.ndarray
    floor: float

    def __call__(self, units: np.ndarray) -> np.ndarray:
        projection = units @ self.axes.T @ self.axes
        residual_sq_norms = ((units - projection) ** 2).sum(axis=1, keepdims=True)
        # A vector close to the axes retains part of its projection, or only noise would remain.
        retained_fraction = np.sqrt(
            (self.floor - residual_sq_norms).clip(0)
            / (1 - residual_sq_norms.clip(max=self.floor))
        )
        return units - (1 - retained_fraction) * projection

    def cosine_after(self, cosine: float) -> float:
        """Estimate the worst-case cosine after the transform, assuming a pair keeps its distance."""
        return 1 - (1 - cosine) / self.floor


def fit_isotropy_transform(
    units: np.ndarray, threshold: float
) -> IsotropyTransform | None:
    """Fit a transform to a sample of unit vectors, for a search at the given cosine threshold.

    Returns None if the sample is too small or no transform is needed. Near-duplicates count once,
    so a large cluster of them is not mistaken for a dominant direction and stays together.
    """
    deduplicated = units[~np.triu(units @ units.T >= threshold, 1).any(axis=0)]
    if len(deduplicated) < MIN_SAMPLE_SIZE:
        return None
    _, singular_values, axes = np.linalg.svd(deduplicated, full_matrices=False)
    # Estimate from the median how large the top singular value would be for pure noise.
    noise_level = np.median(singular_values) * (
        1 + np.sqrt(min(deduplicated.shape) / max(deduplicated.shape))
    )
    axes = axes[singular_values > 1.5 * noise_level][:MAX_AXES]
    residual_sq_norms = 1 - ((deduplicated @ axes.T) ** 2).sum(axis=1)
    min_sq_norm = max(
        np.quantile(residual_sq_norms, 0.1), (1 - threshold) / (1 - _MIN_COSINE), 1e-6
    )
    return (
        IsotropyTransform(axes, float(min_sq_norm))
        if min_sq_norm < _ISOTROPY_THRESHOLD
        else None
    )
