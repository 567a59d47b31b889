"""The RBF kernel `exp(-gamma * squared distance)` and its low-rank approximation."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from classiflora.operators.arrays import squared_distances, tiles

_NARROW_WIDTH = 8
_MAX_SAFE_EXPONENT = 1e5
# Smaller kernel values would lead to subnormal products, which CPUs handle very slowly.
_MIN_EXPONENT = -100.0
_RESIDUAL_TOLERANCE = 1e-5


def rbf(
    points: np.ndarray, basis: np.ndarray, gamma: float, quick: bool = False
) -> np.ndarray:
    """Compute the kernel matrix between points (rows) and basis vectors (columns).

    High-dimensional inputs, or any input if `quick` is set, use a single matrix product accurate to
    about 1e-10. Points too far apart for that precision always fall back to per-feature summation.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        if len(basis) and (quick or points.shape[1] > _NARROW_WIDTH):
            left, right = (
                (matrix - basis[0]) * np.sqrt(gamma) for matrix in (points, basis)
            )
            left_norms, right_norms = (
                np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)
            )
            if left_norms.max(initial=0) + right_norms.max() < _MAX_SAFE_EXPONENT:
                left = np.column_stack([left, left_norms, np.ones(len(left))])
                exponents = left @ np.vstack(
                    [2 * right.T, -np.ones(len(right)), -right_norms]
                )
                return np.exp(
                    exponents.clip(_MIN_EXPONENT, 0, out=exponents), out=exponents
                )
        exponents = squared_distances(points[:, None], np.asfortranarray(basis))
        return np.exp(np.multiply(exponents, -gamma, out=exponents), out=exponents)


class Landmarks(NamedTuple):
    """A Nystroem feature map (Williams and Seeger 2001) whose dot products approximate the kernel."""

    points: np.ndarray
    projection: np.ndarray
    gamma: float

    def map(self, points: np.ndarray) -> np.ndarray:
        mapped = np.empty((len(points), self.projection.shape[1]))
        for tile in tiles(len(points), len(self.points)):
            mapped[tile] = (
                rbf(points[tile], self.points, self.gamma, quick=True) @ self.projection
            )
        return mapped


def choose_landmarks(
    points: np.ndarray, gamma: float, max_landmarks: int, seed: int
) -> tuple[Landmarks, np.ndarray]:
    """Select up to `max_landmarks` landmarks from the points, and return them with the mapped points.

    Randomly pivoted Cholesky (Chen et al. 2022) samples each landmark in proportion to its current
    approximation residual, and stops early once all residuals are within tolerance.
    """
    column_major = np.asfortranarray(points)
    draws = np.random.default_rng(seed).random(min(max_landmarks, len(points)))

    def compute_kernel_rows(index: int | slice) -> np.ndarray:
        distances = squared_distances(points[index, None], column_major)
        return np.exp(-gamma * np.minimum(distances, -_MIN_EXPONENT / gamma))

    # On small inputs nearly all points become landmarks, so precomputing the full kernel matrix is faster.
    kernel_matrix = (
        compute_kernel_rows(slice(None)) if len(points) <= 2 * max_landmarks else None
    )
    factor = np.empty((len(draws), len(points)))
    residual = np.ones(len(points))
    pivots = []
    for rank, draw in enumerate(draws):
        cumulative_residual = residual.cumsum()
        if not cumulative_residual[-1]:
            break
        pivot = int(
            cumulative_residual.searchsorted(
                draw * cumulative_residual[-1], side="right"
            )
        )
        pivots.append(pivot)
        column = (
            compute_kernel_rows(pivot)
            if kernel_matrix is None
            else kernel_matrix[pivot]
        ) - factor[:rank, pivot] @ factor[:rank]
        factor[rank] = column / math.sqrt(column[pivot])
        residual -= np.square(factor[rank])
        residual[residual < _RESIDUAL_TOLERANCE] = 0
    factor = factor[: len(pivots)]
    return Landmarks(points[pivots], np.linalg.inv(factor[:, pivots]), gamma), factor.T
