"""Newton step computations for a soft-margin SVM on mapped features.

The objective is `|w|^2 / 2 + C * sum(max(0, slack))`, where a row's signed slack is
`1 - sign * margin` and the intercept is not penalised. The hinge loss is smoothed to
`(slack + hypot(slack, width)) / 2`, and the smoothing width shrinks until its effect is
negligible. Steps are primal-dual (Chan, Golub and Mulet 1999) and need no line search, so each
costs exactly one sum over the rows, which Spark can distribute.

Weights have one column per model variant; variants differ in the rows they are trained on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from classiflora.operators.arrays import tiles

_WIDTH_FACTOR = 0.3
_DUAL_STEP = 0.95
_WARM_DUAL = 0.9
_INTERCEPT_RIDGE = 1e-9


class Iterate(NamedTuple):
    """The weights and smoothing width at one iteration."""

    weights: np.ndarray
    width: float


@dataclass
class NewtonSums:
    """The aggregates needed for one Newton step, additive across disjoint sets of rows.

    `pull` is the negative gradient of the smoothed loss, and `rounding` is the error that smoothing
    adds to the exact `hinge` loss. `gap` is these rows' contribution to the duality gap, which is 0
    only when the dual variables are consistent with the slacks.
    """

    pull: np.ndarray
    curvature: np.ndarray
    hinge: float
    rounding: float
    gap: float

    def __add__(self, other: NewtonSums) -> NewtonSums:
        return NewtonSums(
            *(
                left + right
                for left, right in zip(vars(self).values(), vars(other).values())
            )
        )


def signed_rows(mapped: np.ndarray, signs: np.ndarray | int) -> np.ndarray:
    """Append an intercept column of ones to the mapped features and multiply each row by its label sign."""
    rows = np.empty((len(mapped), mapped.shape[1] + 1))
    rows[:, -1] = signs
    np.multiply(mapped, rows[:, -1:].copy(), out=rows[:, :-1])
    return rows


class HingeLossState:
    """Slacks and dual variables for a block of rows. `sample_weights` holds each row's weight per variant."""

    def __init__(self, rows: np.ndarray, sample_weights: np.ndarray, start: Iterate):
        self._rows = rows
        self._counts = sample_weights
        self._width = start.width
        self._shortfall = 1 - rows @ start.weights
        # Dual variables lie between -1 and 1. Initialising them away from the bounds allows larger first steps.
        self._dual = (
            self._shortfall
            / self._radius()
            * (_WARM_DUAL if start.weights.any() else 0)
        )

    def move(self, iterate: Iterate) -> None:
        self._arrive(1 - self._rows @ iterate.weights, iterate.width)

    def walk(self, iterates: Sequence[Iterate]) -> None:
        """Apply each iterate in order, as `move` would, in a single pass over the rows."""
        slacks = (
            1 - np.hstack([iterate.weights for iterate in iterates]).T @ self._rows.T
        )
        self._shortfall, self._dual = np.asfortranarray(
            self._shortfall
        ), np.asfortranarray(self._dual)
        for iterate, slack in zip(iterates, np.split(slacks, len(iterates))):
            self._arrive(slack.T, iterate.width)

    def _arrive(self, slack: np.ndarray, smoothing_width: float) -> None:
        smoothed_abs = self._radius()
        target_dual = self._shortfall / smoothed_abs + self._bend(smoothed_abs) * (
            slack - self._shortfall
        )
        damped_dual = (1 - _DUAL_STEP) * self._dual
        self._dual = np.clip(
            target_dual, damped_dual - _DUAL_STEP, damped_dual + _DUAL_STEP
        )
        self._shortfall, self._width = slack, smoothing_width

    def sums(self) -> NewtonSums:
        smoothed_abs = self._radius()
        scales = np.sqrt(self._counts * self._bend(smoothed_abs) / 2)
        n_weights = self._rows.shape[1]
        hessian = np.zeros((scales.shape[1], n_weights, n_weights))
        for variant, scale in enumerate(scales.T):
            active_indices = np.flatnonzero(scale)
            for tile in tiles(len(active_indices), n_weights):
                scaled_rows = self._rows.take(active_indices[tile], 0)
                scaled_rows *= scale[active_indices[tile], None]
                hessian[variant] += scaled_rows.T @ scaled_rows
        return NewtonSums(
            pull=self._rows.T
            @ (self._counts * (1 + self._shortfall / smoothed_abs) / 2),
            curvature=hessian,
            hinge=np.vdot(self._counts, np.maximum(self._shortfall, 0)),
            rounding=np.vdot(self._counts, smoothed_abs - np.abs(self._shortfall)) / 2,
            gap=np.vdot(
                self._counts, np.abs(self._shortfall) - self._dual * self._shortfall
            )
            / 2,
        )

    def _radius(self) -> np.ndarray:
        return np.sqrt(np.square(self._shortfall) + self._width**2)

    def _bend(self, smoothed_abs: np.ndarray) -> np.ndarray:
        return (
            np.maximum(1 - self._dual * self._shortfall / smoothed_abs, 0)
            / smoothed_abs
        )


def objective(iterate: Iterate, sums: NewtonSums, penalty: float) -> float:
    """Return the objective summed over all variants and divided by the penalty."""
    return np.square(iterate.weights[:-1]).sum() / (2 * penalty) + sums.hinge


def step(iterate: Iterate, sums: NewtonSums, penalty: float, narrow: bool) -> Iterate:
    """Compute the next iterate, reducing the smoothing width if `narrow` is set."""
    ridge = np.append(np.full(len(iterate.weights) - 1, 1 / penalty), _INTERCEPT_RIDGE)
    gradient = ridge[:, None] * iterate.weights - sums.pull
    delta = np.linalg.solve(np.diag(ridge) + sums.curvature, gradient.T[:, :, None])
    return Iterate(
        iterate.weights - delta[:, :, 0].T,
        iterate.width * (_WIDTH_FACTOR if narrow else 1),
    )
