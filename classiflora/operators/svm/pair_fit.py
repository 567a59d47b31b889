"""Training state for one class pair, passed between Spark tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from classiflora.operators.svm.kernel import Landmarks, choose_landmarks
from classiflora.operators.svm.newton import (
    HingeLossState,
    Iterate,
    NewtonSums,
    objective,
    signed_rows,
    step,
)

_START_WIDTH = 0.03
_FIRST_PASS_WIDTH = 0.005
_SHRINKAGE = 0.8


class NotConverged(RuntimeError):
    """Raised when an SVM does not converge within `FitOptions.max_steps`."""


class Hyperparameters(NamedTuple):
    """The penalty C on margin violations and the RBF kernel coefficient."""

    penalty: float
    gamma: float


@dataclass(frozen=True)
class FitOptions:
    """SVM training options.

    `landmarks` is the maximum number of basis vectors per SVM, and `pilot_rows` is the approximate
    row limit for fitting in a single task. With `folds`, each pair is also fitted once with each fold
    held out. Training raises `NotConverged` if an SVM needs more than `max_steps` Newton steps.
    """

    landmarks: int = 128
    pilot_rows: int = 16384
    max_steps: int = 1000
    folds: int = 0
    seed: int = 1


class _Tolerance(NamedTuple):
    """Convergence thresholds for the relative duality gap and the RMS change in margins per step."""

    gap: float
    change: float


_PILOT_TOLERANCE = _Tolerance(gap=math.inf, change=0.03)
_FINAL_TOLERANCE = _Tolerance(gap=0.002, change=0.005)


@dataclass
class PairFit:
    """Solver state for one class pair. Variant 0 uses all rows; with `folds`, variant f + 1 holds out fold f.

    `moments` holds the mapped rows' second moments, used to measure how much a step changes the margins.
    """

    penalty: float
    folds: int
    landmarks: Landmarks
    moments: np.ndarray
    path: list[Iterate]
    last_change: float = 0.0
    done: bool = False

    @classmethod
    def start(
        cls,
        points: np.ndarray,
        signs: np.ndarray,
        fold_ids: np.ndarray,
        sample_weights: np.ndarray,
        params: Hyperparameters,
        options: FitOptions,
    ) -> PairFit:
        """Fit in memory. The result is final if all sample weights are 1, and a pilot fit otherwise."""
        landmarks, mapped = choose_landmarks(
            points, params.gamma, options.landmarks, options.seed
        )
        rows = signed_rows(mapped, signs)
        is_full_dataset = bool((sample_weights == 1).all())
        moments = (rows.T * sample_weights) @ rows / sample_weights.sum()
        # A pilot fit only provides a warm start, which all variants can share.
        n_folds = options.folds if is_full_dataset else 0
        initial_iterate = Iterate(np.zeros((rows.shape[1], n_folds + 1)), _START_WIDTH)
        fit = cls(params.penalty, n_folds, landmarks, moments, [initial_iterate])
        loss_state = HingeLossState(
            rows, fit._counted(fold_ids) * sample_weights[:, None], initial_iterate
        )
        while not fit.done and len(fit.path) <= options.max_steps:
            fit.advance(
                loss_state.sums(),
                _FINAL_TOLERANCE if is_full_dataset else _PILOT_TOLERANCE,
            )
            loss_state.move(fit.path[-1])
        if is_full_dataset:
            return fit
        weights = np.tile(fit.path[-1].weights, options.folds + 1)
        path = [Iterate(weights, _START_WIDTH), Iterate(weights, _FIRST_PASS_WIDTH)]
        return cls(params.penalty, options.folds, landmarks, moments, path)

    def sums(self, rows: np.ndarray, fold_ids: np.ndarray) -> NewtonSums:
        """Compute one block's partial sums for the next step from its `signed_rows`.

        No per-row state is stored between passes; dual variables are rebuilt by replaying the iterates in `path`.
        """
        loss_state = HingeLossState(rows, self._counted(fold_ids), self.path[0])
        loss_state.walk(self.path[1:])
        return loss_state.sums()

    def advance(
        self, sums: NewtonSums, tolerance: _Tolerance = _FINAL_TOLERANCE
    ) -> None:
        """Take a Newton step. Convergence requires a small duality gap and small, decreasing steps."""
        current = self.path[-1]
        max_gap = tolerance.gap * objective(current, sums, self.penalty)
        self.path.append(
            step(current, sums, self.penalty, narrow=sums.rounding > max_gap)
        )
        delta = (self.path[-1].weights - current.weights)[:, 0]
        margin_change = math.sqrt(abs(delta @ self.moments @ delta))
        is_decreasing = margin_change < max(
            _SHRINKAGE * self.last_change, tolerance.change / 4
        )
        self.done = bool(
            sums.gap <= max_gap and margin_change < tolerance.change and is_decreasing
        )
        self.last_change = margin_change

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each variant's intercept and its weights on the landmark kernel values."""
        weights = self.path[-1].weights
        return weights[-1], (self.landmarks.projection @ weights[:-1]).T

    def _counted(self, fold_ids: np.ndarray) -> np.ndarray:
        return (fold_ids[:, None] != np.arange(-1, self.folds)).astype(float)
