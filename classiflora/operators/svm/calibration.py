"""Platt scaling (Platt 1999; Lin, Lin and Weng 2007): fit sigmoids that map margins to probabilities.

A pair's probability of `class_a` is `1 / (1 + exp(slope * margin + offset))`. Newton's method first
runs on a fine-grained histogram of the margins, whose size is bounded regardless of data volume.
From that warm start it converges in one or two full aggregations, each covering all class pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.operators.arrays import positions_by_value
from classiflora.operators.distribution import cached

_BINS_PER_UNIT = 256
_MAX_STEPS = 200
_ROUNDING_TOLERANCE = 1e-12
# Newton's method converges quadratically, so a relative loss decrease this small leaves an error of about 1e-10.
_CONVERGENCE_TOLERANCE = 1e-10


class Sigmoid(NamedTuple):
    """A pair's class counts and sigmoid parameters. Left unfitted if a class is empty or all margins are equal."""

    n_a: int = 0
    n_b: int = 0
    slope: float | None = None
    offset: float | None = None
    loss: float | None = None

    def targets(self) -> tuple[float, float]:
        """Return the target probabilities of the two classes, smoothed to reduce overfitting."""
        return (self.n_a + 1) / (self.n_a + 2), 1 / (self.n_b + 2)

    def or_prior(self) -> tuple[float, float]:
        """Return the slope and offset, falling back to the constant class prior if unfitted."""
        if self.slope is None:
            return 0.0, float(np.log((self.n_b + 1) / (self.n_a + 1)))
        return self.slope, self.offset


def estimate_sigmoids(margins: DataFrame) -> dict[int, Sigmoid]:
    """Fit a sigmoid per `pair_id` from `margin`, `label` and `class_a` in one pass, accurate to about five digits."""
    sigmoids, histograms = _build_histograms(margins)

    def evaluate_loss(at: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        return {
            pair_id: _binned_loss_terms(*histograms[pair_id], at[pair_id])
            for pair_id in at
        }

    return sigmoids | _minimise(
        evaluate_loss, {pair_id: sigmoids[pair_id] for pair_id in histograms}
    )


def fit_sigmoids(margins: DataFrame) -> dict[int, Sigmoid]:
    """Run `estimate_sigmoids`, then refine the estimates on all rows to the exact optimum."""
    with cached(margins.select("pair_id", "margin", "label", "class_a")) as rows:
        sigmoids = estimate_sigmoids(rows)
        fitted = {
            pair_id: sigmoid
            for pair_id, sigmoid in sigmoids.items()
            if sigmoid.slope is not None
        }
        return sigmoids | _minimise(partial(_exact_loss_terms, rows, sigmoids), fitted)


def _build_histograms(rows: DataFrame) -> tuple[dict[int, Sigmoid], dict[int, tuple]]:
    """Return class counts for all pairs, and per-bin mean margin, target and count for those that can be fitted."""
    bin_index = F.floor(F.asinh("margin") * _BINS_PER_UNIT).alias("bin")
    agg_funcs = {"n": F.count, "mean": F.avg, "low": F.min, "high": F.max}
    grouped = rows.groupBy("pair_id", _is_class_a().alias("is_a"), bin_index)
    bins_df = grouped.agg(
        *(agg_func("margin").alias(name) for name, agg_func in agg_funcs.items())
    )
    table = bins_df.toArrow().sort_by([("bin", "ascending"), ("is_a", "ascending")])
    sigmoids, histograms = {}, {}
    for pair_id, indices in positions_by_value(table["pair_id"].to_numpy()):
        is_a, counts, means, minima, maxima = (
            table[name].to_numpy()[indices] for name in ("is_a", *agg_funcs)
        )
        sigmoid = sigmoids[pair_id] = Sigmoid(
            int(counts[is_a].sum()), int(counts[~is_a].sum())
        )
        if sigmoid.n_a and sigmoid.n_b and minima.min() < maxima.max():
            histograms[pair_id] = means, np.where(is_a, *sigmoid.targets()), counts
    return sigmoids, histograms


def _binned_loss_terms(
    margin: np.ndarray, target: np.ndarray, counts: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Compute the mean loss, its two gradient entries and its three distinct Hessian entries over a histogram."""
    exponent = at[0] * margin + at[1]
    softplus = np.logaddexp(0, exponent)
    error = target - np.exp(-softplus)
    curvature = np.exp(exponent - 2 * softplus)
    terms = (
        softplus - (1 - target) * exponent,
        error * margin,
        error,
        curvature * margin**2,
        curvature * margin,
        curvature,
    )
    return np.average(terms, axis=1, weights=counts)


def _exact_loss_terms(
    rows: DataFrame, sigmoids: dict[int, Sigmoid], at: dict[int, np.ndarray]
) -> dict:
    """Compute the same terms as `_binned_loss_terms`, aggregated over all rows."""
    pair_params = np.array(
        [[*at[pair_id], *sigmoids[pair_id].targets()] for pair_id in at]
    )
    pair_index = (
        F.array_position(F.lit(np.array(list(at), np.int64)), F.col("pair_id")) - 1
    ).cast("int")
    slope, offset, target_a, target_b = (
        F.get(F.lit(column), pair_index) for column in pair_params.T
    )
    margin = F.col("margin")
    target = F.when(_is_class_a(), target_a).otherwise(target_b)
    exponent = slope * margin + offset
    softplus = F.greatest(exponent, F.lit(0.0)) + F.log1p(F.exp(-F.abs(exponent)))
    error = target - F.exp(-softplus)
    curvature = F.exp(exponent - 2 * softplus)
    terms = (
        softplus - (1 - target) * exponent,
        error * margin,
        error,
        curvature * margin * margin,
        curvature * margin,
        curvature,
    )
    means_df = (
        rows.filter(pair_index >= 0)
        .groupBy("pair_id")
        .agg(F.array(*map(F.avg, terms)).alias("terms"))
    )
    return {row.pair_id: np.array(row.terms) for row in means_df.collect()}


def _is_class_a() -> Column:
    return F.col("label") == F.col("class_a")


def _minimise(
    evaluate_loss: Callable[[dict], dict], initial_sigmoids: dict[int, Sigmoid]
) -> dict[int, Sigmoid]:
    """Run Newton's method on all pairs together, halving any step that increases the loss."""
    candidates = {
        pair_id: np.array(sigmoid.or_prior())
        for pair_id, sigmoid in initial_sigmoids.items()
    }
    accepted, fitted = {}, {}
    for _ in range(_MAX_STEPS):
        if not candidates:
            return fitted
        for pair_id, (loss, *gradient, h11, h12, h22) in evaluate_loss(
            candidates
        ).items():
            if (
                pair_id in accepted
                and loss > accepted[pair_id][1] + _ROUNDING_TOLERANCE
            ):
                candidates[pair_id] = (candidates[pair_id] + accepted[pair_id][0]) / 2
                continue
            delta = np.linalg.lstsq([[h11, h12], [h12, h22]], gradient, rcond=None)[0]
            accepted[pair_id], candidates[pair_id] = (
                candidates[pair_id],
                loss,
            ), candidates[pair_id] - delta
            if (
                expected_decrease := delta @ gradient / 2
            ) < _CONVERGENCE_TOLERANCE * loss:
                slope, offset = candidates.pop(pair_id).tolist()
                fitted[pair_id] = initial_sigmoids[pair_id]._replace(
                    slope=slope, offset=offset, loss=float(loss - expected_decrease)
                )
    raise RuntimeError(f"The sigmoids of pairs {sorted(candidates)} did not converge.")
