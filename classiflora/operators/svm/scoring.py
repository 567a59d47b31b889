"""Executor-side batch scoring with a model's one-vs-one SVMs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from classiflora.operators.arrays import (
    from_matrix,
    positions_by_value,
    scatter,
    tiles,
    to_list_array,
    to_matrix,
)
from classiflora.operators.svm.kernel import rbf


class BinarySVM(NamedTuple):
    """The decision function for one class pair; a positive margin votes for `class_a`."""

    class_a: int
    class_b: int
    gamma: float
    intercept: float
    sigmoid_a: float | None
    sigmoid_b: float | None
    vector_ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, points: np.ndarray) -> np.ndarray:
        margins = np.full(len(points), self.intercept)
        for tile in tiles(len(points), len(self.vectors)):
            margins[tile] += (
                rbf(points[tile], self.vectors, self.gamma) * self.weights
            ).sum(axis=1)
        return margins


def read_machines(terms: pa.Table, n_features: int) -> dict[int, list[BinarySVM]]:
    """Build the SVMs for each `_group` from the rows of `KernelModel.terms`, ordered by class pair."""
    key_cols = ["_group", "class_a", "class_b"]
    terms = terms.sort_by([(name, "ascending") for name in (*key_cols, "vector_id")])
    pair_cols = [*key_cols, "gamma", "intercept", "sigmoid_a", "sigmoid_b"]
    pairs = (
        terms.group_by(pair_cols)
        .aggregate([("weight", "count")])
        .sort_by([(name, "ascending") for name in key_cols])
    )
    terms = terms.filter(terms["weight"].is_valid())
    ids = terms["vector_id"].to_numpy()
    weights = terms["weight"].to_numpy()
    vectors = to_matrix(terms["vector"], n_features)

    machines, offset = defaultdict(list), 0
    for pair in pairs.to_pylist():
        group_id = pair.pop("_group")
        pair_slice = slice(offset, offset + pair.pop("weight_count"))
        machines[group_id].append(
            BinarySVM(
                **pair,
                vector_ids=ids[pair_slice],
                weights=weights[pair_slice],
                vectors=vectors[pair_slice],
            )
        )
        offset = pair_slice.stop
    return dict(machines)


def apply_by_group(
    machines: dict[int, list[BinarySVM]],
    features: pa.Array,
    group_ids: pa.Array,
    n_features: int,
    func: Callable,
) -> pa.Array:
    """Call `func(machines, points)` per group. Rows with null features or no matching model get null."""
    valid_indices = np.flatnonzero(
        np.logical_and(features.is_valid(), group_ids.is_valid())
    )
    points = to_matrix(features.take(valid_indices), n_features)
    # Start with an empty result so that the output is typed even if no row is scored.
    results = [func([], points[:0])]
    scored_indices = [valid_indices[:0]]
    for group_id, indices in positions_by_value(
        group_ids.take(valid_indices).to_numpy()
    ):
        if group_id in machines:
            results.append(func(machines[group_id], points[indices]))
            scored_indices.append(valid_indices[indices])
    return scatter(
        pa.concat_arrays(results), np.concatenate(scored_indices), len(features)
    )


def score(
    machines: list[BinarySVM], points: np.ndarray, class_count: int, calibrated: bool
) -> pa.StructArray:
    """Compute each row's `margins`, its `prediction` by one-vs-one voting and, if calibrated, its `probability`."""
    return decide(
        machines,
        margin_matrix(machines, points, len(machines)),
        class_count,
        calibrated,
    )


def margin_matrix(
    machines: list[BinarySVM], points: np.ndarray, n_columns: int
) -> np.ndarray:
    """Return a matrix with one column of margins per SVM, zero-padded to `n_columns`."""
    margins = np.zeros((len(points), n_columns))
    for index, machine in enumerate(machines):
        margins[:, index] = machine.margins(points)
    return margins


def decide(
    machines: list[BinarySVM], padded: np.ndarray, class_count: int, calibrated: bool
) -> pa.StructArray:
    """Build the `score` output from a precomputed `margin_matrix`. The SVMs' basis vectors are not needed."""
    margins = padded[:, : len(machines)]
    votes = np.zeros((len(padded), class_count))
    for index, machine in enumerate(machines):
        votes[:, machine.class_a] += margins[:, index] > 0
        votes[:, machine.class_b] += margins[:, index] <= 0
    columns = {
        "margins": from_matrix(margins),
        "prediction": pa.array(votes.argmax(axis=1), pa.int32()),
    }
    if calibrated:
        probability = np.zeros((len(margins), class_count))
        for tile in tiles(len(margins), class_count**2):
            probability[tile] = couple_probabilities(
                machines, margins[tile], class_count
            )
        columns["probability"] = from_matrix(probability)
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def couple_probabilities(
    machines: list[BinarySVM], margins: np.ndarray, class_count: int
) -> np.ndarray:
    """Estimate each row's class probabilities by pairwise coupling (Wu, Lin and Weng 2004, method 2).

    Given each pair's sigmoid output `r`, `p` sums to 1 and minimises the sum of `((1 - r) * p[a] - r * p[b])^2`.
    Classes that appear in no pair get probability 0.
    """
    known_classes = sorted(
        {code for machine in machines for code in (machine.class_a, machine.class_b)}
    )
    # Each row's quadratic form, augmented with a final row and column for the sum-to-one constraint.
    kkt_matrix = np.zeros((len(margins), class_count + 1, class_count + 1))
    kkt_matrix[:, -1, :-1] = kkt_matrix[:, :-1, -1] = 1
    for machine, margin in zip(machines, margins.T):
        a, b = machine.class_a, machine.class_b
        exponent = machine.sigmoid_a * margin + machine.sigmoid_b
        prob_a = np.exp(-np.logaddexp(0, exponent))
        prob_b = np.exp(-np.logaddexp(0, -exponent))
        kkt_matrix[:, a, a] += prob_b**2
        kkt_matrix[:, b, b] += prob_a**2
        kkt_matrix[:, a, b] -= prob_a * prob_b
        kkt_matrix[:, b, a] -= prob_a * prob_b
    active_indices = [*known_classes, class_count]
    probability = np.zeros((len(margins), class_count))
    probability[:, known_classes] = np.linalg.inv(
        kkt_matrix[:, active_indices][:, :, active_indices]
    )[:, :-1, -1].clip(np.finfo(float).tiny, 1)
    return probability


def strong_similarities(
    machines: list[BinarySVM], points: np.ndarray, threshold: float
) -> pa.ListArray:
    """Return, for each row, the `vector_id` and `similarity` of all vectors at or above the similarity threshold."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for machine in machines:
        for tile in tiles(len(points), len(machine.vectors)):
            kernel = rbf(points[tile], machine.vectors, machine.gamma)
            row, column = np.nonzero(kernel >= threshold)
            matches.append(
                (row + tile.start, machine.vector_ids[column], kernel[row, column])
            )
    row_indices, *columns = map(np.concatenate, zip(*matches))
    entries = pa.StructArray.from_arrays(columns, ["vector_id", "similarity"])
    return to_list_array(
        entries.take(np.argsort(row_indices, kind="stable")),
        np.bincount(row_indices, minlength=len(points)),
    )
