"""Shared test helpers: DuckDB result comparisons and reference implementations of the algorithms."""

from __future__ import annotations

import json
import math
from datetime import datetime
from functools import cache
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from classiflora.sources.tables import SCHEMAS
from classiflora.spec import FLOWERS, DatasetSpec

CSV_HEADER = ",".join(FLOWERS.columns)
SPEC_2D = DatasetSpec(("x", "y"), "kind", ("a", "b", "c"), ("A", "B", "C"))


def run_sql(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_csv_files(folder: Path, **contents: str) -> str:
    """Write `<name>.csv` for each keyword argument and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def make_request_body(value: float) -> str:
    """Build a JSON prediction request body with every measurement set to `value`."""
    return json.dumps(dict.fromkeys(FLOWERS.request_fields, value))


def make_request_log(
    spark: SparkSession, *requests: tuple[int, str | None, str | None]
) -> DataFrame:
    """Build a request log from (request_id, sent_at, body) tuples. `logged_at` equals `sent_at` when it is set."""
    times = [time and datetime.fromisoformat(time) for _, time, _ in requests]
    rows = [
        (request_id, 1, time, time or datetime(2017, 1, 1), body)
        for (request_id, _, body), time in zip(requests, times)
    ]
    return spark.createDataFrame(rows, SCHEMAS["predict_requests"]).coalesce(1)


def make_examples_df(spark: SparkSession, points, labels=None, **columns) -> DataFrame:
    """Build an examples DataFrame with optional extra integer columns. `id` defaults to the zero-based row index."""
    columns = {"id": range(len(points))} | columns
    labels = [0] * len(points) if labels is None else labels
    table = {
        "features": pa.array(np.asarray(points, float).tolist()),
        "label": np.asarray(labels, np.int32),
    }
    table |= {name: np.asarray(values, np.int64) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table))


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, summing the terms in feature order."""
    distances = np.empty((len(left), len(right)))
    columns = right.T.copy()
    with np.errstate(over="ignore"):
        for rows in (slice(start, start + 16) for start in range(0, len(left), 16)):
            distances[rows] = sum(
                (left[rows, axis, None] - column) ** 2
                for axis, column in enumerate(columns)
            )
    return distances


def brute_force_neighbours(
    queries, points, ids, k, candidate_mask=None
) -> list[list[tuple[float, int]]]:
    """Return each query's `k` nearest (squared distance, id) pairs among the points allowed by `candidate_mask`."""
    distances = pairwise_squared_distances(
        np.asarray(queries, float), np.asarray(points, float)
    )
    candidate_mask = (
        np.ones(distances.shape, bool) if candidate_mask is None else candidate_mask
    )
    ids = np.asarray(ids)
    return [
        sorted(zip(row[mask].tolist(), ids[mask].tolist()))[:k]
        for row, mask in zip(distances, candidate_mask)
    ]


def fit_exact_svm(points: np.ndarray, signs: np.ndarray, penalty: float, gamma: float):
    """Fit an exact RBF-kernel SVM by sequential minimal optimisation (SMO) and return its decision function."""

    @cache
    def kernel(row: int) -> np.ndarray:
        return np.exp(-gamma * pairwise_squared_distances(points[[row]], points)[0])

    lower_bounds = np.minimum(0, penalty * signs)
    upper_bounds = np.maximum(0, penalty * signs)
    weights = np.zeros(len(signs))
    gradient = signs.astype(float)
    while True:
        grad_up = np.where(weights < upper_bounds, gradient, -np.inf)
        grad_low = np.where(weights > lower_bounds, gradient, np.inf)
        i = grad_up.argmax()
        if grad_up[i] - grad_low.min() < 1e-4:
            intercept, support_mask = (grad_up[i] + grad_low.min()) / 2, weights != 0
            return (
                lambda rows: np.exp(
                    -gamma * pairwise_squared_distances(rows, points[support_mask])
                )
                @ weights[support_mask]
                + intercept
            )
        gain = np.maximum(grad_up[i] - grad_low, 0)
        curvature = np.maximum(2 - 2 * kernel(i), 1e-12)
        j = (gain**2 / curvature).argmax()
        step = min(
            upper_bounds[i] - weights[i],
            weights[j] - lower_bounds[j],
            gain[j] / curvature[j],
        )
        weights[i] += step
        weights[j] -= step
        gradient -= step * (kernel(i) - kernel(j))


def exact_svc_predictions(
    points, labels, queries, penalty: float, gamma: float
) -> np.ndarray:
    """Predict labels by one-vs-one voting over exact kernel SVMs."""
    votes = np.zeros((len(queries), labels.max() + 1))
    votes[:, np.unique(labels)] = 1
    for pos_label, neg_label in combinations(np.unique(labels), 2):
        pair_mask = np.isin(labels, (pos_label, neg_label))
        margins = fit_exact_svm(
            points[pair_mask],
            np.where(labels[pair_mask] == pos_label, 1, -1),
            penalty,
            gamma,
        )(queries)
        votes[:, pos_label] += margins > 0
        votes[:, neg_label] += margins <= 0
    return votes.argmax(axis=1)


def make_synthetic_flowers(
    count: int, seed: int = 0, noise: float = 0.02
) -> tuple[np.ndarray, np.ndarray]:
    """Generate three overlapping Gaussian clusters, assigning each point a random label with probability `noise`."""
    rng = np.random.default_rng(seed)
    centres = np.array(
        [[5.0, 3.4, 1.5, 0.4], [5.9, 2.8, 4.3, 1.3], [6.6, 3.0, 5.6, 2.0]]
    )
    labels = rng.integers(0, 3, count)
    points = np.round(centres[labels] + rng.normal(0, 0.4, (count, 4)), 1)
    return points, np.where(
        rng.random(count) < noise, rng.integers(0, 3, count), labels
    )
