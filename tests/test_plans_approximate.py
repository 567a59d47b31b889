"""Compare plans that have no SQL equivalent with brute force and exact kernel SVMs."""

from __future__ import annotations

from dataclasses import replace
from functools import cache
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest

from classiflora.operators.svm import classifier
from classiflora.operators.svm.training import fit_pairs
from classiflora.plans import evaluation, kernel, neighbours, profiles
from classiflora.plans.inputs_sql import (
    EXAMPLES,
    MEASUREMENTS,
    REQUESTS,
    SCANS,
    margins,
)
from tests.support import (
    pairwise_squared_distances,
    exact_svc_predictions,
    fit_exact_svm,
    run_sql,
)


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["in one task", "in passes"])
def either_fit(request, monkeypatch):
    """Also run the test with a pilot sample small enough to force distributed passes for the larger class pairs."""
    if request.param == "in passes":

        def fit_distributed(examples, spec, settings, options, *args, **kwargs):
            return fit_pairs(
                examples,
                spec,
                settings,
                replace(options, pilot_rows=500),
                *args,
                **kwargs,
            )

        monkeypatch.setattr(classifier, "fit_pairs", fit_distributed)


def to_column_arrays(names, rows):
    return SimpleNamespace(
        **{name: np.array(values) for name, values in zip(names, zip(*rows))}
    )


def run_plan(plan, spark, tables):
    """Run the plan and return its columns as arrays, sorted by the first column."""
    df = plan(spark, tables)
    return to_column_arrays(df.columns, sorted(df.collect(), key=lambda row: row[0]))


@cache
def flowers(tables, source="examples"):
    columns = f"id, [{MEASUREMENTS}] AS points, label, coalesce(site_id, -1) AS site"
    return to_column_arrays(
        *run_sql(f"WITH {EXAMPLES} SELECT {columns} FROM {source} ORDER BY id", tables)
    )


@cache
def scans(tables):
    sql = f"WITH {SCANS} SELECT id, features AS points, coalesce(label, -1) AS label FROM scans ORDER BY id"
    return to_column_arrays(*run_sql(sql, tables))


def leave_one_out_correct(points, labels):
    distances = pairwise_squared_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    return labels[distances.argmin(axis=1)] == labels


def test_percentiles_have_small_rank_error(spark, tables):
    rows = profiles.profile_quantiles_approx(spark, tables).collect()
    examples = flowers(tables)
    assert len(rows) == 3 * 4 * 5
    for row in rows:
        values = examples.points[
            examples.label == row.label, MEASUREMENTS.split(", ").index(row.feature)
        ]
        rank = row.n * row.pct / 100
        tolerance = 0.001 * row.n + 1
        assert row.n == len(values) and row.estimate in values
        assert (
            (values < row.estimate).sum() - tolerance
            <= rank
            <= (values <= row.estimate).sum() + tolerance
        )


def test_approximate_join_meets_recall_target(spark, tables):
    actual = run_plan(neighbours.knn_join_approx, spark, tables)
    scan_data = scans(tables)
    distances = pairwise_squared_distances(scan_data.points, scan_data.points)
    query_idx = np.searchsorted(scan_data.id, actual.scan_id)
    neighbour_idx = np.searchsorted(scan_data.id, actual.neighbour_id)
    assert (
        len(set(zip(query_idx, neighbour_idx))) == 10 * len(scan_data.id)
        and (query_idx != neighbour_idx).all()
    )
    assert (actual.distance == distances[query_idx, neighbour_idx]).all()
    assert (actual.distance <= np.sort(distances, axis=1)[query_idx, 10]).mean() >= 0.9


def test_accuracy_estimate_matches_leave_one_out(spark, tables):
    scan_data = scans(tables)
    is_correct = leave_one_out_correct(
        scan_data.points[scan_data.label >= 0], scan_data.label[scan_data.label >= 0]
    )
    row = evaluation.knn_accuracy_estimate(spark, tables).first()
    assert row == (len(is_correct), pytest.approx(is_correct.mean(), abs=0.01))


def test_condensed_model_is_small_and_preserves_predictions(spark, tables):
    examples = flowers(tables)
    prototype_idx = np.searchsorted(
        examples.id, run_plan(neighbours.knn_model_condense, spark, tables).specimen_id
    )
    distances = pairwise_squared_distances(examples.points, examples.points)
    assert (
        examples.label[prototype_idx][distances[:, prototype_idx].argmin(axis=1)]
        == examples.label[distances.argmin(axis=1)]
    ).all()
    assert (
        len(prototype_idx)
        <= 30 + 5 * (~leave_one_out_correct(examples.points, examples.label)).sum()
    )


def test_feature_map_approximates_rbf_kernel(spark, tables):
    mapped = run_plan(kernel.rbf_feature_map, spark, tables).mapped
    points = flowers(tables, "measured").points
    assert mapped.shape == (len(points), 64)
    assert (
        np.abs(
            mapped @ mapped.T
            - np.exp(-0.25 * pairwise_squared_distances(points, points))
        ).mean()
        < 0.001
    )


def test_calibration_converges_to_optimum(spark, tables):
    sql = f"""WITH {EXAMPLES} SELECT pair_id, margin, label = class_a AS is_a
              FROM examples JOIN ({margins("examples")}) USING (id) WHERE label IN (class_a, class_b)"""
    reference = to_column_arrays(*run_sql(sql, tables))
    rows = kernel.svc_calibrate(spark, tables).collect()
    assert len(rows) == 3
    for row in rows:
        margin = reference.margin[reference.pair_id == row.pair_id]
        is_a = reference.is_a[reference.pair_id == row.pair_id]
        assert (row.n_a, row.n_b) == (is_a.sum(), (~is_a).sum())
        target = np.where(is_a, (row.n_a + 1) / (row.n_a + 2), 1 / (row.n_b + 2))
        residual = target - 1 / (1 + np.exp(row.fitted_a * margin + row.fitted_b))
        assert [residual.mean(), (residual * margin).mean()] == pytest.approx(
            [0, 0], abs=1e-10
        )


def test_fitted_margins_approximate_exact_svm(spark, tables, either_fit):
    actual = run_plan(kernel.svc_fit, spark, tables)
    examples = flowers(tables)
    for class_a, class_b in combinations(range(3), 2):
        result_mask = (actual.class_a == class_a) & (actual.class_b == class_b)
        example_mask = np.isin(examples.label, (class_a, class_b))
        margin = actual.margin[result_mask][np.argsort(actual.specimen_id[result_mask])]
        points = examples.points[example_mask]
        expected = fit_exact_svm(
            points, np.where(examples.label[example_mask] == class_a, 1, -1), 1, 0.25
        )(points)
        assert (
            np.abs(margin - expected).mean() < 0.05
            and (np.sign(margin) == np.sign(expected)).mean() > 0.99
        )


def test_empty_specimens_table_produces_no_margins(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/specimens.parquet").limit(0).write.parquet(
        f"{tmp_path}/specimens.parquet"
    )
    assert kernel.svc_fit(spark, str(tmp_path)).collect() == []


def test_study_job_reports_accuracy_and_probe_probabilities(spark, tables, either_fit):
    row = kernel.svc_study_job(spark, tables).first()
    examples = flowers(tables)
    expected = exact_svc_predictions(
        examples.points, examples.label, examples.points, 1, 0.25
    )
    assert (row.n, row.accuracy) == (
        len(expected),
        pytest.approx((expected == examples.label).mean(), abs=0.01),
    )
    neighbour_labels = examples.label[
        pairwise_squared_distances(np.array([kernel.PROBE]), examples.points)[
            0
        ].argsort()[:15]
    ]
    assert (
        sum(row[2:]) == pytest.approx(1)
        and np.argmax(row[2:]) == np.bincount(neighbour_labels).argmax()
    )


def test_training_and_serving_approximate_exact_svc(spark, tables, either_fit):
    actual = run_plan(kernel.svc_train_job, spark, tables)
    examples = flowers(tables)
    sql = f"WITH {REQUESTS} SELECT [{MEASUREMENTS}] AS points FROM requests ORDER BY id"
    queries = np.vstack(
        [examples.points, to_column_arrays(*run_sql(sql, tables)).points]
    )
    expected = exact_svc_predictions(
        examples.points, examples.label, queries, actual.penalty[0], 0.25
    )
    assert (actual.prediction == expected[: len(examples.id)]).mean() >= 0.99
    assert actual.accuracy == pytest.approx(
        100 * (actual.prediction == examples.label).mean(), abs=0.005
    )

    replies = run_plan(kernel.svc_train_and_serve, spark, tables)
    is_valid = replies.status == "ok"
    assert (replies.prediction[is_valid] == expected[len(examples.id) :]).mean() >= 0.98
    total = (
        replies.value0[is_valid] + replies.value1[is_valid] + replies.value2[is_valid]
    )
    assert total.astype(float) == pytest.approx(100, abs=0.02)


def test_holdout_probabilities(spark, tables, either_fit):
    actual = run_plan(kernel.svc_holdout_proba, spark, tables)
    training = flowers(tables, "training_side")
    nearest_labels = training.label[
        pairwise_squared_distances(
            flowers(tables, "held_out").points, training.points
        ).argmin(axis=1)
    ]
    probabilities = np.column_stack([actual.p0, actual.p1, actual.p2])
    class_priors = np.bincount(training.label) / len(training.id)
    assert (probabilities > 0).all() and probabilities.sum(axis=1) == pytest.approx(1)
    assert (actual.prediction == actual.label).mean() >= (
        nearest_labels == actual.label
    ).mean() - 0.05
    assert (
        -np.log(np.choose(actual.label, probabilities.T)).mean()
        <= -0.4 * np.log(class_priors[actual.label]).mean()
    )


def test_parameter_search(spark, tables, either_fit):
    rows = (
        kernel.svc_parameter_search(spark, tables)
        .orderBy("penalty", "gamma_rule")
        .collect()
    )
    training = flowers(tables, "training_side")
    held_out = flowers(tables, "held_out")
    assert [row.gamma for row in rows] == pytest.approx(
        [0.25, 1 / (4 * training.points.var())] * 2
    )
    assert [row for row in rows if row.best] == [
        max(rows, key=lambda row: row.n_correct)
    ]
    for row in rows:
        expected = exact_svc_predictions(
            training.points, training.label, held_out.points, row.penalty, row.gamma
        )
        assert row.n_correct / row.n == pytest.approx(
            (expected == held_out.label).mean(), abs=0.01
        )


def test_per_site_models_approximate_exact_svc(spark, tables, either_fit):
    actual = run_plan(kernel.svc_fit_per_site, spark, tables)
    examples = flowers(tables)
    matches_by_site = []
    for site in set(examples.site) - {-1}:
        points = examples.points[examples.site == site]
        labels = examples.label[examples.site == site]
        expected = exact_svc_predictions(points, labels, points, 1, 0.25)
        matches_by_site.append(actual.prediction[actual.site_id == site] == expected)
    assert np.concatenate(matches_by_site).mean() >= 0.99
    assert (
        min(matches.mean() for matches in matches_by_site if len(matches) >= 100)
        >= 0.97
    )


def test_high_dimensional_multiclass_predictions(spark, tables, either_fit):
    actual = run_plan(kernel.svc_classify_scans, spark, tables)
    scan_data = scans(tables)
    is_train = (scan_data.label >= 0) & (scan_data.id % 5 != 0)
    expected = exact_svc_predictions(
        scan_data.points[is_train],
        scan_data.label[is_train],
        scan_data.points[~is_train],
        1,
        1 / 24,
    )
    assert (actual.scan_id == scan_data.id[~is_train]).all() and (
        actual.prediction == expected
    ).mean() >= 0.98
