"""Tests comparing the kernel classifier with hand-computed results and an exact dual solver."""

from __future__ import annotations

import math
import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from classiflora.operators.distribution import checkpoint
from classiflora.operators.features import TooFewExamples
from classiflora.operators.svm import training
from classiflora.operators.svm.calibration import (
    Sigmoid,
    estimate_sigmoids,
    fit_sigmoids,
)
from classiflora.operators.svm.classifier import KernelSVC, resolve_gamma
from classiflora.operators.svm.feature_map import RBFFeatureMap
from classiflora.operators.svm.kernel import Landmarks, rbf
from classiflora.operators.svm.model import KernelModel
from classiflora.operators.svm.newton import HingeLossState, Iterate
from classiflora.operators.svm.pair_fit import (
    FitOptions,
    NotConverged,
    PairFit,
    Hyperparameters,
)
from classiflora.operators.svm.terms import TermTable
from classiflora.sources.models import ModelStore
from classiflora.sources.tables import SCHEMAS
from classiflora.spec import FLOWERS
from tests.support import (
    pairwise_squared_distances,
    exact_svc_predictions,
    fit_exact_svm,
    make_examples_df,
    make_synthetic_flowers,
    collect_sorted_rows,
)

MULTI_PASS_OPTIONS = FitOptions(pilot_rows=400)


def collect_column(df, column):
    return np.array([value for _, value in collect_sorted_rows(df, "id", column)])


def make_constant_model(spark, sigmoid_offsets):
    """Build a model with no support vectors whose sigmoid offsets give constant pairwise probabilities."""
    pairs = [
        (i, a, b, 1.0, 1.0, 0.0, offset)
        for i, ((a, b), offset) in enumerate(sigmoid_offsets.items())
    ]
    tables = spark.createDataFrame(
        pairs, SCHEMAS["class_pairs"]
    ), spark.createDataFrame([], SCHEMAS["support_vectors"])
    return KernelModel.from_tables(*tables, FLOWERS)


@pytest.mark.parametrize(("penalty", "half_gap"), [(1.0, 1 - math.exp(-1)), (2.0, 1.0)])
def test_two_point_margins_match_closed_form(spark, penalty, half_gap):
    examples = make_examples_df(spark, [[0, 0, 0, 0], [2, 0, 0, 0]], [0, 2])
    scored = KernelSVC(FLOWERS, penalty).fit(examples).transform(examples)
    assert collect_column(scored, "margins").ravel() == pytest.approx(
        [half_gap, -half_gap], abs=0.01
    )


@pytest.mark.parametrize(
    ("options", "tolerance"),
    [(FitOptions(), 0.03), (MULTI_PASS_OPTIONS, 0.08)],
    ids=["local", "passes"],
)
def test_margins_match_exact_solver(spark, options, tolerance):
    points, labels = make_synthetic_flowers(3000)
    points[::3], labels[::3] = points[1], labels[1]
    points[:4] = np.array([60, -1, 0, 1e200])[:, None]
    examples = make_examples_df(spark, points, labels)
    margins = collect_column(
        KernelSVC(FLOWERS, options=options).fit(examples).transform(examples), "margins"
    )
    for pair_index, (class_a, class_b) in enumerate([(0, 1), (0, 2), (1, 2)]):
        mask = np.isin(labels, (class_a, class_b))
        expected = fit_exact_svm(
            points[mask], np.where(labels[mask] == class_a, 1, -1), 1.0, 0.25
        )(points[mask])
        assert np.abs(margins[mask, pair_index] - expected).mean() < tolerance
        assert (np.sign(margins[mask, pair_index]) == np.sign(expected)).mean() > 0.99


def test_fit_is_independent_of_partitioning_and_plan(spark, request, monkeypatch):
    examples = make_examples_df(spark, *make_synthetic_flowers(1200))
    classifier = KernelSVC(FLOWERS, options=replace(MULTI_PASS_OPTIONS, landmarks=32))
    expected = collect_column(classifier.fit(examples).transform(examples), "margins")
    request.getfixturevalue("large_data_plans")
    monkeypatch.setattr(training, "_FAN_IN", 3)
    actual = collect_column(
        classifier.fit(examples.repartition(3)).transform(examples), "margins"
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "options", [FitOptions(), MULTI_PASS_OPTIONS], ids=["local", "passes"]
)
def test_unconverged_model_is_not_saved(spark, tmp_path, options):
    store = ModelStore(spark, str(tmp_path))
    classifier = KernelSVC(FLOWERS, options=replace(options, max_steps=2))
    with pytest.raises(NotConverged):
        store.save(
            classifier.fit(make_examples_df(spark, *make_synthetic_flowers(900)))
        )
    assert store.current_notes() is None


def test_gamma_is_scaled_by_per_group_variance(spark):
    points, labels = make_synthetic_flowers(200)
    sites = np.arange(200) // 100
    points[sites == 1] *= 10
    model = KernelSVC(FLOWERS, gamma="scale", by="site").fit(
        make_examples_df(spark, points, labels, site=sites)
    )
    expected = {site: 1 / (4 * points[sites == site].var()) for site in (0, 1)}
    assert dict(model.terms.select("site", "gamma").collect()) == pytest.approx(
        expected
    )


def test_large_model_is_sharded_across_tasks(spark, request):
    rng = np.random.default_rng(1)
    pairs = [
        (i, a, b, 0.5, 0.3, -1.0, 0.1)
        for i, (a, b) in enumerate([(0, 1), (0, 2), (1, 2)])
    ]
    vectors = [
        (i, i % 3, *values)
        for i, values in enumerate(rng.normal(size=(900, 5)).tolist())
    ]
    tables = list(
        map(
            spark.createDataFrame,
            (pairs, vectors),
            (SCHEMAS["class_pairs"], SCHEMAS["support_vectors"]),
        )
    )
    points = [*rng.normal(size=(40, 4)).tolist(), None]
    df = spark.createDataFrame(
        list(enumerate(points)), "id long, features array<double>"
    )

    def collect_results(model):
        scored = collect_sorted_rows(
            model.transform(df), "id", "prediction", "margins", "probability"
        )
        return scored, collect_sorted_rows(
            model.similar_vectors(df, 0.8), "id", "vector_id"
        )

    def count_task_vectors(machines, points):
        return pa.array(
            np.full(len(points), sum(len(machine.vectors) for machine in machines))
        )

    expected, expected_similar = collect_results(
        KernelModel.from_tables(*tables, FLOWERS)
    )
    request.getfixturevalue("large_data_plans")
    model = KernelModel.from_tables(*map(checkpoint, tables), FLOWERS)
    scored, similar = collect_results(model)
    assert similar == expected_similar and scored[-1] == (40, None, None, None)
    assert all(
        np.allclose(np.hstack(row), np.hstack(expected_row))
        for row, expected_row in zip(scored[:-1], expected)
    )
    assert (
        TermTable(model.terms, 4, None)
        .apply(df, count_task_vectors, "long")
        .agg(F.max("_result"))
        .first()[0]
        < 200
    )


def test_groups_are_fitted_independently(spark, tmp_path, either_plan):
    points, labels = make_synthetic_flowers(1500, seed=2)
    sites = np.minimum(np.arange(1500) // 100, 5)
    labels[sites == 0], labels[sites == 1] = 2, 2 - labels[sites == 1]
    examples = make_examples_df(spark, points, labels, site=sites)
    fitted = KernelSVC(FLOWERS, by="site", options=MULTI_PASS_OPTIONS).fit(examples)
    models = ModelStore(spark, str(tmp_path)).save_and_reload(fitted)
    predictions = collect_column(models.transform(examples), "prediction")
    for site_mask in (sites == site for site in range(6)):
        expected = exact_svc_predictions(
            points[site_mask], labels[site_mask], points[site_mask], 1, 0.25
        )
        assert (predictions[site_mask] == expected).mean() >= 0.99
    unscorable_rows = [([1.0] * 4, 9), ([1.0] * 4, None), (None, 1)]
    unscorable_df = spark.createDataFrame(
        unscorable_rows, "features array<double>, site int"
    )
    assert (
        collect_sorted_rows(models.transform(unscorable_df), "prediction")
        == [(None,)] * 3
    )
    assert collect_sorted_rows(
        models.for_group(0).transform(unscorable_df), "prediction"
    ) == [(None,), (2,), (2,)]


def test_distributed_calibration_matches_local_fit(spark):
    examples = make_examples_df(spark, *make_synthetic_flowers(2400, seed=3))
    local, distributed = (
        collect_column(
            KernelSVC(FLOWERS, probability=True, options=options)
            .fit(examples)
            .transform(examples),
            "probability",
        )
        for options in (FitOptions(), FitOptions(pilot_rows=1000))
    )
    assert np.abs(local - distributed).mean() < 0.005


def test_classes_without_examples_have_zero_probability(spark):
    points, labels = make_synthetic_flowers(200, noise=0)
    for present_classes in ([1, 2], [2]):
        examples = (
            make_examples_df(spark, points, labels)
            .filter(f"label >= {present_classes[0]}")
            .drop("id")
        )
        scored = (
            KernelSVC(FLOWERS, probability=True)
            .fit(examples)
            .transform(examples)
            .collect()
        )
        probability = np.array([row.probability for row in scored])
        assert probability[:, present_classes].sum(axis=1) == pytest.approx(1)
        assert not np.delete(probability, present_classes, axis=1).any()
        assert np.mean([row.probability[row.label] for row in scored]) > 0.85


def test_rejects_invalid_input(spark):
    examples = make_examples_df(spark, [[1, 1, 3, 3]])
    assert resolve_gamma("scale", examples, 4) == pytest.approx(0.25)
    with pytest.raises(ValueError, match="finite and positive"):
        KernelSVC(FLOWERS, penalty=0).fit(examples)
    with pytest.raises(TooFewExamples):
        KernelSVC(FLOWERS).fit(examples.filter("id < 0"))
    assert KernelSVC(FLOWERS, by="label").fit(examples.filter("id < 0")).pairs == []
    with pytest.raises(ValueError, match="each pair"):
        make_constant_model(spark, {(0, 1): 0.0, (1, 2): 0.0})


def test_pairwise_coupling_recovers_consistent_distribution(spark):
    df = make_examples_df(spark, [[0, 0, 0, 0]])
    consistent_model = make_constant_model(
        spark,
        {(0, 1): math.log(3 / 5), (0, 2): math.log(2 / 5), (1, 2): math.log(2 / 3)},
    )
    assert consistent_model.transform(df).first().probability == pytest.approx(
        [0.5, 0.3, 0.2]
    )
    saturated_model = make_constant_model(
        spark, {(0, 1): 1e4, (0, 2): 0.0, (1, 2): -1e4}
    )
    assert saturated_model.transform(df).first().probability == pytest.approx([0, 1, 0])


def test_sigmoid_calibration_minimizes_log_loss(spark):
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 2, 3000)
    margins = rng.normal(1 - 2 * labels, 1.0)
    rows = (
        [(1, 1.0, 0)] * 3
        + [(1, -1.0, 1)] * 3
        + [(2, 0.5, 0), (2, 0.5, 1), (3, 0.1, 0), (3, 0.2, 0)]
    )
    rows += [(4, *row) for row in zip(margins.tolist(), labels.tolist())]
    df = spark.createDataFrame(
        rows, "pair_id long, margin double, label int"
    ).selectExpr("*", "0 AS class_a")
    sigmoids = fit_sigmoids(df)
    assert sigmoids[1][:4] == pytest.approx((3, 3, -math.log(4), 0), abs=1e-9)
    assert (sigmoids[2], sigmoids[3]) == (Sigmoid(1, 1), Sigmoid(2, 0))

    targets = np.where(labels == 0, *sigmoids[4].targets())
    probs = 1 / (1 + np.exp(sigmoids[4].slope * margins + sigmoids[4].offset))
    assert [
        np.mean((targets - probs) * margins),
        np.mean(targets - probs),
    ] == pytest.approx([0, 0], abs=1e-10)
    losses = -targets * np.log(probs) - (1 - targets) * np.log1p(-probs)
    assert sigmoids[4].loss == pytest.approx(losses.mean(), rel=1e-12)
    assert estimate_sigmoids(df)[4] == pytest.approx(sigmoids[4], abs=1e-4)


def test_reloaded_feature_map_approximates_kernel_on_unseen_rows(spark, tmp_path):
    feature_map = RBFFeatureMap.fit(
        make_examples_df(spark, *make_synthetic_flowers(2000)),
        4,
        gamma=0.25,
        components=24,
    )
    points = np.tile(make_synthetic_flowers(300, seed=9)[0], (2, 1))
    df = make_examples_df(spark, points)
    mapped = collect_column(
        ModelStore(spark, str(tmp_path)).save_and_reload(feature_map).transform(df),
        "mapped",
    )
    assert mapped.shape == (600, 24)
    assert (
        np.abs(
            mapped @ mapped.T
            - np.exp(-0.25 * pairwise_squared_distances(points, points))
        ).mean()
        < 0.01
    )
    assert (mapped[:300] == mapped[300:]).all()
    assert mapped == pytest.approx(collect_column(feature_map.transform(df), "mapped"))


@pytest.mark.parametrize("outlier", [3.0, 1e9, 1e200])
def test_rbf_kernel_is_numerically_stable_in_high_dimensions(outlier):
    points = np.random.default_rng(1).normal(size=(40, 24))
    points[0] = outlier
    assert rbf(points, points, 1 / 24) == pytest.approx(
        np.exp(-pairwise_squared_distances(points, points) / 24), abs=1e-9
    )


def test_batched_hinge_loss_updates_match_sequential_updates():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 9))
    counts = rng.integers(0, 2, (300, 6))
    iterates = [Iterate(rng.normal(size=(9, 6)), 0.5**step) for step in range(7)]
    sequential = HingeLossState(features, counts, iterates[0])
    batched = HingeLossState(features, counts, iterates[0])
    for iterate in iterates[1:]:
        sequential.move(iterate)
    batched.walk(iterates[1:])
    for name, expected in vars(sequential.sums()).items():
        assert getattr(batched.sums(), name) == pytest.approx(expected)


def test_mapped_block_features_are_reused_across_penalties(monkeypatch):
    points, labels = make_synthetic_flowers(300)
    pilot_sample = (
        points,
        np.where(labels == 1, 1, -1),
        np.zeros(300, int),
        np.full(300, 2.0),
    )
    fits = [
        PairFit.start(*pilot_sample, Hyperparameters(penalty, gamma), FitOptions())
        for penalty in (1, 2)
        for gamma in (0.1, 0.25)
    ]
    block = {
        "group": [0],
        "label": [1],
        "block": [0],
        "class_a": [1],
        "points": [points.ravel()],
        "fold": [pilot_sample[2]],
    }
    batches = [pa.record_batch(block | {"state": [pickle.dumps(fit)]}) for fit in fits]
    expected_sums = [
        sums for batch in batches for _, sums in training._sums_by_block([batch], 4)
    ]
    mapped_gammas, original_map = [], Landmarks.map
    monkeypatch.setattr(
        Landmarks,
        "map",
        lambda landmarks, points: mapped_gammas.append(landmarks.gamma)
        or original_map(landmarks, points),
    )
    for (_, sums), expected in zip(
        training._sums_by_block(batches, 4), expected_sums, strict=True
    ):
        assert np.allclose(sums.pull, expected.pull) and np.allclose(
            sums.curvature, expected.curvature
        )
    assert mapped_gammas == [0.1, 0.25]
