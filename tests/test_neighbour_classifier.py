from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from classiflora.operators.features import TooFewExamples
from classiflora.operators.metrics import accuracy
from classiflora.operators.neighbours.approximate import (
    estimate_accuracy,
    search_with_recall,
)
from classiflora.operators.neighbours.classifier import KNNClassifier
from classiflora.operators.neighbours.history import replay_training
from classiflora.operators.neighbours.reduction import select_prototypes
from classiflora.operators.neighbours.scope import Scope
from classiflora.operators.neighbours.validation import accuracy_by_k
from classiflora.operators.save_log import newest_per_name
from classiflora.session import BROADCAST_BYTES, changed_settings
from tests.support import (
    SPEC_2D,
    pairwise_squared_distances,
    make_examples_df,
    make_synthetic_flowers,
    collect_sorted_rows,
)


@pytest.fixture
def four_examples(spark):
    return make_examples_df(spark, [[0, 0], [2, 0], [0, 3], [5, 5]], [0, 1, 1, 2])


@pytest.mark.parametrize(
    ("k", "probability", "prediction"),
    [(1, [1, 0, 0], 0), (2, [0.5, 0.5, 0], 0), (3, [1 / 3, 2 / 3, 0], 1)],
)
def test_voting_and_tie_breaking_in_ml_pipeline(
    spark, four_examples, k, probability, prediction
):
    classifier = KNNClassifier(SPEC_2D)
    model = Pipeline(stages=[classifier]).fit(four_examples, {classifier.k: k})
    scored = model.transform(make_examples_df(spark, [[1, 0]]))
    assert collect_sorted_rows(
        scored, "neighbours.id", "probability", "prediction"
    ) == [(list(range(k)), probability, prediction)]


def test_raises_on_too_few_neighbours(four_examples):
    with pytest.raises(TooFewExamples):
        KNNClassifier(SPEC_2D, k=5).fit(four_examples).transform(four_examples)
    with pytest.raises(Exception, match="fewer than 3 candidate"):
        accuracy_by_k(four_examples, [1, 3], 3, fold="label").collect()


def test_duplicates_without_ids_all_vote_and_break_ties_by_class_code(spark):
    examples = make_examples_df(spark, [[0, 0]] * 4, [2, 2, 1, 2]).drop("id")
    assert collect_sorted_rows(
        KNNClassifier(SPEC_2D, k=1).fit(examples).training_accuracy()
    ) == [(4, 1, 25.0)]
    assert collect_sorted_rows(
        KNNClassifier(SPEC_2D, k=3).fit(examples).training_accuracy()
    ) == [(4, 3, 75.0)]


def test_aggregated_training_accuracy_matches_neighbour_search(spark):
    rng = np.random.default_rng(1)
    examples = make_examples_df(
        spark, rng.integers(0, 9, (300, 2)), rng.integers(0, 3, 300)
    )
    model = KNNClassifier(SPEC_2D).fit(examples)
    assert collect_sorted_rows(model.training_accuracy()) == collect_sorted_rows(
        accuracy(model.transform(examples))
    )


def test_per_row_models_have_perfect_accuracy_and_latest_save_is_kept(four_examples):
    scores = KNNClassifier(SPEC_2D, by="id").fit(four_examples).training_accuracy("id")
    assert collect_sorted_rows(scores, "accuracy") == [(100.0,)] * 4
    save_log = scores.select(
        F.lit("only").alias("model_name"), F.col("id").alias("save_id"), "accuracy"
    )
    assert collect_sorted_rows(newest_per_name(save_log)) == [("only", 3, 100.0)]


def test_prototype_set_is_small_deterministic_and_preserves_predictions(spark):
    points, labels = make_synthetic_flowers(5000)
    examples = make_examples_df(spark, points, labels)
    prototype_ids = [
        row.id for row in select_prototypes(examples, 4).orderBy("id").collect()
    ]
    distances = pairwise_squared_distances(points, points)
    assert (
        labels[prototype_ids][distances[:, prototype_ids].argmin(axis=1)]
        == labels[distances.argmin(axis=1)]
    ).all()
    assert len(np.unique(points[prototype_ids], axis=0)) == len(prototype_ids)
    np.fill_diagonal(distances, np.inf)
    assert len(prototype_ids) <= 5 * (labels[distances.argmin(axis=1)] != labels).sum()
    assert collect_sorted_rows(select_prototypes(examples.repartition(3), 4), "id") == [
        (row_id,) for row_id in prototype_ids
    ]


def test_well_separated_classes_need_one_prototype_each(spark):
    label = (F.col("id") % 2).cast("int")
    examples = spark.range(60_000).withColumns(
        {"label": label, "features": F.array(F.rand(1) + 9 * label, F.rand(2))}
    )
    assert select_prototypes(examples, 2).count() == 2


def test_approximate_search_meets_recall_target_regardless_of_broadcast_threshold(
    spark, either_plan
):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 12))
    df = make_examples_df(spark, points)
    results = []
    for threshold in (0, 1 << 30):
        with changed_settings(spark, {BROADCAST_BYTES: str(threshold)}):
            results.append(
                search_with_recall(df, df, 10, 0.9, Scope(different="id"))
                .orderBy("id")
                .collect()
            )
    actual, with_broadcast = results
    assert actual == with_broadcast
    distances = pairwise_squared_distances(points, points)
    kth_distances = np.sort(distances, axis=1)[:, 10]
    assert all(
        len({neighbour.id for neighbour in row.neighbours} - {row.id}) == 10
        for row in actual
    )
    assert all(
        neighbour.distance == distances[row.id, neighbour.id]
        for row in actual
        for neighbour in row.neighbours
    )
    assert (
        0.9
        <= np.mean(
            [
                neighbour.distance <= kth_distances[row.id]
                for row in actual
                for neighbour in row.neighbours
            ]
        )
        < 1
    )


def test_accuracy_estimate_is_within_error_bound(spark):
    points, labels = make_synthetic_flowers(4000, noise=0.3)
    distances = pairwise_squared_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    examples = make_examples_df(spark, points, labels)
    ((count, estimate),) = collect_sorted_rows(estimate_accuracy(examples, error=0.05))
    assert (count, estimate) == (
        4000,
        pytest.approx((labels[distances.argmin(axis=1)] == labels).mean(), abs=0.05),
    )
    assert collect_sorted_rows(
        estimate_accuracy(examples.repartition(3), error=0.05)
    ) == [(count, estimate)]
    assert collect_sorted_rows(estimate_accuracy(examples.filter("id = 0"))) == [
        (1, None)
    ]


def test_replay_training_matches_individually_fitted_models(spark, large_data_plans):
    rng = np.random.default_rng(6)
    points = rng.integers(0, 3, (500, 2)).astype(float)
    labels = rng.integers(0, 3, 500)
    sites = rng.choice([1, 1, 1, 2], 500)
    times = rng.integers(0, 40, 500)
    requests = [(site, time) for site in (1, 2, 3, None) for time in range(-1, 41)]
    replayed = replay_training(
        spark.createDataFrame(requests, "site_id long, logged_at long"),
        make_examples_df(spark, points, labels, site_id=sites, received_at=times),
        class_count=3,
    ).collect()
    assert len(replayed) == len(requests)
    for row in replayed:
        train_mask = (sites == row.site_id) & (times <= row.logged_at)
        nearest = [
            distances.argmin()
            for distances in pairwise_squared_distances(
                points[train_mask], points[train_mask]
            )
        ]
        assert (row.n, row.n_correct) == (
            train_mask.sum(),
            (labels[train_mask][nearest] == labels[train_mask]).sum(),
        )
