"""Replay the history of a service that retrains a 1-NN model per site on request.

Each training request's model consists of the examples its site had received by then. The models are
never materialised: running totals and a point-in-time search evaluate all of them at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.operators.metrics import with_accuracy
from classiflora.operators.neighbours.scope import Scope
from classiflora.operators.neighbours.validation import predict_nearest
from classiflora.operators.running import aggregate_as_of, with_preceding_aggregates


def replay_training(
    train_requests: DataFrame, examples: DataFrame, class_count: int
) -> DataFrame:
    """Add `n`, `n_correct` and `accuracy` for each request's model, evaluated on its training set."""
    deltas = _correct_count_deltas(examples, class_count).withColumnRenamed(
        "received_at", "logged_at"
    )
    totals = aggregate_as_of(
        train_requests,
        deltas,
        "site_id",
        "logged_at",
        n=("sum", F.lit(1)),
        n_correct=("sum", F.col("change")),
    )
    return with_accuracy(totals)


def replay_predictions(
    requests: DataFrame, train_requests: DataFrame, examples: DataFrame
) -> DataFrame:
    """Add the site's latest `train_id` as of each request, and that model's `neighbours` and `prediction`."""
    latest_training = (
        "max",
        F.struct(F.col("logged_at").alias("received_at"), "train_id"),
    )
    with_training = aggregate_as_of(
        requests, train_requests, "site_id", "logged_at", training=latest_training
    )
    queries = with_training.select(*requests.columns, "training.*")
    return predict_nearest(
        examples, queries, Scope(same="site_id", not_after="received_at")
    ).drop("received_at")


def _correct_count_deltas(examples: DataFrame, class_count: int) -> DataFrame:
    """Compute how each new example changes its site's count of correctly predicted examples.

    Examples with identical features are all predicted as the label of the one with the lowest id so far.
    Each feature vector therefore contributes one correct prediction per example with that label.
    """
    current = F.struct("id", "label")
    label_counts = {
        f"seen_{code}": ("sum", (F.col("label") == code).cast("int"))
        for code in range(class_count)
    }
    history = with_preceding_aggregates(
        examples,
        ["site_id", "features"],
        ["received_at", "id"],
        leader=("min", current),
        **label_counts,
    )

    def get_preceding_count(label: Column) -> Column:
        return F.coalesce(F.get(F.array(*label_counts), label), F.lit(0))

    old_label = F.col("leader.label")
    new_label = F.least("leader", current)["label"]
    delta = (
        get_preceding_count(new_label)
        + (F.col("label") == new_label).cast("int")
        - get_preceding_count(old_label)
    )
    return history.select("id", "site_id", "received_at", delta.alias("change"))
