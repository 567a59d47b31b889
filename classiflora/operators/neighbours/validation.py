"""Validation experiments, each of which evaluates multiple nearest-neighbour models in a single search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.functions.votes import top_class, vote_shares
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.metrics import (
    accuracy,
    is_correct,
    sum_by_group,
    with_accuracy,
)
from classiflora.operators.neighbours.index import build_index, nearest_neighbour_field
from classiflora.operators.neighbours.scope import Scope
from classiflora.operators.running import with_preceding_aggregates
from classiflora.sources.tables import literal_rows


def predict_nearest(
    examples: DataFrame, queries: DataFrame, scope: Scope = Scope(), at_least: int = 0
) -> DataFrame:
    """Add `neighbours` and `prediction`, the label of the nearest example in scope."""
    return (
        build_index(examples, 1, scope, at_least)
        .search(queries)
        .withColumn("prediction", nearest_neighbour_field("label"))
    )


def accuracy_by_k(
    examples: DataFrame,
    k_values: Sequence[int],
    class_count: int,
    fold: str | None = None,
) -> DataFrame:
    """Return `n`, `n_correct`, `accuracy` and `best` for each k. Ties for `best` go to the smallest k.

    If `fold` is set, each example is predicted from the other folds. Otherwise it is predicted from
    all examples, including itself. The neighbours for the largest k are reused for every smaller k.
    """
    k_values = sorted(k_values)
    index = build_index(
        examples,
        k_values[-1],
        Scope(different=fold),
        at_least=0 if fold else k_values[-1],
    )
    with_neighbours = index.search(repartition_if_small(examples))
    too_few_neighbours_error = F.raise_error(
        f"An example has fewer than {k_values[-1]} candidate neighbours."
    )
    neighbour_labels = F.when(
        F.size("neighbours") == k_values[-1], F.col("neighbours.label")
    ).otherwise(too_few_neighbours_error)
    outcomes = (
        with_neighbours.select("label", neighbour_labels.alias("voters"))
        .withColumn("k", F.explode(F.lit(k_values)))
        .withColumn("voters", F.slice("voters", 1, "k"))
        .withColumn("shares", vote_shares(F.col("voters"), class_count))
        .select("k", (top_class(F.col("shares")) == F.col("label")).alias("correct"))
    )
    correct_counts = F.array(
        *(F.expr(f"count_if(correct AND k = {k})") for k in k_values)
    )
    totals = outcomes.agg(
        F.count_if(F.col("k") == k_values[0]).alias("n"), correct_counts.alias("hits")
    )
    per_k = with_accuracy(
        totals.select("*", F.posexplode("hits").alias("position", "n_correct"))
    )
    is_best = F.col("position") == top_class(F.col("hits"))
    return per_k.select(
        F.get(F.lit(k_values), "position").alias("k"),
        "n",
        "n_correct",
        "accuracy",
        is_best.alias("best"),
    )


def learning_curve(
    training: DataFrame, holdout: DataFrame, order_by: str, percents: Sequence[int]
) -> DataFrame:
    """Compute holdout accuracy per `pct`, training on the first `n_train` examples sorted by `order_by` and `id`."""
    train_count = training.count()
    train_sizes = [
        (percent, (train_count * percent + 99) // 100) for percent in percents
    ]
    size_structs = F.array(
        *(
            F.struct(F.lit(pct).alias("pct"), F.lit(n).cast("long").alias("n_train"))
            for pct, n in train_sizes
        )
    )
    ranked = with_preceding_aggregates(
        training, [], [order_by, "id"], earlier=("sum", F.lit(1))
    )
    train_subsets = ranked.select("*", F.inline(size_structs)).filter(
        F.col("earlier") < F.col("n_train")
    )
    predictions = predict_nearest(
        train_subsets,
        holdout.select("*", F.inline(size_structs)),
        Scope(same="pct"),
        at_least=1,
    )
    all_sizes = literal_rows(
        training.sparkSession, train_sizes, "pct int, n_train long"
    )
    return accuracy(predictions, "pct", "n_train", groups=all_sizes)


def feature_ablation(
    training: DataFrame, holdout: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute holdout accuracy with each feature `dropped` in turn, plus a baseline labelled 'none'.

    A dropped feature is set to 0 in both datasets, so it contributes nothing to any distance.
    """
    positions = range(len(feature_names))
    variants = (
        F.array(
            *(
                (
                    F.lit(0.0)
                    if position == dropped_position
                    else F.col("features")[position]
                )
                for position in positions
            )
        )
        for dropped_position in (None, *positions)
    )
    exploded_variants = F.posexplode(F.array(*variants)).alias("variant", "features")
    examples, queries = (
        df.select("id", "label", exploded_variants) for df in (training, holdout)
    )
    predictions = predict_nearest(examples, queries, Scope(same="variant"), at_least=1)
    variant_names = ["none", *feature_names]
    all_variants = literal_rows(
        training.sparkSession, [(name,) for name in variant_names], "dropped string"
    )
    return accuracy(
        predictions.withColumn("dropped", F.get(F.lit(variant_names), "variant")),
        "dropped",
        groups=all_variants,
    )


def holdout_report(
    training: DataFrame,
    predictions: DataFrame,
    *group_by: str,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return `n_train`, `n`, `n_correct` and `accuracy` for every group in `training`, `predictions` or `groups`."""
    correct = F.col("correct")
    combined = predictions.select(*group_by, is_correct().alias("correct")).union(
        training.select(*group_by, F.lit(None))
    )
    return with_accuracy(
        sum_by_group(
            combined,
            group_by,
            groups,
            n_train=correct.isNull(),
            n=correct.isNotNull(),
            n_correct=correct,
        )
    )
