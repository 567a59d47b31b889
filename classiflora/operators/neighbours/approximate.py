"""Approximations with error bounds, for high-dimensional data where exact search is too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.functions.numbers import hash_to_uniform
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.neighbours.index import (
    NeighbourIndex,
    build_index,
    nearest_neighbour_field,
)
from classiflora.operators.neighbours.scope import Scope
from classiflora.session import scratch_folder

_SEARCH_RADIUS_FACTORS = (0.05, 0.1, 0.15, 0.25, 0.4, 0.7, 1.0)
_TRIAL_QUERIES = 512
_STANDARD_ERRORS = 5


def search_with_recall(
    examples: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float,
    scope: Scope = Scope(),
    at_least: int = 0,
    seed: int = 1,
) -> DataFrame:
    """Search all queries with the smallest radius factor (`reach`) that meets `target_recall`.

    A smaller factor visits fewer blocks and leaves. Which neighbours it misses depends on the partitioning,
    so the examples are partitioned the same way at every size and never broadcast. Trial queries, sampled
    by `id`, are searched at every factor and compared with their exact result. Falls back to exact search
    if no smaller factor meets the target with a wide safety margin.
    """
    index = build_index(
        examples, k, scope, at_least, scratch_folder(examples.sparkSession, "index")
    )
    fraction = _TRIAL_QUERIES / max(queries.count(), 1)
    recalls = _measure_recall_by_radius_factor(
        index, queries.filter(hash_to_uniform(seed, "id") < fraction)
    )
    margin = _STANDARD_ERRORS * (
        F.stddev("recall") / F.sqrt(F.count("*")) + 1 / F.count("*")
    )
    lower_bounds = recalls.groupBy("reach").agg(
        (F.avg("recall") - margin).alias("assured")
    )
    eligible_factors = [
        row.reach
        for row in lower_bounds.filter(F.col("assured") >= target_recall).collect()
    ]
    return index.search(
        repartition_if_small(queries), min(eligible_factors, default=1.0)
    )


def estimate_accuracy(
    examples: DataFrame, error: float = 0.01, alpha: float = 1e-4, seed: int = 1
) -> DataFrame:
    """Return one row with the example count `n` and an `estimate` of leave-one-out 1-NN accuracy.

    A sample of the examples is searched against the full set. By Serfling's inequality the estimate
    is off by more than `error` with probability at most `alpha`. The sample size levels off as the
    table grows, at about 50,000 rows by default.
    """
    count = examples.count()
    iid_sample_size = math.log(2 / alpha) / (2 * error**2)
    size = math.ceil(iid_sample_size * (count + 1) / (iid_sample_size + count))
    sample_key = hash_to_uniform(seed, "id")
    oversample_fraction = (size + 10 * math.sqrt(size) + 100) / max(count, 1)
    sample = (
        examples.filter(sample_key < oversample_fraction)
        .orderBy(sample_key, "id")
        .limit(size)
    )
    results = build_index(examples, 1, Scope(different="id")).search(
        repartition_if_small(sample)
    )
    estimate = F.avg(
        (nearest_neighbour_field("label") == F.col("label")).cast("double")
    )
    return results.agg(estimate.alias("estimate")).select(
        F.lit(count).cast("long").alias("n"), "estimate"
    )


def _measure_recall_by_radius_factor(
    index: NeighbourIndex, queries: DataFrame
) -> DataFrame:
    """Compute each trial query's `recall` at each radius factor (`reach`), using exact search as ground truth."""
    results = index.search(
        queries.withColumn("reach", F.explode(F.lit(list(_SEARCH_RADIUS_FACTORS)))),
        F.col("reach"),
    )
    distances = results.select(
        "id", "reach", F.col("neighbours.distance").alias("found")
    )
    by_query = distances.groupBy("id").agg(
        F.max_by(F.array_max("found"), "reach").alias("true_radius"),
        F.collect_list(F.struct("reach", "found")).alias("results"),
    )
    hits = F.size(F.filter("found", lambda distance: distance <= F.col("true_radius")))
    return by_query.select("true_radius", F.inline("results")).withColumn(
        "recall", F.try_divide(hits, F.size("found"))
    )
