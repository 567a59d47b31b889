"""Evaluation metrics for scored rows, which contain the true `label` and a `prediction`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.functions.numbers import count_percent


def is_correct(prediction_col: str = "prediction") -> Column:
    """Return whether the prediction equals the label. A null prediction counts as incorrect."""
    return F.coalesce(F.col(prediction_col) == F.col("label"), F.lit(False))


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add `accuracy`: `n_correct` as a percentage of `n`."""
    return counts.withColumn("accuracy", count_percent(F.col("n_correct"), F.col("n")))


def sum_by_group(
    rows: DataFrame,
    by: Sequence[str],
    groups: DataFrame | None = None,
    **measures: Column,
) -> DataFrame:
    """Sum integer or boolean `measures` per group. Groups listed in `groups` appear even if they have no rows."""
    values = rows.select(
        *by, *(measure.cast("long").alias(name) for name, measure in measures.items())
    )
    if groups is not None:
        values = values.unionByName(groups.select(*by), allowMissingColumns=True)
    return values.groupBy(*by).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    )


def accuracy(
    scored: DataFrame,
    *by: str,
    weight: Column | int = 1,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute `n`, `n_correct` and `accuracy` per group, weighting each row by `weight`."""
    return with_accuracy(
        sum_by_group(
            scored, by, groups, n=F.lit(weight), n_correct=F.when(is_correct(), weight)
        )
    )


def confusion_matrix(scored: DataFrame, class_count: int) -> DataFrame:
    """Return the count `n` for each (`label`, `prediction`) pair and its percentage `share` of the label's rows."""
    indicators = {
        f"as_{code}": F.col("prediction") == code for code in range(class_count)
    }
    per_label = sum_by_group(
        scored,
        ["label"],
        _class_codes(scored, class_count, "label"),
        total=F.lit(1),
        **indicators,
    )
    matrix = per_label.select(
        "label", "total", F.posexplode(F.array(*indicators)).alias("prediction", "n")
    )
    return matrix.select(
        "label",
        "prediction",
        "n",
        count_percent(F.col("n"), F.col("total")).alias("share"),
    )


def class_report(scored: DataFrame, class_count: int) -> DataFrame:
    """Compute counts, precision, recall and F1 for every declared class. A ratio is null if its denominator is 0."""
    exploded = scored.withColumn(
        "class_code", F.explode(F.array_distinct(F.array("label", "prediction")))
    )
    counts = sum_by_group(
        exploded.filter(F.isnotnull("class_code")),
        ["class_code"],
        _class_codes(scored, class_count, "class_code"),
        n_actual=F.col("label") == F.col("class_code"),
        n_predicted=F.col("prediction") == F.col("class_code"),
        n_correct=is_correct(),
    )
    return counts.withColumns(
        {
            "class_precision": F.try_divide("n_correct", "n_predicted"),
            "class_recall": F.try_divide("n_correct", "n_actual"),
            "f1": F.try_divide(
                F.col("n_correct") * 2, F.col("n_actual") + F.col("n_predicted")
            ),
        }
    )


def reliability(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compute calibration statistics per class and `probability` bin: counts, mean probability and Brier score."""
    probabilities = scored.select(
        "label", F.posexplode("probability").alias("class_code", "claimed")
    )
    is_true_class = F.col("label") == F.col("class_code")
    bin_index = F.least(F.floor(F.col("claimed") * bins), F.lit(bins - 1)).cast("int")
    return probabilities.groupBy("class_code", bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.count_if(is_true_class).alias("n_actual"),
        F.avg("claimed").alias("mean_probability"),
        F.avg(F.pow(F.col("claimed") - is_true_class.cast("double"), 2)).alias("brier"),
    )


def _class_codes(df: DataFrame, class_count: int, column: str) -> DataFrame:
    return df.sparkSession.range(0, class_count, numPartitions=1).select(
        F.col("id").cast("int").alias(column)
    )
