"""Dataset profiling: feature statistics, percentiles, class distribution and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted
from classiflora.functions.numbers import count_percent, is_finite
from classiflora.operators.metrics import sum_by_group
from classiflora.spec import DatasetSpec


def describe_columns(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Profile a raw table in a single aggregation, returning one row per feature column.

    Statistics use all finite values of a feature, regardless of the row's other columns. `class_corr`
    is their correlation with the class code. Undefined statistics are null.
    """
    label_code = spec.label_code().cast("double")

    def describe_column(name: str) -> Column:
        raw_value = F.col(quoted(name)).cast("double")
        value = F.when(is_finite(raw_value), raw_value)
        # Spark's built-in corr() raises an error on a constant column.
        stddev_product = _sample_stddev(
            F.when(label_code.isNotNull(), value)
        ) * _sample_stddev(F.when(value.isNotNull(), label_code))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(value)).alias("n_missing"),
            *_summary_aggregates(value),
            F.try_divide(F.covar_samp(value, label_code), stddev_product).alias(
                "class_corr"
            ),
        )

    return df.agg(
        F.array(*map(describe_column, spec.features)).alias("described")
    ).select(F.inline("described"))


def describe_features(df: DataFrame, *group_by: str) -> DataFrame:
    """Compute `n`, min, max, `mean` and `sd` per group and `feature_no` (the index into `features`)."""
    return _group_by_feature(df, group_by).agg(
        F.count("*").alias("n"), *_summary_aggregates(F.col("value"))
    )


def feature_percentiles(
    df: DataFrame, percents: Sequence[int], *group_by: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute a percentile `estimate` per group, `feature_no` and `pct`, with rank error at most `n / accuracy`."""
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    aggregated = _group_by_feature(df, group_by).agg(
        F.count("*").alias("n"), estimates.alias("estimate")
    )
    with_percents = aggregated.withColumn("pct", F.lit(list(percents)))
    return with_percents.select(
        *group_by, "feature_no", "n", F.inline(F.arrays_zip("pct", "estimate"))
    )


def feature_drift(df: DataFrame, baseline: DataFrame, *group_by: str) -> DataFrame:
    """Return `describe_features` output plus `shift`, the change in mean measured in baseline standard deviations."""
    baseline_stats = describe_features(baseline).select(
        "feature_no", F.struct("mean", "sd").alias("usual")
    )
    # The baseline statistics have one row per feature, so they are small enough to broadcast.
    joined = describe_features(df, *group_by).join(
        F.broadcast(baseline_stats), "feature_no", "left"
    )
    shift = F.try_divide(F.col("mean") - F.col("usual.mean"), F.col("usual.sd"))
    return joined.withColumn("shift", shift).drop("usual")


def class_shares(labels: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Compute `n` and `share` for each declared class from rows of `label_set` and `class_name`.

    Each label set has an additional row, with code -1, for null and unmatched names.
    """
    group_keys = ["label_set", "class_code", "class_name", "display_name"]
    name_counts = labels.groupBy("label_set", "class_name").count()
    joined = name_counts.join(
        class_lookup, ["label_set", "class_name"], "left"
    ).withColumns(
        {
            "class_name": F.when(F.isnotnull("class_code"), F.col("class_name")),
            "class_code": F.coalesce("class_code", F.lit(-1)),
        }
    )
    unmatched_groups = class_lookup.select("label_set", F.lit(-1).alias("class_code"))
    class_counts = sum_by_group(
        joined,
        group_keys,
        class_lookup.unionByName(unmatched_groups, allowMissingColumns=True),
        n=F.col("count"),
    )
    return class_counts.withColumn(
        "share",
        count_percent(F.col("n"), F.sum("n").over(Window.partitionBy("label_set"))),
    )


def feature_name(spec: DatasetSpec) -> Column:
    """Return a `feature` column that maps `feature_no` to the feature's name."""
    return F.get(F.lit(list(spec.features)), "feature_no").alias("feature")


def _group_by_feature(df: DataFrame, group_by: Sequence[str]):
    return df.select(
        *group_by, F.posexplode("features").alias("feature_no", "value")
    ).groupBy(*group_by, "feature_no")


def _summary_aggregates(value: Column) -> list[Column]:
    agg_functions = {
        "min_value": F.min,
        "max_value": F.max,
        "mean": F.avg,
        "sd": _sample_stddev,
    }
    return [agg_fn(value).alias(name) for name, agg_fn in agg_functions.items()]


def _sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, forced to exactly 0 for a constant column.

    Merging partial aggregates would otherwise leave floating-point error.
    """
    return F.stddev(value) * (F.min(value) < F.max(value)).cast("double")
