"""Running aggregates that stay parallel on heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted_column_names
from classiflora.operators.distribution import checkpoint


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


# Aggregate kind -> (aggregate function, function that merges two partial results).
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: tuple[str, Column],
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, excluding the current row.

    Each aggregate is a pair such as `("sum", column)`, `("min", column)` or `("max", column)`. On a
    key's first row, sums are 0 and the others are null. Without `keys`, all rows form one series.

    A plain window would process each key in a single task. Instead, the rows are range-partitioned
    by key and sort order, and the window runs within each partition. Keys that span partitions are
    then merged with their totals from the preceding partitions.
    """
    series_keys = ["_series", *keys]
    partitioned_df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumns(
            {"_series": F.lit(0), "_slice": F.spark_partition_id()}
        )
    )
    partial_aggs = {
        name: _AGGREGATE_FUNCTIONS[kind][0](value)
        for name, (kind, value) in aggregates.items()
    }

    series_window = Window.partitionBy(*series_keys).orderBy("_slice")
    preceding_partitions = series_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        _AGGREGATE_FUNCTIONS[kind][0](name).over(preceding_partitions).alias(name)
        for name, (kind, _) in aggregates.items()
    )
    carryover_df = (
        partitioned_df.groupBy("_slice", *series_keys)
        .agg(*(agg.alias(name) for name, agg in partial_aggs.items()))
        .select(
            F.struct("_slice", *keys).alias("_into"),
            F.struct(*totals).alias("_carried"),
            F.row_number().over(series_window).alias("_part"),
        )
        .filter(F.col("_part") > 1)
    )

    preceding_rows = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = partitioned_df.withColumns(
        {name: agg.over(preceding_rows) for name, agg in partial_aggs.items()}
    )
    # Only a partition's first key can start in an earlier one, so `carryover_df` has at most one row per partition.
    joined_df = partial_df.withColumn("_into", F.struct("_slice", *keys)).join(
        F.broadcast(carryover_df), "_into", "left"
    )
    merged_aggs = (
        _AGGREGATE_FUNCTIONS[kind][1](F.col(name), F.col("_carried")[name]).alias(name)
        for name, (kind, _) in aggregates.items()
    )
    return joined_df.select(*quoted_column_names(rows), *merged_aggs)


def aggregate_as_of(
    rows: DataFrame,
    events: DataFrame,
    key_col: str,
    time_col: str,
    **aggregates: tuple[str, Column],
) -> DataFrame:
    """Add aggregates over the events that match each row's `key_col`, at or before its `time_col`.

    Aggregates are specified as in `with_preceding_aggregates`. Null keys never match. Both inputs are
    unioned into one timeline, so the work is linear, whereas a range join would pair every row with
    every event.
    """
    event_values = F.struct(
        *(value.alias(name) for name, (_, value) in aggregates.items())
    )
    valid_events_df = events.dropna(subset=[key_col, time_col]).select(
        key_col, time_col, event_values.alias("_event"), _scatter(events)
    )
    timeline_df = rows.select("*", _scatter(rows)).unionByName(
        valid_events_df, allowMissingColumns=True
    )
    running_aggs = {
        name: (kind, F.col("_event")[name]) for name, (kind, _) in aggregates.items()
    }
    flagged_df = timeline_df.withColumn("_asks", F.isnull("_event"))
    aggregated_df = with_preceding_aggregates(
        flagged_df, [key_col], [time_col, "_asks", "_scatter"], **running_aggs
    )
    return aggregated_df.filter("_asks").select(*quoted_column_names(rows), *aggregates)


def _scatter(rows: DataFrame) -> Column:
    """Return a hash tiebreaker so that rows with the same key and timestamp can span range partitions."""
    return F.xxhash64(*quoted_column_names(rows)).alias("_scatter")
