"""Filters that determine which examples are eligible neighbours for a query."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from classiflora.functions.times import epoch_micros
from classiflora.operators.neighbours.tree import MAX_KEY
from classiflora.operators.running import with_preceding_aggregates

_POINT_KEY = ["group", "features"]


@dataclass(frozen=True)
class Scope:
    """Match conditions on integer or timestamp columns shared by examples and queries.

    Each field names a column. An eligible example must equal the query on `same` (per-site models),
    and either differ from it on `different` (leave-one-out or k-fold cross-validation) or not exceed
    it on `not_after` (point-in-time models). As in SQL, nulls never match.

    Internally, each example has a `group` and a `mark`, and each query has a range of excluded marks.
    """

    same: str | None = None
    different: str | None = None
    not_after: str | None = None

    def __post_init__(self) -> None:
        if self.different and self.not_after:
            raise ValueError(
                "A scope takes either `different` or `not_after`, not both."
            )

    def examples(self, df: DataFrame) -> DataFrame:
        """Project rows to `id`, `label`, `features`, `group` and `mark`. Unlabelled input gets label 0."""
        label = F.col("label") if "label" in df.columns else F.lit(0)
        keyed = df.select(
            F.col("id").cast("long"),
            label.cast("int").alias("label"),
            F.col("features").cast("array<double>"),
            _key(df, self.same).alias("group"),
            _key(df, self.different or self.not_after).alias("mark"),
        )
        return keyed.filter(F.isnotnull("group") & F.isnotnull("mark"))

    def query(self, df: DataFrame, reach: Column) -> Column:
        """Build a struct of search parameters for each row, or null if its features or scope keys are null."""
        group = _key(df, self.same)
        mark = _key(df, self.different or self.not_after)
        if self.not_after:
            skip_from, skip_to = mark + 1, F.lit(MAX_KEY)
        else:
            skip_from = mark if self.different else mark + 1
            skip_to = mark
        query = F.struct(
            F.col("features").cast("array<double>").alias("features"),
            group.alias("group"),
            skip_from.alias("skip_from"),
            skip_to.alias("skip_to"),
            F.lit(math.inf).alias("radius"),
            reach.cast("double").alias("reach"),
        )
        return F.when(
            F.isnotnull("features") & group.isNotNull() & mark.isNotNull(), query
        )

    def contenders(self, examples: DataFrame, k: int) -> DataFrame:
        """Drop duplicate points that can never rank in the top `k`, as ties are broken by lowest id.

        Search results are unchanged, but even a heavily duplicated point is reduced to a few rows.
        """
        if self.not_after:
            return _keep_lowest_ids_over_time(examples, k)
        if not self.different:
            return _keep_lowest_ids(examples, _POINT_KEY, k)
        # A query excludes one mark, which removes at most k of these 2k rows.
        top_k_per_mark = (
            examples
            if self.different == "id"
            else _keep_lowest_ids(examples, [*_POINT_KEY, "mark"], k)
        )
        return _keep_lowest_ids(top_k_per_mark, _POINT_KEY, 2 * k)


def _key(df: DataFrame, column_name: str | None) -> Column:
    if column_name is None:
        return F.lit(0).cast("long")
    data_type = df.schema[column_name].dataType
    if isinstance(data_type, IntegralType):
        return F.col(column_name).cast("long")
    if isinstance(data_type, TimestampNTZType):
        return epoch_micros(F.col(column_name))
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column_name)
    raise TypeError(
        f"Scope column {column_name!r} must be an integer or a timestamp, not {data_type.simpleString()}."
    )


def _keep_lowest_ids(examples: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Keep the `limit` rows with the lowest ids for each key.

    Spark also applies this rank limit before the shuffle, so no task receives every row of a hot key.
    """
    rank = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy("id", "label")
    )
    return (
        examples.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")
    )


def _keep_lowest_ids_over_time(examples: DataFrame, k: int) -> DataFrame:
    """Keep the rows that could be among a point's `k` lowest ids at some time.

    Each of the `k` passes extracts the remaining rows that set a new running minimum id for their point.
    """
    layers = []
    for _ in range(k):
        with_running_min = with_preceding_aggregates(
            examples, _POINT_KEY, ["mark", "id"], _lowest=("min", F.col("id"))
        )
        is_new_min = F.coalesce(F.col("id") < F.col("_lowest"), F.lit(True))
        layers.append(with_running_min.filter(is_new_min).drop("_lowest"))
        examples = with_running_min.filter(~is_new_min).drop("_lowest")
    return reduce(DataFrame.unionByName, layers)
