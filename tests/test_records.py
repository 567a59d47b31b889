from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from classiflora.operators.distribution import cogroup_salted, with_row_key
from classiflora.operators.records import (
    flat_map_records,
    assign_row_ids,
    require_unique,
    tag_records,
    assign_train_test_split,
)
from classiflora.operators.running import aggregate_as_of, with_preceding_aggregates
from tests.support import collect_sorted_rows


def test_tag_overwrites_existing_column(spark):
    assert collect_sorted_rows(
        tag_records(spark.sql("SELECT 1 AS tag, 2 AS id"), "tag", "new")
    ) == [("new", 2)]


def test_train_test_split_depends_only_on_seed_and_key(spark):
    def get_expected_split(key):
        return (
            "test"
            if int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) / 2**32 < 0.3
            else "train"
        )

    assert collect_sorted_rows(
        assign_train_test_split(spark.range(-50, 200), "id", 0.3, 7)
    ) == [(key, get_expected_split(key)) for key in range(-50, 200)]


def test_duplicate_records_get_unique_deterministic_ids(spark, large_data_plans):
    df = spark.range(40_000).select(
        F.when(F.col("id") < 25_000, 500).otherwise(F.col("id") % 999).alias("value")
    )
    expected = list(enumerate(value for (value,) in collect_sorted_rows(df)))
    assert (
        collect_sorted_rows(assign_row_ids(df))
        == collect_sorted_rows(assign_row_ids(df.repartition(3)))
        == expected
    )
    with pytest.raises(ValueError, match="distinct"):
        require_unique(df, "value")


def test_flat_map_emits_zero_or_more_records_per_row(spark):
    def replicate_row(row):
        return [
            {"id": row["id"], "copy": copy} for copy in range(row["id"] * 6000)
        ] or None

    result_df = flat_map_records(
        spark.range(0, 3, numPartitions=1), replicate_row, "id long, copy int"
    )
    assert collect_sorted_rows(result_df.groupBy("id").count()) == [
        (1, 6000),
        (2, 12000),
    ]


def test_running_aggregates_carry_across_slices(spark, large_data_plans):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, None, rng.randrange(50)]), time, rng.randrange(1000))
        for time in range(600)
    ]
    df = spark.createDataFrame(rows, "key int, time int, value int")
    value_col = F.col("value")
    for row in with_preceding_aggregates(
        df, ["key"], ["time"], total=("sum", value_col), low=("min", value_col)
    ).collect():
        preceding_values = [
            value for key, time, value in rows if key == row.key and time < row.time
        ]
        assert (row.total, row.low) == (
            sum(preceding_values),
            min(preceding_values, default=None),
        )


def test_as_of_includes_equal_timestamps_and_skips_null_keys(spark, large_data_plans):
    rng = random.Random(3)
    events, queries = (
        [(rng.choice([1, 1, 2, None]), rng.randrange(6), n) for n in range(300)]
        for _ in range(2)
    )
    dfs = (
        spark.createDataFrame(rows, "key int, time int, n int")
        for rows in (queries, events)
    )
    results = aggregate_as_of(
        *dfs, "key", "time", seen=("sum", F.lit(1)), top=("max", F.col("n"))
    ).collect()
    assert len(results) == len(queries)
    for row in results:
        matching_values = [
            n
            for key, time, n in events
            if key is not None and key == row.key and time <= row.time
        ]
        assert (row.seen, row.top) == (
            len(matching_values),
            max(matching_values, default=None),
        )


def test_salted_cogroup_splits_hot_key_and_replicates_shared_rows(spark):
    def count_rows(salted, shared):
        return salted.from_pydict({"own": [len(salted)], "shared": [len(shared)]})

    skewed_df = with_row_key(
        spark.range(3000).select(F.greatest(F.col("id") - 2990, F.lit(0)).alias("key"))
    )
    shared_df = spark.range(22).select((F.col("id") % 11).alias("key"))
    groups = cogroup_salted(
        skewed_df,
        shared_df,
        "key",
        200,
        count_rows,
        "own long, shared long",
        shared_per_key=2,
    ).collect()
    assert sum(group.own for group in groups) == 3000
    assert max(group.own for group in groups) < 300
    assert {group.shared for group in groups} == {2}
