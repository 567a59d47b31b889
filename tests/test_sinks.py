from __future__ import annotations

import os
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from classiflora.sources.sinks import (
    FORMATS,
    read_records,
    replace_table,
    write_and_read,
    write_partitioned,
    write_records,
)
from tests.support import collect_sorted_rows, write_csv_files


@pytest.mark.parametrize("file_format", FORMATS)
def test_edge_case_values_round_trip_and_overwrite_existing_output(
    spark, tmp_path, file_format
):
    texts = [None, "", " ", " padded ", 'a,"b"', '""', "back\\slash\\", '\\"', "tab\t"]
    texts += [
        "two\nlines",
        "\n",
        "cr\r\nlf\r",
        "\\N",
        "null",
        "#comment",
        "żółć 🌼",
        "x" * 70_000,
    ]
    numbers = [None, nan, inf, -inf, -0.0, 5e-324, 0.1 + 0.2]
    timestamps = [None, datetime(2017, 3, 12, 2, 30, 0, 1), datetime(2017, 11, 1)]
    rows = [
        (text, n, numbers[n % len(numbers)], timestamps[n % len(timestamps)])
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "text string, n int, number double, time timestamp_ntz"
    )
    write_records(spark.range(5), str(tmp_path), file_format)
    stored_rows = write_and_read(df, str(tmp_path), file_format).collect()
    assert [
        repr(tuple(row)) for row in sorted(stored_rows, key=lambda row: row.n)
    ] == list(map(repr, rows))


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_records(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_splits_are_written_to_separate_partitions(spark, tmp_path):
    df = spark.range(4).withColumn(
        "side", F.when(F.col("id") < 3, "train").otherwise("test")
    )
    assert collect_sorted_rows(
        write_partitioned(df, str(tmp_path), "side")
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "side=test"))) == [
        (3,)
    ]


def test_replace_table_is_idempotent_on_retry(spark, tmp_path):
    name = "replaced_rows"
    location = os.path.relpath(tmp_path / "table")
    replace_table(spark.range(10), name, location)
    assert any((tmp_path / "table").rglob("_SUCCESS"))
    with pytest.raises(Exception, match="lost input"):
        replace_table(
            spark.range(20, 28).filter("assert_true(id < 27, 'lost input') IS NULL"),
            name,
            location,
        )
    assert spark.table(name).count() == 10
    for _ in range(2):
        assert collect_sorted_rows(
            replace_table(spark.range(20, 28), name, location)
        ) == [(n,) for n in range(20, 28)]
    assert collect_sorted_rows(
        replace_table(spark.table(name).selectExpr("sum(id) AS total"), name, location)
    ) == [(188,)]


@pytest.mark.parametrize("source", ["", "/side=a"])
def test_input_path_is_not_overwritten(spark, tmp_path, source):
    dest = f"{tmp_path}/in and out"
    write_partitioned(spark.range(5).withColumn("side", F.lit("a")), dest, "side")
    with pytest.raises(FileExistsError, match="would replace the input"):
        write_records(spark.read.parquet(dest + source), dest)
    assert spark.read.parquet(dest).count() == 5


def test_failed_write_preserves_existing_output(spark, tmp_path):
    write_records(spark.range(5), str(tmp_path))
    with pytest.raises(Exception, match="lost input"):
        write_records(
            spark.range(9).filter("assert_true(id < 8, 'lost input') IS NULL"),
            str(tmp_path),
        )
    assert read_records(spark, str(tmp_path), "id long").count() == 5


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    with pytest.raises(Exception, match="header"):
        read_records(
            spark,
            write_csv_files(tmp_path, swapped="y,x\n1,2\n"),
            "x int, y int",
            "csv",
        ).collect()
