from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from classiflora.session import changed_settings
from classiflora.sources.csv_files import (
    parse_numbered_lines,
    list_files,
    with_line_metadata,
    assign_line_numbers,
    read_csv_folder,
)
from tests.support import collect_sorted_rows, write_csv_files


def test_parses_each_file_using_its_own_header(spark, tmp_path, either_plan):
    folder = write_csv_files(
        tmp_path,
        plain="x,y\n1,2\n\nx,y\n1,2\n   \n3\n4,5,6",
        swapped='\N{BYTE ORDER MARK}"y",note,x,x\r\n7,"a,b",8,9\r\n"",,0\r\n',
        misnamed="x,Y\n10,11\n",
        header_only="x,y\n",
        empty="",
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"y,x\n12,13\n"))
    assert collect_sorted_rows(
        read_csv_folder(spark, folder, ["x", "y"]), "x", "y"
    ) == [
        ("   ", None),
        ("0", None),
        ("1", "2"),
        ("1", "2"),
        ("10", None),
        ("13", "12"),
        ("3", None),
        ("4", "5"),
        ("8", "7"),
        ("x", "y"),
    ]


def test_splits_large_file_across_partitions(spark, tmp_path):
    folder = write_csv_files(
        tmp_path,
        large="y,x\n" + "".join(f"-{n},{n}\n" for n in range(3000)),
        small="x,y\na,b",
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        records = (
            read_csv_folder(spark, folder, ["x", "y"])
            .select("x", "y", F.spark_partition_id())
            .collect()
        )
    assert sorted(record[:2] for record in records) == sorted(
        [("a", "b"), *((f"{n}", f"-{n}") for n in range(3000))]
    )
    assert len({record[2] for record in records}) > 8


def test_keeps_repeated_headers_as_records_without_python_udfs(
    spark, tmp_path, either_plan
):
    folder = write_csv_files(
        tmp_path, large="y,x\n2,1\n" * 1000, small="x,y\ny,x", headless="\nx,y\n\n"
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
    }
    with changed_settings(spark, small_split_conf):
        records = read_csv_folder(spark, folder, ["x"])
        assert "Python" not in records._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted_rows(records.groupBy("x").count(), "x", "count") == [
            (None, 1),
            ("1", 1000),
            ("x", 999),
            ("y", 1),
        ]


def test_reads_partition_columns_from_subdirectories(spark, tmp_path):
    assert (
        collect_sorted_rows(
            read_csv_folder(spark, str(tmp_path), ["x"], "site bigint"), "site", "x"
        )
        == []
    )
    write_csv_files(tmp_path / "site=1", upload="x\n1\n")
    write_csv_files(tmp_path / "site=2", upload="x\n2\n")
    records = read_csv_folder(
        spark, str(tmp_path), ["x"], "site bigint", F.col("site") == 2
    )
    assert collect_sorted_rows(records, "site", "x") == [(2, "2")]
    assert collect_sorted_rows(
        list_files(spark, str(tmp_path), "site bigint"), "site"
    ) == [(1,), (2,)]


def test_parses_numbered_lines_in_any_order(spark):
    lines = spark.createDataFrame(
        [(1, 5, "1,2"), (2, 2, "3,4"), (1, 1, "y,x")], ["upload", "line_no", "line"]
    )
    assert collect_sorted_rows(
        parse_numbered_lines(lines, ["upload"], ["x"]), "upload", "x"
    ) == [(1, "2"), (2, None)]


def test_lines_are_numbered_across_splits_and_batches(spark, tmp_path, either_plan):
    lines = ["" if number % 7 == 0 else str(number) for number in range(1, 3000)]
    folder = write_csv_files(tmp_path, long="\n".join(lines), short="\nonly")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with changed_settings(spark, small_split_conf):
        numbered_lines = collect_sorted_rows(
            assign_line_numbers(with_line_metadata(spark.read.text(folder))),
            "line_no",
            "line",
        )
    assert numbered_lines == sorted([*enumerate(lines, start=1), (1, ""), (2, "only")])
