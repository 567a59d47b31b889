from __future__ import annotations

from math import inf, nan

import pytest

from classiflora.operators.features import check_vectors, label_rows, label_text_records
from classiflora.operators.profile import describe_columns, feature_drift
from classiflora.spec import FLOWERS, DatasetSpec
from tests.support import SPEC_2D, assert_same_rows, collect_sorted_rows


@pytest.fixture
def typed(spark):
    rows = [
        (1, 0.0, -1, "c"),
        (2, nan, None, "a"),
        (3, inf, 1, None),
        (4, 1.0, 1, "A"),
        (5, 1.0, 1, "a "),
    ]
    return spark.createDataFrame(rows, "id int, x double, y int, kind string")


def test_invalid_rows_are_kept_with_first_validation_error(typed):
    assert collect_sorted_rows(
        label_rows(typed, SPEC_2D, "keep"), "id", "features", "label", "status"
    ) == [
        (1, [0.0, -1.0], 2, "ok"),
        (2, None, 0, "missing_value"),
        (3, None, None, "not_finite"),
        (4, [1.0, 1.0], None, "unknown_label"),
        (5, [1.0, 1.0], None, "unknown_label"),
    ]


def test_invalid_rows_are_dropped_or_fail_the_job(typed):
    assert collect_sorted_rows(label_rows(typed, SPEC_2D, "drop"), "id") == [(1,)]
    assert label_rows(typed.filter("id = 1"), SPEC_2D).count() == 1
    with pytest.raises(Exception, match="Invalid row: unknown_label"):
        label_rows(typed.filter("id IN (1, 4)"), SPEC_2D).count()
    with pytest.raises(ValueError, match="on_invalid"):
        label_rows(typed, SPEC_2D, "ignore")


def test_label_text_records_sets_validation_status(spark):
    cases = [
        ("5", " 1e1 ", "b", "ok"),
        ("5d", "  ", "b", "missing"),
        ("1", "1e999", None, "bad_number"),
    ]
    records = spark.createDataFrame(
        [*cases, ("1", "2", None, "unknown_label")], ["x", "y", "kind", "expected"]
    )
    assert all(
        row.status == row.expected
        for row in label_text_records(records, SPEC_2D, "keep").collect()
    )


def test_check_vectors_flags_non_finite_values_and_wrong_dimensions(spark):
    cases = [
        ([0.5, 1.0], "ok"),
        ([1.0, None], "not_finite"),
        ([nan, 1.0], "not_finite"),
    ]
    cases += [(vector, "wrong_dimension") for vector in (None, [], [nan] * 3)]
    vectors = spark.createDataFrame(cases, "vector array<float>, expected string")
    for row in check_vectors(vectors, "vector", 2, "keep").collect():
        assert (row.status, row.features) == (
            row.expected,
            row.vector if row.expected == "ok" else None,
        )


def test_undefined_statistics_are_null(spark):
    df = spark.createDataFrame(
        [(2.0, nan, "a"), (2.0, None, "b")], "x double, y double, kind string"
    )
    assert_same_rows(
        describe_columns(df, SPEC_2D).collect(),
        [("x", 2, 0, 2.0, 2.0, 2.0, 0.0, None), ("y", 2, 2, *[None] * 5)],
    )
    assert collect_sorted_rows(
        describe_columns(df.limit(0), SPEC_2D), "feature", "n_rows"
    ) == [("x", 0), ("y", 0)]


def test_dataset_spec_fields_serialization_and_validation():
    assert FLOWERS.request_fields == (
        "sepalLength",
        "sepalWidth",
        "petalLength",
        "petalWidth",
    )
    assert DatasetSpec.from_dict(FLOWERS.to_dict()) == FLOWERS
    with pytest.raises(ValueError, match="distinct"):
        DatasetSpec.from_dict(
            {"features": ["x"], "label": "kind", "classes": ["a", "a"]}
        )


def test_constant_columns_have_zero_variance_across_partitions(spark):
    columns = (
        "3.3D AS x",
        "1.7D AS y",
        "IF(id % 3 = 0, 'a', 'b') AS kind",
        "array(3.3D, 1.7D) AS features",
    )
    df = spark.range(0, 1000, numPartitions=7).selectExpr(*columns)
    assert (
        collect_sorted_rows(describe_columns(df, SPEC_2D), "sd", "class_corr")
        == [(0.0, None)] * 2
    )
    assert (
        collect_sorted_rows(
            feature_drift(df.selectExpr("array(4D, 1D) AS features"), df), "shift"
        )
        == [(None,)] * 2
    )


def test_invalid_row_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    spark.range(3).selectExpr(
        "double(id) AS x", "1D AS y", "'a' AS kind"
    ).write.parquet(f"{tmp_path}/rows")
    label_rows(spark.read.parquet(f"{tmp_path}/rows"), SPEC_2D, "drop").explain(
        "formatted"
    )
    assert "In(kind, [a,b,c])" in capsys.readouterr().out
