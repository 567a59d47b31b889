from __future__ import annotations

import csv
import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from classiflora.functions.csv_fields import field_text, split_fields
from classiflora.functions.messages import accuracy_reply, named_percentages
from classiflora.functions.numbers import count_percent, is_finite, parse_decimal
from classiflora.functions.times import epoch_micros, hour_start
from classiflora.functions.votes import top_class, vote_shares


def apply(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    valid = {
        "5": 5.0,
        " 5.1 ": 5.1,
        "+5.1": 5.1,
        "05.1": 5.1,
        "51E-1": 5.1,
        ".5": 0.5,
        "-5.": -5.0,
        "1e999": math.inf,
    }
    invalid = [
        "",
        " ",
        "5,1",
        "5d",
        "5f",
        "0x1p2",
        "nan",
        "inf",
        "5.1\n",
        "\t5",
        "1e",
        ".",
        "5 1",
        "٥",
        None,
    ]
    assert apply(spark, parse_decimal, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -1.0, 1.7e308, None, math.nan, math.inf, -math.inf]
    assert apply(spark, is_finite, values, "double") == [True] * 3 + [False] * 4


def test_count_percent_rounds_half_up(spark):
    ratios = [
        [count, total] for total in (3, 32, 160, 800) for count in range(total + 1)
    ]
    expected = [
        float((Decimal(100 * count) / total).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for count, total in ratios
    ]
    actual = apply(
        spark,
        lambda ratio: count_percent(ratio[0], ratio[1]),
        [*ratios, [0, 0]],
        "array<long>",
    )
    assert actual == [*expected, None]


def test_fields_match_the_standard_csv_reader(spark):
    lines = [
        "a,b",
        ",,",
        " a , b ",
        '"a,b",c',
        '"say ""hi"", ok",',
        '"",x',
        '"""",""""""',
        'in"side,x',
        "żółć,🌼",
    ]
    lines.append('"' + 'long ""remark"", ' * 5000 + '",end')
    expected = [[field or None for field in fields] for fields in csv.reader(lines)]
    assert (
        apply(
            spark,
            lambda line: F.transform(split_fields(line), field_text),
            lines,
            "string",
        )
        == expected
    )


def test_vote_ties_resolve_to_lowest_class_code(spark):
    votes = [[2, 1], [2, 2, 0], [], None]
    assert apply(
        spark, lambda labels: top_class(vote_shares(labels, 3)), votes, "array<int>"
    ) == [1, 2, None, None]


def test_replies_serialize_to_json(spark):
    def format_reply(probability):
        return F.to_json(named_percentages(probability, ["A", "B"]))

    expected = '[{"name":"A","value":3.13},{"name":"B","value":66.67}]'
    assert apply(spark, format_reply, [[1 / 32, 2 / 3], None], "array<double>") == [
        expected,
        None,
    ]
    assert apply(spark, accuracy_reply, [100.0, None], "double") == [
        '{"accuracy":100.0}',
        '{"accuracy":null}',
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    timestamps = [
        datetime(2017, 3, 12, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert apply(spark, hour_start, timestamps, "timestamp_ntz") == hours
    assert apply(spark, epoch_micros, timestamps, "timestamp_ntz") == micros
