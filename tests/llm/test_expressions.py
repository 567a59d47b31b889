from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import functions as F

from classiflora.llm.expressions import (
    concat_replacing_spans,
    merge_spans,
    prefix_scan,
    split_with_offsets,
)
from tests.llm.support import table

SPANS_TYPE = "array<struct<start: int, end: int>>"


def test_prefix_scan_computes_running_sums_for_varying_lengths(spark):
    values = F.slice(F.sequence(F.lit(1), F.lit(40)), 1, F.col("id").cast("int"))
    for length, sums in (
        spark.range(35).select("id", prefix_scan(values, operator.add)).collect()
    ):
        assert sums == list(accumulate(range(1, length + 1)))


def test_split_offsets_are_in_code_points(spark):
    df = table(spark, [(1, "--𝄞é-a---"), (2, ""), (3, None)])
    segments = dict(
        df.select("doc_id", split_with_offsets(F.col("text"), "-+")).collect()
    )
    assert segments == {
        1: [(0, 0, ""), (2, 4, "𝄞é"), (5, 6, "a"), (9, 9, "")],
        2: [(0, 0, "")],
        3: None,
    }


def test_merges_and_replaces_spans(spark):
    cases = [
        ([],),
        ([(0, 9), (1, 2), (3, 4)],),
        ([(0, 1), (1, 2), (4, 6), (5, 7), (9, 10)],),
    ]
    merged_spans = merge_spans(F.col("spans"))
    masked_text = concat_replacing_spans(F.lit(list("0123456789")), merged_spans, "*")
    result_df = spark.createDataFrame(cases, f"spans {SPANS_TYPE}").select(
        merged_spans, masked_text
    )
    assert result_df.collect() == [
        ([], "0123456789"),
        ([(0, 9)], "*9"),
        ([(0, 2), (4, 7), (9, 10)], "*23*78*"),
    ]
