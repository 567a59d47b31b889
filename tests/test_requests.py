"""Tests for request decoding. All request bodies, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
import re

from classiflora.operators.requests import (
    decode_requests,
    decode_train_requests,
    deduplicate_requests,
)
from classiflora.spec import FLOWERS
from tests.support import (
    SPEC_2D,
    make_request_body,
    make_request_log,
    collect_sorted_rows,
)


def decode(spark, bodies, decoder, column):
    decoded_df = decoder(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    return {row.body: (row.status, row[column]) for row in decoded_df.collect()}


def decode_points(spark, bodies):
    return decode(
        spark,
        bodies,
        lambda requests_df: decode_requests(requests_df, SPEC_2D),
        "features",
    )


def reference_decode(body):
    try:
        payload = json.loads(body, parse_constant=int, parse_int=str, parse_float=str)
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict):
        return "bad_json", None
    raw_values = [payload.get(name) for name in SPEC_2D.features]
    if None in raw_values:
        return "missing_field", None
    decimal_re = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
    if all(
        isinstance(text, str)
        and decimal_re.fullmatch(text)
        and math.isfinite(float(text))
        for text in raw_values
    ):
        return "ok", [float(text) for text in raw_values]
    return "bad_number", None


def test_decodes_valid_bodies_and_reports_rejection_reasons(spark):
    valid_bodies = ['{"x":1,"y":"2"}', ' {"y": " 2.0 ",\n"x": 1e0, "z": {"x": 9}}\n']
    valid_bodies += ['{"x":7,"y":2,"x":1}', '{"\\u0078":1,"y":2}']
    invalid_bodies_by_status = {
        "bad_json": [
            None,
            "",
            "null",
            '[{"x":1,"y":2}]',
            "{'x':1,'y':2}",
            '{"x":1,"y":NaN}',
            '{"x":01,"y":2}',
        ],
        "missing_field": [
            "{}",
            '{"X":1,"y":2}',
            '{"x":1,"y":2,"y":null}',
            '{"x":"bad"}',
            '{"xx":1,"y":2}',
        ],
        "bad_number": [
            f'{{"x":1,"y":{value}}}' for value in ('"5d"', "1e999", "true", "[1]", '""')
        ],
    }
    expected = {body: ("ok", [1.0, 2.0]) for body in valid_bodies}
    expected |= {
        body: (status, None)
        for status, bodies in invalid_bodies_by_status.items()
        for body in bodies
    }
    assert decode_points(spark, expected) == expected


def test_rejects_trailing_content_after_json_object(spark):
    suffixes = [
        " x",
        "}",
        "]",
        "]}",
        ",",
        ",{}",
        "{}",
        ',{"_seal":1}]}',
        '],"items":[{},{"x":1,"y":2}',
        ',"z":{"a":1}',
    ]
    assert set(
        decode_points(spark, ['{"x":1,"y":2}' + suffix for suffix in suffixes]).values()
    ) == {("bad_json", None)}


def test_fuzzed_bodies_match_python_reference_decoder(spark):
    rng, bodies = random.Random(1), set()
    seed_bodies = [
        '{"x":5.1,"y":"3.50"}',
        '{"y": -0.25, "x": 10, "y": 3}',
        '{"x":"1e2","n":"a\\"b","o":{"y":[1]},"y":2}',
    ]
    while len(bodies) < 6000:
        characters = list(rng.choice(seed_bodies))
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(characters) + 1)
            characters[start : start + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",: \t\n\\.-+0159exy']
            )
        bodies.add("".join(characters))
    assert decode_points(spark, bodies) == {
        body: reference_decode(body) for body in bodies
    }


def test_deduplicates_request_log_rows(spark):
    log_df = make_request_log(
        spark, *[(1, None, make_request_body(2))] * 3, *[(2, None, None)] * 2
    )
    assert collect_sorted_rows(deduplicate_requests(log_df, FLOWERS)) == [
        (1, [2.0] * 4, "ok"),
        (2, None, "bad_json"),
    ]


def test_decodes_penalty_from_train_requests(spark):
    expected = {
        '{"C":2}': ("ok", 2.0),
        '{"C":" 5e-1 "}': ("ok", 0.5),
        '{"C":0,"C":3}': ("ok", 3.0),
    }
    expected |= dict.fromkeys(["{}", '{"c":3}', '{"C":null}'], ("default", 1.0))
    expected |= dict.fromkeys(
        ['{"C":0}', '{"C":-1}', '{"C":"inf"}', '{"C":[1]}'], ("bad_value", None)
    )
    expected |= dict.fromkeys([None, "C=2", '{"C":'], ("bad_json", None))
    assert decode(spark, expected, decode_train_requests, "penalty") == expected
