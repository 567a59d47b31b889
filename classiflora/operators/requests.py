"""Decoding the JSON `body` of prediction and training requests, in batches or streams."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.functions.columns import (
    ColumnSteps,
    derive_columns,
    derive_columns_once,
)
from classiflora.functions.messages import (
    is_flat_numeric_object,
    parse_json_with_sentinels,
    extract_numeric_member,
    extract_validated_members,
)
from classiflora.functions.numbers import is_finite, parse_decimal
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.features import (
    any_of,
    assemble_features,
    first_failure_reason,
    handle_invalid,
    is_ok,
)
from classiflora.spec import DatasetSpec

DEFAULT_PENALTY = 1.0


def decode_requests(
    requests: DataFrame, spec: DatasetSpec, on_invalid: str = "keep"
) -> DataFrame:
    """Add `features`, bound by name in the order of `spec`, and `status`.

    Numbers may be bare or quoted, and other members are ignored. The reasons are 'bad_json',
    'missing_field' and 'bad_number'.
    """
    steps = *_numeric_parsing_steps(spec.request_fields), *_feature_assembly_steps(
        len(spec.features)
    )
    return handle_invalid(
        derive_columns_once(requests, steps, "features", "status"), on_invalid
    )


def deduplicate_requests(
    log: DataFrame, spec: DatasetSpec, *columns: str, on_invalid: str = "keep"
) -> DataFrame:
    """One decoded row per `request_id`, with `columns`, from a log that may repeat whole rows.

    Repeats are merged as soon as the numbers are read, so the shuffle carries those and no bodies.
    """
    kept = ["request_id", *columns]
    width = len(spec.features)
    read = derive_columns(
        repartition_if_small(log.select(*kept, "body")),
        _numeric_parsing_steps(spec.request_fields),
    )
    distinct = read.select(
        *kept, "_is_object", *_numeric_column_names(width)
    ).dropDuplicates(["request_id"])
    return handle_invalid(
        derive_columns(distinct, _feature_assembly_steps(width)).select(
            *kept, "features", "status"
        ),
        on_invalid,
    )


def decode_train_requests(requests: DataFrame) -> DataFrame:
    """Add `status` and `penalty`, the request's member `C`.

    `status` is 'ok', 'default' (no `C`), 'bad_json' or 'bad_value' (not a finite positive number).
    """
    value = F.col(*_numeric_column_names(1))
    usable = is_finite(value) & (value > 0)
    status = first_failure_reason(
        bad_json=~F.col("_is_object"), default=value.isNull(), bad_value=~usable
    )
    penalty = F.when(is_ok(), value).when(F.col("status") == "default", DEFAULT_PENALTY)
    steps = *_numeric_parsing_steps(("C",)), {"status": status}, {"penalty": penalty}
    return derive_columns_once(requests, steps, "status", "penalty")


def _numeric_column_names(count: int) -> list[str]:
    return [f"_number_{position}" for position in range(count)]


@cache
def _numeric_parsing_steps(names: tuple[str, ...]) -> ColumnSteps:
    """Steps that add `_is_object` and read the named members into `_number_names`.

    A member is null if it is absent or JSON null, and NaN if it is no decimal number. Nearly all
    bodies are plain objects; only the others go through the JSON parser.
    """
    body = F.col("body")
    members = F.col("_members")
    unparsed = F.isnull("_parsed")

    def number(name: str) -> Column:
        text = members[name]
        spelled = F.coalesce(parse_decimal(text), F.lit(math.nan))
        return F.when(unparsed, extract_numeric_member(body, name)).when(
            F.isnotnull(text), spelled
        )

    numbers = dict(zip(_numeric_column_names(len(names)), map(number, names)))
    return (
        {
            "_parsed": F.when(
                ~is_flat_numeric_object(body), parse_json_with_sentinels(body, names)
            )
        },
        {"_members": extract_validated_members(body, F.col("_parsed"))},
        {
            "_is_object": F.isnotnull(body) & (unparsed | F.isnotnull(members)),
            **numbers,
        },
    )


@cache
def _feature_assembly_steps(width: int) -> ColumnSteps:
    numbers = list(map(F.col, _numeric_column_names(width)))
    status = first_failure_reason(
        bad_json=~F.col("_is_object"),
        missing_field=any_of(map(F.isnull, numbers)),
        bad_number=F.isnull("features"),
    )
    return {"features": assemble_features(numbers)}, {"status": status}
