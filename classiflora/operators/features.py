"""Convert typed columns, text fields and wide vectors into validated feature rows.

Each operator adds `features` (array<double>) and `status`, which is 'ok' or the row's first
validation failure. `features` is null unless all its values are present and finite.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.functions.columns import (
    ColumnSteps,
    derive_columns,
    derive_columns_once,
    quoted,
)
from classiflora.functions.numbers import is_finite, parse_decimal
from classiflora.operators.distribution import broadcast_if_small
from classiflora.spec import DatasetSpec

OK = "ok"
POLICIES = ("fail", "drop", "keep")


class TooFewExamples(ValueError):
    """Raised when there are not enough valid examples to train on or to search."""


def is_ok() -> Column:
    return F.col("status") == OK


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_failure_reason(**reasons: Column) -> Column:
    """Return the name of the first true condition, or 'ok' if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in reasons.items()), F.lit(OK)
    )


def handle_invalid(df: DataFrame, on_invalid: str) -> DataFrame:
    """Apply the invalid-row policy: 'fail' on the first one, 'drop' them, or 'keep' them with their status."""
    if on_invalid not in POLICIES:
        raise ValueError(f"on_invalid must be one of {POLICIES}, got {on_invalid!r}.")
    if on_invalid == "fail":
        return df.filter(
            F.assert_true(is_ok(), F.concat(F.lit("Invalid row: "), "status")).isNull()
        )
    return df.filter(is_ok()) if on_invalid == "drop" else df


def assemble_features(values: Sequence[Column]) -> Column:
    """Combine numeric columns into a feature array, which is null unless all values are finite."""
    return F.when(reduce(and_, map(is_finite, values)), F.array(*values))


def label_rows(df: DataFrame, spec: DatasetSpec, on_invalid: str = "fail") -> DataFrame:
    """Add `features`, `label` and `status` to a table with one numeric column per feature.

    The failure reasons are 'missing_value', 'not_finite' and 'unknown_label'.
    """
    if on_invalid == "drop":
        # Filter on the raw columns for predicate pushdown; a filter on `status` would not be pushed down.
        return derive_columns(df.filter(_is_valid(spec)), _typed_steps(spec))
    return handle_invalid(derive_columns(df, _typed_steps(spec)), on_invalid)


def label_text_records(
    records: DataFrame, spec: DatasetSpec, on_invalid: str = "fail"
) -> DataFrame:
    """Add `features`, `label` and `status` to records with string fields, such as those read from CSV.

    The failure reasons are 'missing' (null or only spaces), 'bad_number' and 'unknown_label'.
    """
    return handle_invalid(
        derive_columns_once(records, _text_steps(spec), "features", "label", "status"),
        on_invalid,
    )


def check_vectors(
    df: DataFrame, column: str, width: int, on_invalid: str = "fail"
) -> DataFrame:
    """Add `features` and `status` to a table whose features are already in one array column.

    The failure reasons are 'wrong_dimension' and 'not_finite'.
    """
    vector = F.col(quoted(column))
    status = first_failure_reason(
        wrong_dimension=vector.isNull() | (F.size(vector) != width),
        not_finite=~F.forall(vector, is_finite),
    )
    validated = derive_columns_once(df, [{"status": status}], "status")
    with_features = validated.withColumn(
        "features", F.when(is_ok(), vector.cast("array<double>"))
    )
    return handle_invalid(with_features, on_invalid)


def label_dictionary(label_sets: DataFrame) -> DataFrame:
    """Return one row per declared class: `label_set`, `class_code`, `class_name` and `display_name`."""
    classes = label_sets.select(
        "*", F.posexplode("class_names").alias("class_code", "class_name")
    )
    display_name = F.get("display_names", F.col("class_code")).alias("display_name")
    return classes.select("label_set", "class_code", "class_name", display_name)


def encode_labels(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Add `label` and `display_name` by an exact-match join with one label set's dictionary table.

    Otherwise valid rows get the status 'unlabelled' or 'unknown_label' if there is no match.
    """
    lookup = dictionary.select(
        F.col("class_name").alias(column),
        F.col("class_code").alias("label"),
        "display_name",
    )
    reason = first_failure_reason(
        unlabelled=F.isnull(column), unknown_label=F.isnull("label")
    )
    encoded = df.join(broadcast_if_small(lookup, row_bytes=256), column, "left")
    return encoded.withColumn(
        "status", F.when(is_ok(), reason).otherwise(F.col("status"))
    )


@cache
def _is_valid(spec: DatasetSpec) -> Column:
    values = [F.col(quoted(name)).cast("double") for name in spec.features]
    finite_checks = ((value > -math.inf) & (value < math.inf) for value in values)
    return reduce(
        and_,
        finite_checks,
        F.col(quoted(spec.label)).cast("string").isin(*spec.classes),
    )


@cache
def _typed_steps(spec: DatasetSpec) -> ColumnSteps:
    values = [F.col(quoted(name)).cast("double") for name in spec.features]
    status = first_failure_reason(
        missing_value=any_of(map(F.isnull, values)),
        not_finite=F.isnull("features"),
        unknown_label=F.isnull("label"),
    )
    return {"features": assemble_features(values), "label": spec.label_code()}, {
        "status": status
    }


@cache
def _text_steps(spec: DatasetSpec) -> ColumnSteps:
    texts = [F.col(quoted(name)) for name in spec.features]
    parsed = {
        f"_number_{position}": parse_decimal(text)
        for position, text in enumerate(texts)
    }
    status = first_failure_reason(
        missing=any_of(F.isnull(F.nullif(F.trim(text), F.lit(""))) for text in texts),
        bad_number=F.isnull("features"),
        unknown_label=F.isnull("label"),
    )
    return (
        parsed,
        {
            "features": assemble_features(list(map(F.col, parsed))),
            "label": spec.label_code(),
        },
        {"status": status},
    )
