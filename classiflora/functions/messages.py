"""Parse JSON request bodies and build responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from classiflora.functions.numbers import fraction_percent

_SENTINEL_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NUMERIC_MEMBER_PATTERN = (
    r'"\w++": ?+(?:-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+|"-?+[0-9]++(?:\.[0-9]++)?+")'
)
_FLAT_NUMERIC_OBJECT_PATTERN = (
    rf"\A\{{{_NUMERIC_MEMBER_PATTERN}(?:, ?+{_NUMERIC_MEMBER_PATTERN})*+\}}\z"
)


def is_flat_numeric_object(body: Column) -> Column:
    """Check whether `body` is a single-line JSON object containing only plain decimals, quoted or unquoted."""
    return body.rlike(_FLAT_NUMERIC_OBJECT_PATTERN)


def extract_numeric_member(body: Column, name: str) -> Column:
    """Return the last value for `name` in a flat numeric object, or null. Several times faster than parsing."""
    after_key = F.substring_index(body, f'"{name}":', -1)
    return F.btrim(F.substring_index(after_key, ",", 1), F.lit(' "}')).try_cast(
        "double"
    )


def parse_json_with_sentinels(body: Column, member_names: Sequence[str]) -> Column:
    """Parse `body` for use with `extract_validated_members`.

    `from_json` ignores trailing content after the first value, so the body is wrapped in an array
    between two sentinels. Each sentinel contains a hash of the body, so the body cannot spoof it.
    """
    item_schema = StructType(
        [StructField(name, StringType()) for name in (*member_names, _SENTINEL_FIELD)]
    )
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":'), F.xxhash64(body).cast("string"), F.lit("}")
    )
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def extract_validated_members(body: Column, parsed: Column) -> Column:
    """Return the parsed top-level members as a struct, or null unless `body` is a single strict JSON object.

    Members are returned as strings because numbers may be quoted or unquoted.
    """
    sentinel_hashes = parsed["items"][_SENTINEL_FIELD]
    expected_hash = F.xxhash64(body).cast("string")
    is_valid = (
        parsed["corrupt"].isNull()
        & (F.get(sentinel_hashes, 0) == expected_hash)
        & (F.get(sentinel_hashes, 2) == expected_hash)
    )
    return F.when(is_valid, F.get(parsed["items"], 1))


def named_percentages(probability: Column, class_names: Sequence[str]) -> Column:
    """Build an array of `{name, value}` for the first `len(class_names)` classes, with values in percent."""
    entries = (
        F.struct(
            F.lit(name).alias("name"),
            fraction_percent(probability[class_index]).alias("value"),
        )
        for class_index, name in enumerate(class_names)
    )
    return F.when(probability.isNotNull(), F.array(*entries))


def accuracy_reply(accuracy: Column) -> Column:
    """Build the JSON response to a training request."""
    return F.to_json(
        F.struct(accuracy.alias("accuracy")), {"ignoreNullFields": "false"}
    )
