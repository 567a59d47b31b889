"""Strict number parsing, percentages and deterministic pseudo-random values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string, optionally padded with spaces, as a double; return null for anything else.

    A plain cast would also accept `5d`, `0x1p2`, `nan` and `inf`. A number too large for a double
    overflows to infinity.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def count_percent(count: Column, total: Column) -> Column:
    """Return `100 * count / total`, rounded half up to two decimals, or null if `total` is 0.

    Integer arithmetic avoids floating-point rounding errors on exact ties, such as 1 in 32.
    """
    return F.when(
        total > 0,
        F.call_function("div", count.cast("long") * 20000 + total, total * 2) / 100,
    )


def fraction_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage, rounded half up to two decimals."""
    return F.round(fraction * 100, 2)


def hash_to_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniform value in [0, 1), independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def md5_to_uniform(seed: int, key: Column) -> Column:
    """Like `hash_to_uniform`, but use the MD5 of `seed:key` so that any SQL engine can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(1 << 32)
