"""Helpers for quoting column names and deriving columns in steps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each step adds columns that later steps can reference. Steps are not bound to a DataFrame, so operators
# build them once and reuse them, avoiding thousands of JVM calls per streaming micro-batch.
ColumnSteps = Sequence[dict[str, Column]]


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column_names(df: DataFrame) -> list[str]:
    return [quoted(name) for name in df.columns]


def derive_columns(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    return reduce(lambda acc, step: acc.withColumns(step), steps, df)


def derive_columns_once(
    df: DataFrame, steps: ColumnSteps, *output_cols: str
) -> DataFrame:
    """Apply `steps` and add only `output_cols`, preventing downstream filters from recomputing them.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would
    repeat any parsing. Filters on a generator's output are not pushed down.
    """
    return derive_columns(df, steps).select(
        *quoted_column_names(df.drop(*output_cols)),
        F.inline(F.array(F.struct(*output_cols))),
    )
