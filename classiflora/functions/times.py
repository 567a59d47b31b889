"""Arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a literal that supports Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (moment - start_of_day(date(1970, 1, 1))).cast("decimal(20, 6)") * 1_000_000
    ).cast("long")
