"""Tag records and publish them as a full overwrite or by daily partition. All dates are in UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.functions.times import start_of_day
from classiflora.jobs.train import fit_records
from classiflora.operators.distribution import cached
from classiflora.operators.features import is_ok
from classiflora.operators.records import tag_records
from classiflora.operators.requests import deduplicate_requests
from classiflora.sources.daily import overwrite_daily_partitions
from classiflora.sources.sinks import write_and_read
from classiflora.spec import FLOWERS, DatasetSpec


def day_range(start_date: date, end_date: date | None = None) -> list[date]:
    """Return the dates from `start_date` to `end_date`, inclusive."""
    if end_date is not None and end_date < start_date:
        raise ValueError(
            f"The last day, {end_date}, lies before the first, {start_date}."
        )
    return [
        start_date + timedelta(offset)
        for offset in range(((end_date or start_date) - start_date).days + 1)
    ]


def tag(
    records: DataFrame,
    output_path: str,
    tag_field: str,
    tag_value: str,
    file_format: str = "json",
) -> DataFrame:
    """Set a field on every record, overwrite `output_path`, and read back the result."""
    return write_and_read(
        tag_records(records, tag_field, tag_value), output_path, file_format
    )


def refresh_days(
    records: DataFrame,
    timestamp_col: str,
    days: Sequence[date] | None,
    output_path: str,
    tag_field: str,
    tag_value: str,
) -> DataFrame:
    """Overwrite the partitions for `days` with their tagged records, and return the full output table.

    If `days` is None, every day that has records is refreshed. Other partitions are left unchanged.
    """
    return overwrite_daily_partitions(
        tag_records(
            _filter_by_days(records, timestamp_col, days), tag_field, tag_value
        ),
        output_path,
        days or (),
    )


def replay_schedule(
    runs: DataFrame, records: DataFrame, output_path: str, tag_field: str = "tag"
) -> DataFrame:
    """Rebuild the output from a log of `refresh_days` runs.

    A run processes the records sent on its `run_date` and logged at or before its `started_at`. Each successful
    run overwrites its partition, so only the latest per day matters and one pass over the records is enough.
    """
    latest_run = F.max(F.struct("started_at", "run_id", "tag_value")).alias("run")
    latest_runs = (
        runs.filter("succeeded")
        .groupBy("run_date")
        .agg(latest_run)
        .select("run_date", "run.*")
    )
    days = [row.run_date for row in latest_runs.select("run_date").collect()]
    # Safe to broadcast: there is at most one row per calendar day, regardless of the log size.
    joined = _filter_by_days(records, "sent_at", None).join(
        F.broadcast(latest_runs), "run_date"
    )
    output = joined.filter(F.col("logged_at") <= F.col("started_at")).withColumn(
        tag_field, F.col("tag_value")
    )
    return overwrite_daily_partitions(
        output.drop("started_at", "tag_value"), output_path, days
    )


def publish_scored_days(
    training_records: DataFrame,
    requests: DataFrame,
    days: Sequence[date] | None,
    output_path: str,
    tag_field: str,
    tag_value: str,
    spec: DatasetSpec = FLOWERS,
) -> DataFrame:
    """Train on CSV records, then score, tag and publish the requests logged on `days`.

    Writes `model`, `rejected_records`, and the date-partitioned `invalid_requests` and `answers`
    under `output_path`. Returns the full `answers` table.
    """
    model, _ = fit_records(
        training_records,
        f"{output_path}/model",
        f"{output_path}/rejected_records",
        spec,
    )
    with cached(
        deduplicate_requests(
            _filter_by_days(requests, "logged_at", days), spec, "run_date"
        )
    ) as parsed_requests:
        invalid_requests = parsed_requests.filter(~is_ok()).select(
            "request_id", "run_date", F.col("status").alias("reason")
        )
        overwrite_daily_partitions(
            invalid_requests, f"{output_path}/invalid_requests", days or ()
        )
        predictions = model.transform(parsed_requests.filter(is_ok())).select(
            "request_id", "run_date", "prediction"
        )
        return overwrite_daily_partitions(
            tag_records(predictions, tag_field, tag_value),
            f"{output_path}/answers",
            days or (),
        )


def _filter_by_days(
    records: DataFrame, timestamp_col: str, days: Sequence[date] | None
) -> DataFrame:
    """Add `run_date` and filter to `days`. The range filter on the raw timestamp enables predicate pushdown."""
    timestamp = F.col(timestamp_col)
    with_run_date = records.filter(timestamp.isNotNull()).withColumn(
        "run_date", timestamp.cast("date")
    )
    if days is None:
        return with_run_date
    start = start_of_day(min(days))
    end = start_of_day(max(days) + timedelta(1))
    return with_run_date.filter(
        (timestamp >= start) & (timestamp < end) & F.col("run_date").isin(*days)
    )
