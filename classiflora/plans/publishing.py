"""Plans for exports, tagged output and daily output. Each plan reads back and returns the data it wrote."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.jobs import publish
from classiflora.operators.features import label_rows
from classiflora.operators.records import tag_records
from classiflora.plans.inputs import uploaded_records
from classiflora.session import scratch_folder
from classiflora.sources.sinks import FORMATS, replace_table, write_and_read
from classiflora.sources.tables import read_table
from classiflora.spec import FLOWERS


def tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant `tag` column to the request log and write it as JSON Lines."""
    return publish.tag(
        read_table(spark, data_dir, "predict_requests"),
        scratch_folder(spark, "tagged"),
        "tag",
        "test",
    )


def file_sink_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the specimens losslessly in each supported file format."""
    specimens = read_table(spark, data_dir, "specimens")
    folder = scratch_folder(spark, "export")
    exports = (
        write_and_read(specimens, f"{folder}/{fmt}", fmt).select(
            F.lit(fmt).alias("file_format"), "*"
        )
        for fmt in FORMATS
    )
    return reduce(DataFrame.union, exports)


def table_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all specimens as a table, then overwrite it with only the valid training rows."""
    table_name = f"specimens_{uuid.uuid4().hex}"
    location = scratch_folder(spark, "table")
    raw_df = read_table(spark, data_dir, "specimens").select(
        "specimen_id", "site_id", *FLOWERS.columns
    )
    replace_table(tag_records(raw_df, "tag", "test"), table_name, location)
    valid_df = label_rows(raw_df, FLOWERS, "drop").select(raw_df.columns)
    return replace_table(tag_records(valid_df, "tag", "clean"), table_name, location)


def daily_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily job's output from the scheduler's log of attempts, retries and reruns."""
    requests = read_table(spark, data_dir, "predict_requests").select(
        "request_id", "sent_at", "logged_at"
    )
    runs = read_table(spark, data_dir, "refresh_runs")
    output_df = publish.replay_schedule(runs, requests, scratch_folder(spark, "daily"))
    return output_df.select("run_date", "request_id", "run_id", "tag")


def daily_scored_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the uploaded 'train' files, then score, tag and publish every day's requests."""
    records = uploaded_records(spark, data_dir, "train")
    requests = read_table(spark, data_dir, "predict_requests")
    scored = publish.publish_scored_days(
        records, requests, None, scratch_folder(spark, "daily"), "tag", "test"
    )
    return scored.select("request_id", "run_date", "prediction", "tag")
