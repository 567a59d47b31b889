"""Helpers for reading file streams and running batch code on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from classiflora.session import ship_package
from classiflora.sources.storage import Storage
from classiflora.sources.versions import BatchId


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream the files that arrive anywhere under `folder`. Each file must be created atomically.

    The stream tracks the name of every file within `max_file_age` of the newest and ignores older
    ones. The default is effectively unlimited; an age such as "30d" bounds the memory used for tracking.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, format=file_format, maxFileAge=max_file_age)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, triggered every `interval`, such as "10 seconds".

    Without an interval, the query processes all available data and stops. After a crash, the last batch
    is replayed with the same id, so `handler` must be idempotent.
    """
    ship_package(stream.sparkSession)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint: it survives restarts, and a new checkpoint gets a new id.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(query_id, batch_number))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )


def batch_folder(dest: str, batch_id: BatchId) -> str:
    """Return a deterministic output path for a micro-batch, so that a replay overwrites instead of appending."""
    return f"{dest}/batch-{batch_id.number:08d}-{batch_id.stream}"


def is_batch_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether an earlier attempt completed this batch folder, in which case it must not be overwritten."""
    return Storage(spark, folder).exists(f"{folder}/_SUCCESS")


def read_batch_folders(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all batch folders, returning an empty DataFrame if no batch has been written yet."""
    folders = [path] if Storage(spark, path).exists(path) else []
    return spark.read.load(folders, file_format, schema, recursiveFileLookup=True)
