"""Score a stream of prediction requests with the current model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classiflora.jobs.predict import RESPONSE_SCHEMA, replies
from classiflora.operators.distribution import cached
from classiflora.operators.features import is_ok
from classiflora.operators.requests import decode_requests
from classiflora.sources.csv_files import with_line_metadata, assign_line_numbers
from classiflora.sources.models import ModelStore
from classiflora.sources.sinks import write_records
from classiflora.sources.versions import BatchId
from classiflora.streaming.batches import (
    batch_folder,
    for_each_batch,
    is_batch_complete,
    read_file_stream,
    read_batch_folders,
)

_LINE_REPLY_SCHEMA = "file string, line_no bigint, status string, prediction int, name string, value double, model_version int"


def predict_stream(
    requests: DataFrame,
    model_path: str,
    dest: str,
    checkpoint_path: str,
    interval: str | None = None,
    all_classes: bool = False,
) -> StreamingQuery:
    """Write one response per input row, with the `model_version` that produced it.

    Every micro-batch looks up the latest committed model version and reloads it only if it has changed.
    Each batch writes to its own folder, and a replayed batch that was already written is skipped.
    """
    store = ModelStore(requests.sparkSession, model_path)

    def predict_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        folder = batch_folder(dest, batch_id)
        if not is_batch_complete(batch_df.sparkSession, folder):
            model, version, _ = store.load()
            responses = replies(
                decode_requests(batch_df, model.spec), model, all_classes
            )
            write_records(
                responses.withColumn("model_version", F.lit(version)), folder, "parquet"
            )

    return for_each_batch(requests, predict_batch, checkpoint_path, interval)


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses written by `predict_stream`."""
    return read_batch_folders(spark, path, f"{RESPONSE_SCHEMA}, model_version int")


def predict_json_files(
    spark: SparkSession,
    input_folder: str,
    model_path: str,
    dest: str,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Like `predict_stream`, but for a stream of text files with one raw JSON request body per line.

    Every line, even an empty one, produces a JSON record under `<dest>/replies` with its `file` and
    `line_no`. Responses to valid lines also include the first class's `name` and percentage `value`.
    Invalid lines are also written to `<dest>/rejected` with their original text and the `reason`.
    """
    store = ModelStore(spark, model_path)
    keys = ("file", "line_no")

    def predict_batch(lines: DataFrame, batch_id: BatchId) -> None:
        folder = batch_folder(f"{dest}/replies", batch_id)
        if is_batch_complete(spark, folder):
            return
        model, version, _ = store.load()
        with cached(
            decode_requests(
                assign_line_numbers(lines).withColumnRenamed("line", "body"), model.spec
            )
        ) as decoded:
            rejected = decoded.filter(~is_ok()).select(
                *keys, "body", F.col("status").alias("reason")
            )
            write_records(rejected, batch_folder(f"{dest}/rejected", batch_id))
            responses = replies(decoded, model, keys=keys).select(
                *keys,
                "status",
                "prediction",
                F.when(is_ok(), model.spec.display_names[0]).alias("name"),
                F.col("percentages")[0].alias("value"),
                F.lit(version).alias("model_version"),
            )
            write_records(responses, folder)

    text_df = read_file_stream(
        spark, input_folder, "value string", files_per_batch, "text"
    )
    return for_each_batch(
        with_line_metadata(text_df), predict_batch, checkpoint_path, interval
    )


def read_line_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses written by `predict_json_files`."""
    return read_batch_folders(spark, f"{path}/replies", _LINE_REPLY_SCHEMA, "json")
