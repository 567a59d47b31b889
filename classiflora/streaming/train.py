"""Streaming jobs that update a nearest-neighbour model from incoming files or training requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classiflora.functions.messages import accuracy_reply
from classiflora.functions.times import epoch_micros
from classiflora.jobs.uploads import quarantine_records
from classiflora.operators.distribution import cached
from classiflora.operators.features import is_ok, label_text_records
from classiflora.operators.neighbours.classifier import KNNClassifier
from classiflora.operators.neighbours.history import replay_training
from classiflora.sources.csv_files import parse_file_lines, with_line_metadata
from classiflora.sources.models import ModelStore
from classiflora.sources.sinks import write_records
from classiflora.sources.versions import BatchId
from classiflora.spec import FLOWERS, DatasetSpec
from classiflora.streaming.batches import (
    batch_folder,
    for_each_batch,
    is_batch_complete,
    read_file_stream,
    read_batch_folders,
)

_TRAINING_REPLY_SCHEMA = "train_id bigint, n bigint, n_correct bigint, accuracy double, reply string, superseded_by bigint"


def train_on_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    spec: DatasetSpec = FLOWERS,
) -> StreamingQuery:
    """Add examples from incoming CSV files to the model, creating one version per micro-batch.

    A new model is initialised with an empty version. Each later version stores its own batch and references
    the earlier ones. Compaction is infrequent, so each example is rewritten only a few times.
    """
    store = ModelStore(spark, model_path)
    if store.current_notes() is None:
        empty_df = spark.range(0).selectExpr(
            "array(double(id)) AS features", "int(id) AS label"
        )
        store.save(KNNClassifier(spec).fit(empty_df))

    def process_batch(lines_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            label_text_records(parse_file_lines(lines_df, spec.columns), spec, "keep")
        ) as validated_df:
            quarantine_records(
                validated_df, batch_folder(quarantine_path, batch_id), spec
            )
            store.add_examples(
                KNNClassifier(spec).fit(
                    validated_df.filter(is_ok()).select("features", "label")
                ),
                batch_id,
            )

    text_stream = read_file_stream(
        spark, input_path, "value string", files_per_batch, "text"
    )
    return for_each_batch(
        with_line_metadata(text_stream),
        process_batch,
        checkpoint_path,
        trigger_interval,
    )


def train_on_requests(
    train_requests: DataFrame,
    read_examples: Callable[[], DataFrame],
    model_path: str,
    dest: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    spec: DatasetSpec = FLOWERS,
) -> StreamingQuery:
    """Reply to every training request and save the model for the latest one. Run alongside `predict_stream`.

    A request's model contains the examples with `received_at` up to its `logged_at`; `read_examples` is
    called again for each micro-batch. Each request's accuracy is computed from running totals, but only
    the latest model is saved, since it would immediately replace the others. Late requests, replayed
    requests and requests with no examples leave the current model unchanged. A version's metadata records
    its `train_id`, and a reply's `superseded_by` identifies the later request that replaced it, if any.
    """
    store = ModelStore(train_requests.sparkSession, model_path)
    sort_key = F.struct(
        epoch_micros(F.col("logged_at")).alias("logged_micros"), "train_id"
    )

    def process_batch(requests_df: DataFrame, batch_id: BatchId) -> None:
        batch_dir = batch_folder(dest, batch_id)
        latest_request = requests_df.agg(F.max(sort_key)).first()[0]
        if latest_request is None or is_batch_complete(
            requests_df.sparkSession, batch_dir
        ):
            return
        examples_df = read_examples()
        metadata = store.current_notes() or {}
        if "train_id" in metadata and latest_request <= (
            metadata["logged_micros"],
            metadata["train_id"],
        ):
            current_id = metadata["train_id"]
        else:
            current_id = latest_request.train_id
            train_df = examples_df.filter(
                epoch_micros(F.col("received_at")) <= latest_request.logged_micros
            )
            if not train_df.isEmpty():
                store.save(KNNClassifier(spec).fit(train_df), **latest_request.asDict())
        write_records(
            _build_training_replies(requests_df, examples_df, spec, current_id),
            batch_dir,
            "parquet",
        )

    return for_each_batch(
        train_requests, process_batch, checkpoint_path, trigger_interval
    )


def read_training_replies(spark: SparkSession, dest: str) -> DataFrame:
    """Read all replies written by `train_on_requests`."""
    return read_batch_folders(spark, dest, _TRAINING_REPLY_SCHEMA)


def _build_training_replies(
    requests_df: DataFrame, examples_df: DataFrame, spec: DatasetSpec, current_id: int
) -> DataFrame:
    single_site_dfs = (
        df.withColumn("site_id", F.lit(0))
        for df in (requests_df.select("train_id", "logged_at"), examples_df)
    )
    return replay_training(*single_site_dfs, len(spec.classes)).select(
        "train_id",
        "n",
        "n_correct",
        "accuracy",
        accuracy_reply(F.col("accuracy")).alias("reply"),
        F.when(F.col("train_id") != current_id, current_id)
        .cast("long")
        .alias("superseded_by"),
    )
