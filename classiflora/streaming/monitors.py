"""Running aggregates, maintained incrementally from streams with late and duplicate rows.

Each aggregate can be merged from partial results, so a micro-batch only appends its own partial
aggregate to a persistent table. This needs no watermark, so late rows are not dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classiflora.functions.times import epoch_micros, hour_start
from classiflora.operators.features import label_rows
from classiflora.operators.metrics import is_correct, sum_by_group, with_accuracy
from classiflora.operators.neighbours.classifier import KNNModel
from classiflora.operators.records import deduplicate_within_batches
from classiflora.operators.requests import decode_requests
from classiflora.operators.save_log import newest_per_name
from classiflora.operators.svm.model import KernelModel
from classiflora.session import changed_settings
from classiflora.sources.versions import BatchId, VersionedFolder
from classiflora.streaming.batches import for_each_batch

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class _MergedTable(NamedTuple):
    """A versioned table that micro-batches append to, with the function that merges their rows."""

    name: str
    merge: Callable[[DataFrame], DataFrame]

    def maintain(
        self,
        stream: DataFrame,
        transform: Callable,
        path: str,
        checkpoint_path: str,
        interval: str | None,
    ) -> StreamingQuery:
        folder = VersionedFolder(stream.sparkSession, path)

        def upsert(rows: DataFrame, batch_id: BatchId) -> None:
            if folder.append(self.name, transform(rows), self.merge, batch_id) is None:
                # A replayed batch must still be consumed so that upstream stateful operators commit their state.
                rows.write.save(format="noop", mode="overwrite")

        return for_each_batch(stream, upsert, checkpoint_path, interval)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return VersionedFolder(spark, path).load().read(self.name, self.merge)


def _sum_by_first_column(rows: DataFrame) -> DataFrame:
    key, *value_columns = rows.columns
    return sum_by_group(rows, [key], **{name: F.col(name) for name in value_columns})


_LATEST_MODELS = _MergedTable("latest_models", newest_per_name)
_PREDICTION_MIX = _MergedTable("prediction_mix", _sum_by_first_column)
_DAILY_ACCURACY = _MergedTable("daily_accuracy", _sum_by_first_column)


def track_latest_models(
    saves: DataFrame, table_path: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Track the committed save with the highest `save_id` for each `model_name`."""

    def filter_committed(rows: DataFrame) -> DataFrame:
        committed = rows.filter(F.isnotnull("committed_at"))
        return committed.select(
            "model_name", "save_id", "penalty", "reported_score", "committed_at"
        )

    return _LATEST_MODELS.maintain(
        saves, filter_committed, table_path, checkpoint_path, interval
    )


def read_latest_models(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of a table maintained by `track_latest_models`."""
    return _LATEST_MODELS.read(spark, table_path)


def track_prediction_mix(
    requests: DataFrame,
    model: KNNModel | KernelModel,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Count distinct requests per hour of `sent_at` by predicted class, counting invalid ones separately.

    Request ids are kept on disk in Spark's RocksDB state store for deduplication, indefinitely by default.
    `forget_after`, such as "7 days", sets a watermark that bounds this state; rows whose `logged_at`
    lags the latest by more than that are dropped.
    """
    decoded = decode_requests(requests.filter(F.isnotnull("sent_at")), model.spec)
    decoded = deduplicate_within_batches(
        decoded.select("request_id", "sent_at", "logged_at", "features"), "request_id"
    )
    if forget_after:
        with_event_time = decoded.withColumn(
            "logged_at", F.timestamp_micros(epoch_micros(F.col("logged_at")))
        )
        deduplicated = with_event_time.withWatermark(
            "logged_at", forget_after
        ).dropDuplicates(["request_id", "logged_at"])
    else:
        deduplicated = decoded.dropDuplicates(["request_id"])
    hour = hour_start(F.col("sent_at"))
    class_indicators = {
        f"n_class{code}": F.col("prediction") == code
        for code in range(len(model.spec.classes))
    }

    def score_and_aggregate(rows: DataFrame) -> DataFrame:
        scored = model.transform(rows).withColumn("hour_start", hour)
        return sum_by_group(
            scored, ["hour_start"], **class_indicators, n_invalid=F.isnull("features")
        )

    with changed_settings(requests.sparkSession, _ROCKSDB_STATE_CONFIG):
        return _PREDICTION_MIX.maintain(
            deduplicated, score_and_aggregate, table_path, checkpoint_path, interval
        )


def read_prediction_mix(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of a table maintained by `track_prediction_mix`."""
    return _PREDICTION_MIX.read(spark, table_path)


def track_daily_accuracy(
    labelled: DataFrame,
    model: KNNModel | KernelModel,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of labelled rows, counting total and correct predictions per day of `measured_at`."""
    examples = label_rows(
        labelled.filter(F.isnotnull("measured_at")), model.spec, "drop"
    )

    def score_and_aggregate(rows: DataFrame) -> DataFrame:
        scored = model.transform(rows).withColumn(
            "measured_date", F.col("measured_at").cast("date")
        )
        return sum_by_group(
            scored, ["measured_date"], n=F.lit(1), n_correct=is_correct()
        )

    return _DAILY_ACCURACY.maintain(
        examples, score_and_aggregate, table_path, checkpoint_path, interval
    )


def read_daily_accuracy(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of a table maintained by `track_daily_accuracy`, adding each day's `accuracy`."""
    return with_accuracy(_DAILY_ACCURACY.read(spark, table_path))
