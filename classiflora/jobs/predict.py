"""Batch inference for JSON prediction requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.functions.messages import named_percentages
from classiflora.operators.features import is_ok, label_text_records
from classiflora.operators.neighbours.classifier import KNNModel
from classiflora.operators.requests import deduplicate_requests
from classiflora.operators.svm.model import KernelModel
from classiflora.sources.models import ModelStore
from classiflora.sources.sinks import require_no_input_overwrite, write_and_read

RESPONSE_SCHEMA = "request_id bigint, status string, reason string, prediction int, percentages array<double>, reply string"


def replies(
    parsed_requests: DataFrame,
    model: KNNModel | KernelModel,
    all_classes: bool = False,
    keys: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Score parsed requests and return `RESPONSE_SCHEMA` rows, identified by the `keys` columns.

    `reply` is a JSON array of `{name, value}` percentages for the first class, or for every class if
    `all_classes` is set. Requests that cannot be scored get status 'invalid', a `reason`, and no prediction.
    """
    scored = model.transform(
        parsed_requests.select(*keys, "status", "features", *filter(None, [model.by]))
    )
    if "probability" not in scored.columns:
        raise ValueError(
            "Replies need probabilities, and this model was fitted without them."
        )
    entries = named_percentages(
        F.col("probability"), model.spec.display_names[: None if all_classes else 1]
    )
    reason = F.when(~is_ok(), F.col("status")).when(F.isnull("prediction"), "no_model")
    return scored.withColumns({"entries": entries, "reason": reason}).select(
        *keys,
        F.when(F.isnull("reason"), "ok").otherwise("invalid").alias("status"),
        "reason",
        "prediction",
        F.col("entries.value").alias("percentages"),
        F.to_json("entries").alias("reply"),
    )


def write_responses(
    requests: DataFrame,
    model: KNNModel | KernelModel,
    output_path: str,
    all_classes: bool = False,
) -> DataFrame:
    """Deduplicate requests by `request_id`, score them, and write and read back the responses."""
    require_no_input_overwrite(requests, output_path)
    parsed_requests = deduplicate_requests(
        requests, model.spec, *filter(None, [model.by])
    )
    return write_and_read(
        replies(parsed_requests, model, all_classes), output_path, "parquet"
    )


def predict(
    requests: DataFrame, model_path: str, output_path: str, all_classes: bool = False
) -> DataFrame:
    """Run `write_responses` with the latest complete model under `model_path`; raise if there is none."""
    return write_responses(
        requests,
        ModelStore(requests.sparkSession, model_path).load().model,
        output_path,
        all_classes,
    )


def score_records(records: DataFrame, model_path: str) -> DataFrame:
    """Score labelled CSV records with the latest complete model, dropping invalid records."""
    model = ModelStore(records.sparkSession, model_path).load().model
    return model.transform(
        label_text_records(records, model.spec, "drop").drop(
            *model.spec.columns, "line", "status"
        )
    )
