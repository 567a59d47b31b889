"""Validate uploaded CSV records before training.

`records` contains the raw string fields read by `classiflora.sources.csv_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.operators.distribution import cached
from classiflora.operators.features import is_ok, label_text_records
from classiflora.operators.metrics import sum_by_group
from classiflora.operators.records import assign_row_ids, require_unique
from classiflora.sources.sinks import write_and_read
from classiflora.spec import FLOWERS, DatasetSpec

_VALIDATION_STATUSES = ("missing", "bad_number", "unknown_label", "ok")


def quarantine_records(
    validated: DataFrame, output_path: str, spec: DatasetSpec
) -> DataFrame:
    """Write rejected records with their source metadata, raw `line` and rejection `reason`."""
    rejected = validated.filter(~is_ok()).drop(*spec.columns, "features", "label")
    return write_and_read(
        rejected.withColumnRenamed("status", "reason"), output_path, "parquet"
    )


def validate(
    records: DataFrame, files: DataFrame, output_path: str, spec: DatasetSpec = FLOWERS
) -> DataFrame:
    """Write `accepted` and `rejected` under `output_path`, and return status counts for each row of `files`."""
    keys = files.columns
    with cached(label_text_records(records, spec, "keep")) as validated:
        valid_records = validated.filter(is_ok()).select(
            *keys, *spec.feature_columns(), "label"
        )
        accepted = write_and_read(valid_records, f"{output_path}/accepted", "parquet")
        rejected = quarantine_records(validated, f"{output_path}/rejected", spec)
    statuses = rejected.select(*keys, "reason").union(
        accepted.select(*keys, F.lit("ok"))
    )
    status_conditions = {
        f"n_{status}": F.col("reason") == status for status in _VALIDATION_STATUSES
    }
    return sum_by_group(statuses, keys, files, n_records=F.lit(1), **status_conditions)


def write_labelled_table(
    records: DataFrame,
    output_path: str,
    *passthrough_cols: str,
    spec: DatasetSpec = FLOWERS,
) -> DataFrame:
    """Write valid records, including duplicates, with `passthrough_cols` and a unique, deterministic `id`."""
    examples = label_text_records(records, spec, "drop").select(
        *passthrough_cols, *spec.feature_columns(), "label"
    )
    table = write_and_read(assign_row_ids(examples), output_path, "parquet")
    require_unique(table, "id")
    return table


def audit_split(
    records: DataFrame, datasets: DataFrame, spec: DatasetSpec = FLOWERS
) -> DataFrame:
    """Reconcile each dataset's 'train' and 'test' examples against its 'full' examples, as multisets.

    `n_lost` counts examples missing from both splits, `n_extra` counts those not in the full file,
    and `n_shared` counts test examples that also appear in the training set (data leakage).
    """
    examples = label_text_records(records, spec, "drop")
    kind_conditions = {
        f"n_{kind}": F.col("file_kind") == kind for kind in ("full", "train", "test")
    }
    example_counts = sum_by_group(
        examples, [*datasets.columns, "features", "label"], **kind_conditions
    )
    n_full, n_train, n_test = map(F.col, kind_conditions)
    return sum_by_group(
        example_counts,
        datasets.columns,
        datasets,
        n_full=n_full,
        n_train=n_train,
        n_test=n_test,
        n_lost=F.greatest(n_full - n_train - n_test, F.lit(0)),
        n_extra=F.greatest(n_train + n_test - n_full, F.lit(0)),
        n_shared=F.when(n_train > 0, n_test),
    )
