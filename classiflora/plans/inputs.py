"""Shared helpers that load and prepare the field-site tables for the plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.functions.times import start_of_day
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.features import check_vectors, label_rows
from classiflora.operators.requests import deduplicate_requests
from classiflora.operators.svm.model import KernelModel
from classiflora.session import scratch_folder
from classiflora.sources.csv_files import parse_numbered_lines
from classiflora.sources.models import ModelStore
from classiflora.sources.tables import read_table
from classiflora.spec import FLOWERS, DatasetSpec

FILE_KEYS = ("dataset_id", "file_kind")
SCAN_WIDTH = 24
FOLDS = 5


def specimens(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read each specimen's `id`, raw measurements and species, plus `columns`."""
    specimens_df = read_table(spark, data_dir, "specimens").withColumnRenamed(
        "specimen_id", "id"
    )
    return specimens_df.select("id", *FLOWERS.columns, *columns)


def measured_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `id` and `features` for specimens with four finite measurements, regardless of species."""
    validated_df = label_rows(specimens(spark, data_dir), FLOWERS, "keep")
    return validated_df.filter(F.isnotnull("features")).select("id", "features")


def specimen_examples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return `id`, `features`, `label` and `columns` for specimens that are valid for training."""
    valid_df = label_rows(specimens(spark, data_dir, *columns), FLOWERS, "drop")
    return valid_df.select("id", "features", "label", *columns)


def examples_before(spark: SparkSession, data_dir: str, cutoff_date: date) -> DataFrame:
    """Return the examples received before the start of `cutoff_date`."""
    return specimen_examples(spark, data_dir, "received_at").filter(
        F.col("received_at") < start_of_day(cutoff_date)
    )


def site_examples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the examples that belong to a site, with their `site_id`."""
    return specimen_examples(spark, data_dir, "site_id", *columns).filter(
        F.isnotnull("site_id")
    )


def fold() -> Column:
    """Return each example's evaluation fold: its `id` modulo `FOLDS`."""
    return F.pmod("id", F.lit(FOLDS))


def holdout_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split all examples into a training set and a holdout set (fold 0)."""
    return examples.filter(fold() != 0), repartition_if_small(
        examples.filter(fold() == 0)
    )


def all_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return all logged requests, deduplicated, with `status`, `features` and `columns`."""
    return deduplicate_requests(
        read_table(spark, data_dir, "predict_requests"), FLOWERS, *columns
    )


def valid_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the valid requests, deduplicated, with `features` and `columns`."""
    requests_df = read_table(spark, data_dir, "predict_requests")
    return deduplicate_requests(requests_df, FLOWERS, *columns, on_invalid="drop").drop(
        "status"
    )


def uploaded_records(
    spark: SparkSession, data_dir: str, file_kind: str | None = None
) -> DataFrame:
    """Parse the uploaded CSV files into string fields, optionally filtering by `file_kind`."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    filtered_df = (
        lines_df.filter(F.col("file_kind") == file_kind) if file_kind else lines_df
    )
    return parse_numbered_lines(filtered_df, FILE_KEYS, FLOWERS.columns)


def display_names(spark: SparkSession, data_dir: str, label_set: str) -> dict[str, str]:
    """Map each class in `label_set` to its display name, in declaration order."""
    row = (
        read_table(spark, data_dir, "label_sets")
        .filter(F.col("label_set") == label_set)
        .first()
    )
    if row is None:
        raise LookupError(f"The label set {label_set!r} is not declared.")
    return dict(zip(row.class_names, row.display_names))


def scan_spec(spark: SparkSession, data_dir: str) -> DatasetSpec:
    """Build the dataset spec for scans, with shape values as features and the declared cultivars as classes."""
    cultivars = display_names(spark, data_dir, "cultivar")
    features = tuple(f"shape_{i}" for i in range(SCAN_WIDTH))
    return DatasetSpec(
        features, "cultivar", tuple(cultivars), tuple(cultivars.values())
    )


def usable_scans(
    spark: SparkSession, data_dir: str, spec: DatasetSpec | None = None
) -> DataFrame:
    """Return `id` and `features` for valid scans. If `spec` is given, add `label` (null if unmatched)."""
    scans_df = check_vectors(
        read_table(spark, data_dir, "scan_vectors"), "features", SCAN_WIDTH, "drop"
    )
    label_columns = [spec.label_code().alias("label")] if spec else []
    return scans_df.select(F.col("scan_id").alias("id"), "features", *label_columns)


def scan_examples(spark: SparkSession, data_dir: str, spec: DatasetSpec) -> DataFrame:
    """Return the valid scans labelled with a declared cultivar."""
    return usable_scans(spark, data_dir, spec).filter(F.isnotnull("label"))


def stored_kernel_model(spark: SparkSession, data_dir: str) -> KernelModel:
    """Load the calibrated kernel model from the `class_pairs` and `support_vectors` tables."""
    pairs, vectors = (
        read_table(spark, data_dir, name) for name in ("class_pairs", "support_vectors")
    )
    return KernelModel.from_tables(pairs, vectors, FLOWERS)


def create_scratch_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store in a scratch directory."""
    return ModelStore(spark, scratch_folder(spark, "model"))
