"""Plans for decoding, validating, encoding and splitting the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.jobs import uploads
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.features import (
    check_vectors,
    encode_labels,
    label_dictionary,
    label_rows,
)
from classiflora.operators.members import MEMBERS_SCHEMA, list_members
from classiflora.operators.records import flat_map_records, assign_train_test_split
from classiflora.operators.requests import decode_train_requests
from classiflora.plans.inputs import (
    FILE_KEYS,
    SCAN_WIDTH,
    all_requests,
    uploaded_records,
)
from classiflora.session import scratch_folder
from classiflora.sources.sinks import write_partitioned
from classiflora.sources.tables import read_table
from classiflora.spec import FLOWERS


def labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's feature vector, encoded label and validation status."""
    labelled = label_rows(read_table(spark, data_dir, "specimens"), FLOWERS, "keep")
    return labelled.select("specimen_id", "features", "label", "status")


def scan_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scan's feature vector and encode its cultivar using the label lookup table."""
    label_lookup = label_dictionary(
        read_table(spark, data_dir, "label_sets").filter(
            F.col("label_set") == "cultivar"
        )
    )
    scans = check_vectors(
        read_table(spark, data_dir, "scan_vectors"), "features", SCAN_WIDTH, "keep"
    )
    return encode_labels(scans, "cultivar", label_lookup).select(
        "scan_id", "label", "display_name", "status"
    )


def request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each prediction request into four measurements and a validation status."""
    return all_requests(spark, data_dir).select(
        "request_id", "status", *FLOWERS.feature_columns()
    )


def train_request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training request into a penalty and a validation status."""
    decoded = decode_train_requests(read_table(spark, data_dir, "train_requests"))
    return decoded.select("train_id", "status", "penalty")


def request_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-map each logged request to its top-level JSON members using a Python function."""
    bodies = repartition_if_small(
        read_table(spark, data_dir, "predict_requests").select("request_id", "body")
    )
    return flat_map_records(bodies, list_members, MEMBERS_SCHEMA)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 80/20 train/test split, and return each specimen's assignment."""
    split_df = assign_train_test_split(
        read_table(spark, data_dir, "specimens"),
        "specimen_id",
        test_fraction=0.2,
        seed=1,
    )
    return write_partitioned(split_df, scratch_folder(spark, "split"), "side").select(
        "specimen_id", "side"
    )


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine every uploaded record, and count the validation results per file."""
    files = read_table(spark, data_dir, "csv_lines").select(*FILE_KEYS)
    return uploads.validate(
        uploaded_records(spark, data_dir), files, scratch_folder(spark, "uploads")
    )


def csv_labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the examples from the 'full' files as a labelled table with unique, deterministic IDs."""
    records = uploaded_records(spark, data_dir, "full")
    return uploads.write_labelled_table(
        records, scratch_folder(spark, "labelled"), "dataset_id"
    )


def split_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each dataset's train and test files against its full file, and check them for overlap."""
    datasets = read_table(spark, data_dir, "csv_lines").select("dataset_id")
    return uploads.audit_split(uploaded_records(spark, data_dir), datasets)
