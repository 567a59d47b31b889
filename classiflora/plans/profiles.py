"""Plans for profiling the training data, incoming requests and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.operators import profile
from classiflora.operators.features import label_dictionary
from classiflora.operators.save_log import summarise_saves
from classiflora.plans.inputs import (
    scan_examples,
    scan_spec,
    specimen_examples,
    valid_requests,
)
from classiflora.sources.tables import read_table
from classiflora.spec import FLOWERS


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean, standard deviation and class correlation for each measurement."""
    return profile.describe_columns(read_table(spark, data_dir, "specimens"), FLOWERS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of specimens by declared species and of scans by cultivar."""
    tables = {"species": "specimens", "cultivar": "scan_vectors"}
    species, cultivars = (
        read_table(spark, data_dir, table).select(
            F.lit(column).alias("label_set"), F.col(column).alias("class_name")
        )
        for column, table in tables.items()
    )
    label_sets = read_table(spark, data_dir, "label_sets").filter(
        F.col("label_set").isin(*tables)
    )
    return profile.class_shares(species.union(cultivars), label_dictionary(label_sets))


def scan_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each shape feature per cultivar."""
    return profile.describe_features(
        scan_examples(spark, data_dir, scan_spec(spark, data_dir)), "label"
    )


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each measurement per species, giving ranges robust to outliers."""
    percentiles = profile.feature_percentiles(
        specimen_examples(spark, data_dir), (1, 25, 50, 75, 99), "label"
    )
    return percentiles.select(
        "label", profile.feature_name(FLOWERS), "pct", "n", "estimate"
    )


def request_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift between requests and the training data, to indicate when to retrain."""
    requests = valid_requests(spark, data_dir, "sent_at").filter(F.isnotnull("sent_at"))
    requests_with_date = requests.withColumn("sent_date", F.col("sent_at").cast("date"))
    drift = profile.feature_drift(
        requests_with_date, specimen_examples(spark, data_dir), "sent_date"
    )
    return drift.select(
        "sent_date",
        profile.feature_name(FLOWERS),
        "n",
        "min_value",
        "max_value",
        "mean",
        "shift",
    )


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest committed version and its score for each model name."""
    return summarise_saves(read_table(spark, data_dir, "model_saves"))
