"""Read the field-site tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MEASUREMENTS = (
    "sepal_length double, sepal_width double, petal_length double, petal_width double"
)

SCHEMAS = {
    "predict_requests": (
        "request_id bigint, site_id bigint, sent_at timestamp_ntz, logged_at timestamp_ntz, body string"
    ),
    "train_requests": "train_id bigint, site_id bigint, logged_at timestamp_ntz, body string",
    "specimens": (
        "specimen_id bigint, site_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz, "
        f"{_MEASUREMENTS}, species string, note string"
    ),
    "csv_lines": "dataset_id bigint, file_kind string, line_no bigint, line string",
    "scan_vectors": "scan_id bigint, features array<float>, cultivar string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "model_saves": (
        "save_id bigint, model_name string, penalty double, reported_score double, "
        "started_at timestamp_ntz, committed_at timestamp_ntz"
    ),
    "label_sets": "label_set string, class_names array<string>, display_names array<string>",
    "class_pairs": (
        "pair_id bigint, class_a int, class_b int, gamma double, intercept double, "
        "sigmoid_a double, sigmoid_b double"
    ),
    "support_vectors": f"vector_id bigint, pair_id bigint, weight double, {_MEASUREMENTS}",
    "refresh_runs": (
        "run_id bigint, run_date date, attempt int, started_at timestamp_ntz, succeeded boolean, "
        "tag_value string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers."""
    values = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))
