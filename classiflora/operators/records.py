"""Schema-agnostic record operators: tagging, train/test splits, row ids and user-defined functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classiflora.functions.columns import quoted_column_names
from classiflora.functions.numbers import md5_to_uniform
from classiflora.operators.running import with_preceding_aggregates
from classiflora.session import ship_package

_OUTPUT_BATCH_ROWS = 10_000
_COPIES_PER_RUN = 10_000


def tag_records(df: DataFrame, tag_field: str, tag_value: str) -> DataFrame:
    """Set a field to a constant on every record, replacing any field of that name."""
    return df.withColumn(tag_field, F.lit(tag_value))


def assign_train_test_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 1
) -> DataFrame:
    """Add a `side` column, 'train' or 'test', determined only by the seed and the row's key."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"test_fraction must lie between 0 and 1, got {test_fraction}."
        )
    is_test = md5_to_uniform(seed, F.col(key)) < test_fraction
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))


def assign_row_ids(df: DataFrame) -> DataFrame:
    """Assign a surrogate `id` to every row, including duplicates, independent of input order and partitioning.

    The id is the row's position in sorted order. Unlike a hash, it cannot collide at any scale.
    """
    duplicate_counts = df.groupBy(*quoted_column_names(df)).agg(
        F.count("*").alias("_copies")
    )
    with_first_id = with_preceding_aggregates(
        duplicate_counts, [], quoted_column_names(df), _first=("sum", F.col("_copies"))
    )
    last_id = F.col("_first") + F.col("_copies") - 1
    # To avoid skew, split the ids of a heavily duplicated row into ranges that different tasks explode.
    id_ranges = with_first_id.withColumn(
        "_run", F.explode(F.sequence("_first", last_id, F.lit(_COPIES_PER_RUN)))
    )
    ids = F.sequence("_run", F.least(F.col("_run") + _COPIES_PER_RUN - 1, last_id))
    return id_ranges.repartition("_run").select(
        F.explode(ids).alias("id"), *quoted_column_names(df)
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key` within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side partial aggregation, so on its own it would send
    every duplicate of a hot key to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `ValueError` if the `key` column contains nulls or duplicates."""
    row_count, distinct_count = df.agg(F.count("*"), F.count_distinct(key)).first()
    if row_count != distinct_count:
        raise ValueError(
            f"{row_count} rows have only {distinct_count} distinct values of {key}."
        )


def flat_map_records(
    df: DataFrame,
    function: Callable[[dict], Iterable[Mapping] | None],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to each row, passed as a dict, and emit the zero or more records it returns.

    Rows are transferred in Arrow batches, and output is emitted incrementally. Select only the
    required columns first, because Spark cannot prune columns that the function does not read.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in function(row) or ()
        )
        while chunk := list(islice(records, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)
