"""Data distribution helpers: checkpointing, size-checked broadcasts and salting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classiflora.session import (
    broadcast_bytes,
    changed_settings,
    scratch_folder,
    scratch_root,
    ship_package,
)

ROW_KEY = "_row"
_MAX_TASKS = 100_000
_TASKS_PER_FULL_LOAD = 4
_SMALL_BYTES_PER_CORE = 8 << 20


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to shared scratch storage, so they survive executor loss."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the rows and compute aggregate metrics in the same pass. Null metrics are returned as 0."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return checkpointed, {name: value or 0 for name, value in observation.get.items()}


def checkpoint_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count the rows in one pass."""
    checkpointed, metrics = checkpoint_measured(rows, rows_stored=F.count("*"))
    return checkpointed, metrics["rows_stored"]


def write_scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows as Parquet to shared scratch storage and read them back.

    Unlike a checkpoint, the result is compressed and supports pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release_shuffle(rows: DataFrame, purpose: str) -> DataFrame:
    """Call `write_scratch_table` and delete its shuffle files right away, without waiting for garbage collection."""
    with changed_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_scratch_table(rows, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add a `ROW_KEY` that is unique even for duplicate rows. Checkpointing keeps it stable across retries."""
    return checkpoint(rows.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A small Parquet file has few row groups, so it is read by few tasks. Streams and inputs that Spark
    estimates to be large are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimated_bytes(rows) > cores * _SMALL_BYTES_PER_CORE:
        return rows
    return rows.repartition(cores)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_work_units: int) -> int:
    """Choose a partition count for the given number of compute-heavy work units.

    An explicit count stops adaptive query execution from coalescing partitions that are small but slow.
    """
    return min(max(num_work_units, spark.sparkContext.defaultParallelism), _MAX_TASKS)


def group_round_robin(
    rows: DataFrame, num_partitions: int, group_index: Column, *keys: str
) -> GroupedData:
    """Group by `keys`, assigning groups to `num_partitions` partitions round-robin by `group_index`.

    Hash partitioning a few expensive groups would give some tasks several of them and leave others idle.
    """
    assigned = rows.withColumn(
        "_task", F.pmod(group_index, F.lit(num_partitions)).cast("int")
    )
    return assigned.repartitionById(num_partitions, "_task").groupBy("_task", *keys)


def broadcast_if_small(
    df: DataFrame, row_bytes: int, count: int | None = None
) -> DataFrame:
    """Add a broadcast hint if row count times `row_bytes` is within the threshold; otherwise return `df` as is."""
    count = df.count() if count is None else count
    return (
        F.broadcast(df) if count * row_bytes <= broadcast_bytes(df.sparkSession) else df
    )


def salt_column(spark: SparkSession, *salt_cols: Column | str) -> Column:
    """Return a salt that spreads a key's rows over all shuffle partitions. `salt_cols` must vary within the key."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(shuffle_partitions(spark))).cast("int")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that tolerates arbitrary key skew in `rows`.

    Rows are salted by `salt_cols`, and `lookup` rows are replicated only to the salts that occur for their
    key, so rare keys do not fan out. Finding those salts takes an extra scan of `join_keys` and `salt_cols`.
    """
    salted = rows.withColumn("_join_salt", salt_column(rows.sparkSession, *salt_cols))
    replicated = (
        salted.select(*join_keys, "_join_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_join_salt"], how).drop("_join_salt")


def join_lookup_table(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    join_keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of known size, using a broadcast join if it fits and `join_salted` otherwise."""
    if lookup_bytes <= broadcast_bytes(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return join_salted(rows, lookup, join_keys, salt_cols, how)


def cogroup_salted(
    rows: DataFrame,
    shared_rows: DataFrame,
    key: str,
    rows_per_task: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    shared_per_key: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Cogroup by `key`, calling `func` on each salted group of `rows` with all `shared_rows` for that key.

    A key with more than `rows_per_task` rows is salted by `ROW_KEY`, and its shared rows are replicated
    to each group. `shared_rows` must be bounded per key; `shared_per_key`, its typical row count per key,
    determines how many small groups share a task. A row that packs several records counts as `weight` rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    key_counts = rows.groupBy(key).agg(F.sum(F.lit(weight)).alias("count"))
    key_counts = key_counts.withColumn("_salts", F.ceil(F.col("count") / rows_per_task))
    key_counts, totals = checkpoint_measured(
        key_counts, keys=F.count("*"), parts=F.sum("_salts"), rows=F.sum("count")
    )
    salt_counts = broadcast_if_small(
        key_counts.select(key, "_salts"), row_bytes=32, count=totals["keys"]
    )
    estimated_rows = totals["rows"] + totals["parts"] * shared_per_key
    num_tasks = task_count(
        spark,
        min(totals["parts"], _TASKS_PER_FULL_LOAD * estimated_rows // rows_per_task),
    )

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(salt_counts, key).withColumn("_salt", salt).drop("_salts")
        return group_round_robin(
            salted,
            num_tasks,
            F.pmod(key, F.lit(num_tasks)) + F.col("_salt"),
            key,
            "_salt",
        )

    grouped_rows = group_by_salted_key(
        rows, F.pmod(F.xxhash64(ROW_KEY), F.col("_salts"))
    )
    grouped_shared = group_by_salted_key(
        shared_rows, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))
    )
    return grouped_rows.cogroup(grouped_shared).applyInArrow(func, schema)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is accurate enough for choosing a task count."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
