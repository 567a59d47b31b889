"""Daily output, stored as Parquet partitioned by `run_date` and overwritten per partition."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from classiflora.sources.storage import Storage


def overwrite_daily_partitions(
    df: DataFrame, dest: str, run_dates: Collection[date] = ()
) -> DataFrame:
    """Overwrite the `run_date` partitions present in `df` and return the full contents of `dest`.

    Partitions in `run_dates` with no rows in `df` are emptied; other partitions are unchanged. Files are
    committed to a partition only after the whole write succeeds, so an interrupted run is safe to retry.
    """
    spark = df.sparkSession
    observation = Observation()
    # Rebalancing avoids small files while still splitting partitions that are too large for one task.
    rebalanced = df.hint("rebalance", "run_date").observe(
        observation, F.collect_set("run_date").alias("days")
    )
    writer = rebalanced.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(dest, mode="overwrite", partitionBy="run_date")

    empty_partitions = {
        f"run_date={run_date}"
        for run_date in set(run_dates).difference(observation.get["days"])
    }
    for partition in empty_partitions.intersection(
        Storage(spark, dest).names(dest) if empty_partitions else ()
    ):
        df.drop("run_date").limit(0).write.parquet(
            f"{dest}/{partition}", mode="overwrite"
        )
    return spark.read.schema(df.schema).parquet(dest)
