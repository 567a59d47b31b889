"""Derive the current version of each model from a log of save attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_name(saves: DataFrame) -> DataFrame:
    """Return the row with the highest `save_id` per `model_name`, regardless of duplicates or arrival order."""
    latest_values = (
        F.max_by(name, "save_id").alias(name)
        for name in saves.columns
        if name != "model_name"
    )
    return saves.groupBy("model_name").agg(*latest_values)


def summarise_saves(save_log: DataFrame) -> DataFrame:
    """Return the attempted and completed save counts and the latest completed save per `model_name`."""
    completed_id = F.when(F.isnotnull("committed_at"), F.col("save_id")).alias(
        "completed_id"
    )
    saves = save_log.select(
        "model_name", "save_id", completed_id, "penalty", "reported_score"
    ).distinct()
    return saves.groupBy("model_name").agg(
        F.count("*").alias("n_saves"),
        F.count("completed_id").alias("n_complete"),
        *(
            F.max_by(name, "completed_id").alias(name)
            for name in ("save_id", "penalty", "reported_score")
        ),
    )
