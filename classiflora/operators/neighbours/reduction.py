"""Prototype selection for 1-NN models, which otherwise store the entire training set."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.operators.arrays import squared_distances, tiles, to_matrix
from classiflora.operators.distribution import (
    checkpoint,
    checkpoint_counted,
    group_round_robin,
    repartition_if_small,
    task_count,
)
from classiflora.operators.neighbours.cells import partition_examples
from classiflora.operators.neighbours.index import build_index, nearest_neighbour_field
from classiflora.operators.neighbours.scope import Scope

_COVER_BLOCK_ROWS = 2048
_MIN_ROWS_PER_BLOCK = 8
_ROUNDING_SAFETY_FACTOR = 1 - 1e-9


def deduplicate_points(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by feature vector, keeping the lowest `id`. Predictions are unaffected.

    `n_examples` is the number of examples at the point, and `n_conflicting` is the number whose
    label differs from that of the retained example.
    """
    per_class = examples.groupBy("features", "label").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    return per_class.groupBy("features").agg(
        F.min("id").alias("id"),
        F.min_by("label", "id").alias("label"),
        F.sum("n").alias("n_examples"),
        (F.sum("n") - F.min_by("n", "id")).alias("n_conflicting"),
    )


def select_prototypes(examples: DataFrame, width: int) -> DataFrame:
    """Select a small set of prototypes that preserves the 1-NN prediction for every example.

    The result is a selective subset (Ritter et al. 1975): each point has a same-class prototype
    that is closer than any point of another class. Adding prototypes cannot break this invariant,
    so blocks of nearby points are processed independently. Raises `RuntimeError` if the final
    consistency check finds a changed prediction.
    """
    points = repartition_if_small(
        checkpoint(deduplicate_points(examples).select("id", "label", "features"))
    )
    nearest_other_class = build_index(points, 1, Scope(different="label")).search(
        points
    )
    cover_radius = F.coalesce(
        F.sqrt(nearest_neighbour_field("distance")) * _ROUNDING_SAFETY_FACTOR,
        F.lit(math.inf),
    )
    cover_columns = {
        "group": F.col("label").cast("long"),
        "mark": F.lit(0).cast("long"),
        "leeway": cover_radius,
    }
    prototypes, prototype_count = checkpoint_counted(
        nearest_other_class.withColumns(cover_columns).drop("neighbours")
    )
    while prototype_count:
        block_count = prototype_count / _COVER_BLOCK_ROWS
        prototypes, prototype_count = checkpoint_counted(
            _cover_blocks(prototypes, prototype_count, width)
        )
        # With few prototypes per block, block boundaries limit the reduction, so run another pass.
        if block_count <= 1 or prototype_count > _MIN_ROWS_PER_BLOCK * block_count:
            break
    prototypes = prototypes.select("id", "label", "features")
    if changed_count := count_changed_predictions(points, prototypes):
        raise RuntimeError(
            f"The prototypes change the prediction for {changed_count} points."
        )
    return prototypes


def count_changed_predictions(points: DataFrame, prototypes: DataFrame) -> int:
    """Count deduplicated points whose nearest prototype has a different label and a non-zero distance."""
    with_neighbours = build_index(prototypes, 1).search(points)
    return with_neighbours.filter(
        (nearest_neighbour_field("label") != F.col("label"))
        & (nearest_neighbour_field("distance") > 0)
    ).count()


def _cover_blocks(points: DataFrame, point_count: int, width: int) -> DataFrame:
    passthrough_columns = points.drop("leeway").columns

    def cover_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        matrix = to_matrix(block["features"], width)
        selected_indices, residual_radii = _greedy_cover(
            matrix, block["label"].to_numpy(), block["leeway"].to_numpy()
        )
        return (
            block.select(passthrough_columns)
            .take(selected_indices)
            .append_column("leeway", pa.array(residual_radii))
        )

    blocks, _ = partition_examples(points, point_count, width, _COVER_BLOCK_ROWS)
    partition_count = task_count(
        points.sparkSession, point_count // (64 * _COVER_BLOCK_ROWS)
    )
    return group_round_robin(
        blocks, partition_count, F.col("_block"), "_block"
    ).applyInArrow(cover_block, points.schema.toNullable())


def _greedy_cover(
    points: np.ndarray, labels: np.ndarray, cover_radii: np.ndarray
) -> tuple[list, list]:
    """Run greedy set cover until every point has a same-class prototype within its cover radius.

    Return the selected indices and their residual radii: how far each prototype could move while
    still covering its assigned points.
    """
    coverage = np.eye(len(points), dtype=bool)
    column_major_points = np.asfortranarray(points)
    for tile in tiles(len(points), len(points)):
        distances = np.sqrt(squared_distances(points[tile, None], column_major_points))
        coverage[tile] |= (distances < cover_radii[tile, None]) & (
            labels[tile, None] == labels
        )
    uncovered = np.ones(len(points), bool)
    gains = coverage.sum(axis=0)
    selected_indices, residual_radii = [], []
    while uncovered.any():
        best_index = int(gains.argmax())
        newly_covered = np.flatnonzero(coverage[:, best_index] & uncovered)
        uncovered[newly_covered] = False
        gains -= coverage[newly_covered].sum(axis=0)
        selected_indices.append(best_index)
        residual_radii.append(
            (
                cover_radii[newly_covered]
                - np.sqrt(squared_distances(points[newly_covered], points[best_index]))
            ).min()
        )
    return selected_indices, residual_radii
