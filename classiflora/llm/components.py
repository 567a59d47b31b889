"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classiflora.operators.distribution import (
    checkpoint_counted,
    checkpoint_measured,
    join_salted,
)


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Roots themselves get no row. Duplicate edges, self-loops and edges with a null endpoint are ignored. The
    edge count never grows. Iteration runs to convergence, which takes O(log n) rounds on a path graph.
    """
    directed_edges = undirected_edges.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges, changed_count = checkpoint_counted(directed_edges.distinct())
    while changed_count:
        next_edges = (
            _large_star(_small_star(edges))
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = checkpoint_measured(next_edges, moved=F.count_if("moved"))
        changed_count = metrics["moved"]
    return edges.select("node", F.col("parent").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and reattach its other parents to that parent."""
    is_moved = F.col("parent") != F.col("lowest")
    return edges.withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("node"))
    ).select(
        F.when(is_moved, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("parent"),
        is_moved.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent. The join is salted because a large component's root is a hot key."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("above"))
        .withColumnRenamed("node", "parent")
    )
    return join_salted(edges, grandparents, ["parent"], ["node"], "left").select(
        "node",
        F.coalesce("above", "parent").alias("parent"),
        (F.col("moved") | F.col("above").isNotNull()).alias("moved"),
    )
