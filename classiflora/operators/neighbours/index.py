"""Exact k-nearest-neighbour join.

One of two strategies is chosen from the measured size of the examples. Both give identical results:

* Broadcast. The examples are broadcast to every executor and the queries are never shuffled.
* Partitioned. Examples are stored in spatial blocks, and queries are routed only to nearby blocks.

Distances are squared Euclidean, and ties are broken by the lower id.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.operators.arrays import rebatch, restore_nulls, row_bytes
from classiflora.operators.distribution import checkpoint_counted
from classiflora.operators.features import TooFewExamples
from classiflora.operators.neighbours.block import ExampleBlock
from classiflora.operators.neighbours.scope import Scope
from classiflora.operators.neighbours.stored_blocks import (
    NEIGHBOURS_TYPE,
    StoredBlocks,
    write_blocks,
)
from classiflora.session import (
    broadcast_bytes,
    scratch_folder,
    ship_package,
    task_bytes,
)

_MAX_DUPLICATION_FACTOR = 8


class NeighbourIndex(ABC):
    """A reusable nearest-neighbour index over a set of examples."""

    def __init__(self, scope: Scope, k: int):
        self._scope, self._k = scope, k

    def search(
        self, queries: DataFrame, radius_factor: Column | float = 1.0
    ) -> DataFrame:
        """Add `neighbours`: up to k structs of `distance`, `id` and `label`, nearest first.

        It is null for a query whose `features` or scope columns are null. A `radius_factor` between
        0 and 1 makes the search approximate by limiting it to that fraction of the squared radius.
        """
        df = queries.drop("neighbours").withColumn(
            "_query", self._scope.query(queries, F.lit(radius_factor))
        )
        return self._search(df).drop("_query")

    @abstractmethod
    def _search(self, df: DataFrame) -> DataFrame:
        """Add `neighbours` to a DataFrame with a `_query` column."""


def build_index(
    examples: DataFrame,
    k: int,
    scope: Scope = Scope(),
    at_least: int = 0,
    folder: str | None = None,
) -> NeighbourIndex:
    """Build an index over examples (`id`, `features` and optionally `label`) for finding `k` neighbours.

    Raises `TooFewExamples` if there are fewer than `at_least`. If a new `folder` is given, the examples
    are partitioned and written there regardless of size, and can be reloaded with `open_index`.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}.")
    spark = examples.sparkSession
    keyed = scope.examples(examples)
    count, width = keyed.agg(F.count("*"), F.max(F.size("features"))).first()
    if count < at_least:
        raise TooFewExamples(
            f"At least {at_least} examples are needed, but there are {count}."
        )
    if count == 0:
        return _EmptyIndex(scope, k)

    max_broadcast_rows = 0 if folder else broadcast_bytes(spark) // row_bytes(width)
    if count <= max_broadcast_rows:
        table = keyed.withColumn("point", F.xxhash64("group", "features")).toArrow()
        if _duplication_factor(table["point"]) <= 2 * k + _MAX_DUPLICATION_FACTOR:
            return _BroadcastIndex(scope, k, spark, ExampleBlock(table, width))
    # Pruning duplicates requires a shuffle, so small inputs skip it unless they are heavily duplicated.
    keyed, count = checkpoint_counted(scope.contenders(keyed, k))
    if count <= max_broadcast_rows:
        return _BroadcastIndex(scope, k, spark, ExampleBlock(keyed.toArrow(), width))
    folder = folder or scratch_folder(spark, "index")
    write_blocks(
        keyed, count, width, max(task_bytes(spark) // row_bytes(width), 4 * k), folder
    )
    return open_index(spark, folder, k, scope)


def open_index(
    spark: SparkSession, folder: str, k: int, scope: Scope = Scope()
) -> NeighbourIndex:
    """Open an index written by `build_index` with the same `k` and `scope`. Examples are read lazily."""
    return _PartitionedIndex(scope, k, StoredBlocks(spark, folder))


def nearest_neighbour_field(field: str) -> Column:
    """Return the `distance`, `id` or `label` of the nearest entry in `neighbours`, or null if there is none."""
    return F.get("neighbours", 0)[field]


def explode_neighbours(results: DataFrame) -> DataFrame:
    """Explode `neighbours` into rows with a 1-based `neighbour_rank` and a `neighbour` struct."""
    ranked = results.select(
        "*", F.posexplode("neighbours").alias("neighbour_rank", "neighbour")
    )
    return ranked.withColumn("neighbour_rank", F.col("neighbour_rank") + 1).drop(
        "neighbours"
    )


class _EmptyIndex(NeighbourIndex):
    """An index with no examples. Every valid query gets an empty result."""

    def _search(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "neighbours", F.when(F.isnotnull("_query"), F.array()).cast(NEIGHBOURS_TYPE)
        )


class _BroadcastIndex(NeighbourIndex):
    """Broadcasts all examples so that each task can search its queries locally."""

    def __init__(self, scope: Scope, k: int, spark: SparkSession, block: ExampleBlock):
        super().__init__(scope, k)
        ship_package(spark)
        self._block = spark.sparkContext.broadcast(block)

    def _search(self, df: DataFrame) -> DataFrame:
        block, k = self._block, self._k

        @F.arrow_udf(NEIGHBOURS_TYPE)
        def find_neighbours(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for queries in rebatch(batches, block.value.batch_rows(k)):
                yield restore_nulls(block.value.search(queries.drop_null(), k), queries)

        # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF in filters on its result.
        return df.withColumn(
            "neighbours", find_neighbours.asNondeterministic()("_query")
        )


class _PartitionedIndex(NeighbourIndex):
    """Routes each query to its home block, and also to nearby blocks if it is close to a boundary."""

    def __init__(self, scope: Scope, k: int, blocks: StoredBlocks):
        super().__init__(scope, k)
        self._blocks = blocks

    def _search(self, df: DataFrame) -> DataFrame:
        return self._blocks.search(df, self._k)


def _duplication_factor(point_hashes: pa.ChunkedArray) -> float:
    """Return the number of examples that share an example's point hash, averaged over all examples."""
    _, counts = np.unique(point_hashes.to_numpy(), return_counts=True)
    return np.average(counts, weights=counts)
