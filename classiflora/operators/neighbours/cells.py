"""Spatially partition any number of examples into blocks that each fit in one task."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.functions.numbers import hash_to_uniform
from classiflora.operators.arrays import (
    from_matrix,
    positions_by_value,
    row_bytes,
    to_matrix,
)
from classiflora.operators.distribution import checkpoint
from classiflora.operators.neighbours.block import read_examples, read_queries
from classiflora.operators.neighbours.tree import (
    SPLIT_AXES,
    Bounds,
    Nodes,
    SplitTree,
    build_nodes,
    compute_leaf_bounds,
)
from classiflora.session import ship_package

_SAMPLE_BYTES = 128 << 20
_MIN_SAMPLE_ROWS = 4096
_SAMPLE_ROWS_PER_CELL = 128
_MAX_CELLS = 1 << 19
_MAX_OVERSIZE_RATIO = 1.5
_EXAMPLE_KEY_COLUMNS = ("id", "features", "group", "mark")
_BOUNDS_SCHEMA = "leaf long, size long, low array<double>, high array<double>, min_keys array<long>, max_keys array<long>"


class CellMap:
    """Maps spatial cells to blocks. Each cell is one block, or several shards if it is oversized.

    Sampling only affects how balanced the cells are. Their bounds and sizes are computed from all
    examples, so routing never misses a neighbour. The map takes about 400 bytes per cell.
    """

    def __init__(self, tree: SplitTree, width: int, block_rows: int):
        self._tree = tree
        self.width = width
        self.block_rows = block_rows
        self._shards = np.ceil(
            tree.leaf_sizes() / (_MAX_OVERSIZE_RATIO * block_rows)
        ).astype(np.int64)
        self._first_block = np.cumsum(self._shards) - self._shards
        self.block_count = int(self._shards.sum())

    @classmethod
    def from_bytes(cls, data: bytes) -> CellMap:
        arrays = np.load(io.BytesIO(data))
        return cls(
            SplitTree.from_arrays(arrays),
            int(arrays["width"]),
            int(arrays["block_rows"]),
        )

    def to_bytes(self) -> bytes:
        np.savez(
            buffer := io.BytesIO(),
            width=self.width,
            block_rows=self.block_rows,
            **self._tree.to_arrays(),
        )
        return buffer.getvalue()

    def shard_table(self) -> pa.Table:
        """Return the `_first_block` and number of `_shards` for each non-empty `_cell`."""
        cells = np.flatnonzero(self._shards)
        return pa.table(
            {
                "_cell": cells,
                "_first_block": self._first_block[cells],
                "_shards": self._shards[cells],
            }
        )

    def home_blocks(self, queries: pa.StructArray) -> np.ndarray:
        """Return the block that each query searches first."""
        _, probes = read_queries(queries, self.width, self._tree)
        return self._first_block[self._tree.homes(probes)]

    def further_blocks(
        self, queries: pa.StructArray, home_blocks: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each block with the indices of queries from other blocks whose search radius overlaps it."""
        _, probes = read_queries(queries, self.width, self._tree)
        for cell, rows in self._tree.within(
            probes, probes.padded(radius) * queries.field("reach").to_numpy()
        ):
            for block in range(
                self._first_block[cell], self._first_block[cell] + self._shards[cell]
            ):
                if len(query_idx := rows[home_blocks[rows] != block]):
                    yield block, query_idx


def partition_examples(
    examples: DataFrame, count: int, width: int, block_rows: int
) -> tuple[DataFrame, CellMap]:
    """Add `_block` to `count` examples in the `Scope.examples` schema, and return them with their `CellMap`.

    The bounded sample size limits the fan-out per level. If more cells are needed, the executors split
    the resulting cells again, each from its own sample. The map is broadcast, so beyond about
    `_MAX_CELLS` blocks the cell size increases instead of the cell count.
    """
    spark = examples.sparkSession
    ship_package(spark)
    cell_rows = max(block_rows, count // _MAX_CELLS)
    sample_rows = _SAMPLE_BYTES // row_bytes(width)
    fan_out = max(sample_rows // _SAMPLE_ROWS_PER_CELL, 4)
    levels = max(math.ceil(math.log(count / cell_rows, fan_out)), 1)
    cell_sizes = [
        count * (cell_rows / count) ** (level / levels)
        for level in range(1, levels + 1)
    ]

    tree = _build_tree_from_sample(examples, count, width, cell_sizes[0])
    for level, size in enumerate(cell_sizes[1:], start=1):
        tree = _split_cells(
            examples, spark.sparkContext.broadcast(tree), width, size, level
        )

    # Checkpoint before computing bounds: on recomputation, rounding could move a boundary point to another cell.
    broadcast_tree = spark.sparkContext.broadcast(tree)
    assigned = checkpoint(
        examples.withColumn("_cell", _assign_cell(broadcast_tree, width))
    )
    tree.set_bounds(_compute_cell_bounds(assigned, broadcast_tree, width))
    cell_map = CellMap(tree, width, block_rows)
    sharded = assigned.join(
        F.broadcast(spark.createDataFrame(cell_map.shard_table())), "_cell"
    )
    block = F.col("_first_block") + F.pmod(F.xxhash64(*_EXAMPLE_KEY_COLUMNS), "_shards")
    return sharded.select(*examples.columns, block.alias("_block")), cell_map


def _sample_examples(examples: DataFrame, fraction: float, seed: int) -> DataFrame:
    return examples.withColumn(
        "draw", hash_to_uniform(seed, *_EXAMPLE_KEY_COLUMNS)
    ).filter(F.col("draw") < fraction)


def _build_tree_from_sample(
    examples: DataFrame, count: int, width: int, cell_rows: float
) -> SplitTree:
    fraction = min(max(_SAMPLE_ROWS_PER_CELL / cell_rows, _MIN_SAMPLE_ROWS / count), 1)
    points, keys = read_examples(
        _sample_examples(examples, fraction, 0).toArrow().sort_by("draw"), width
    )
    return SplitTree.grow(points, keys[:, 0], round(cell_rows * fraction))


def _split_cells(
    examples: DataFrame,
    broadcast_tree: Broadcast,
    width: int,
    cell_rows: float,
    seed: int,
) -> SplitTree:
    fraction = min(_SAMPLE_ROWS_PER_CELL / cell_rows, 1)

    def build_subtree(sample: pa.Table) -> pa.Table:
        points, keys = read_examples(sample.sort_by("draw"), width)
        nodes = build_nodes(
            broadcast_tree.value.rotate(points), keys[:, 0], round(cell_rows * fraction)
        )
        node_ids = np.arange(len(nodes.left))
        return pa.table(
            {"_cell": pa.repeat(sample["_cell"][0], len(node_ids)), "node": node_ids}
            | nodes._asdict()
        )

    schema = "_cell long, node long, left long, axis long, threshold double, key long"
    cells = (
        _sample_examples(examples, fraction, seed)
        .withColumn("_cell", _assign_cell(broadcast_tree, width))
        .groupBy("_cell")
    )
    subtrees = cells.applyInArrow(build_subtree, schema).toArrow().sort_by("node")
    columns = [subtrees[name].to_numpy() for name in Nodes._fields]
    by_cell = positions_by_value(subtrees["_cell"].to_numpy())
    return broadcast_tree.value.graft(
        {cell: Nodes(*(values[rows] for values in columns)) for cell, rows in by_cell}
    )


def _assign_cell(broadcast_tree: Broadcast, width: int) -> Column:
    @F.arrow_udf("long")
    def find_cell(features: pa.Array, group: pa.Array) -> pa.Array:
        coordinates = broadcast_tree.value.rotate(to_matrix(features, width))
        return pa.array(broadcast_tree.value.place(coordinates, group.to_numpy()))

    return find_cell("features", "group")


def _compute_cell_bounds(
    assigned: DataFrame, broadcast_tree: Broadcast, width: int
) -> Bounds:
    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, keys = read_examples(batch, width)
            leaf, size, *ranges = compute_leaf_bounds(
                batch["_cell"].to_numpy(), broadcast_tree.value.rotate(points), keys
            )
            yield pa.record_batch(
                [leaf, size, *map(from_matrix, ranges)], list(Bounds._fields)
            )

    axes = min(width, SPLIT_AXES)
    agg_specs = {
        "low": (F.min, axes),
        "high": (F.max, axes),
        "min_keys": (F.min, 2),
        "max_keys": (F.max, 2),
    }
    agg_exprs = (
        F.array(*(agg_func(F.col(name)[position]) for position in range(length))).alias(
            name
        )
        for name, (agg_func, length) in agg_specs.items()
    )
    partials = assigned.select("_cell", "features", "group", "mark").mapInArrow(
        compute_batch_bounds, _BOUNDS_SCHEMA
    )
    cells = (
        partials.groupBy("leaf").agg(F.sum("size").alias("size"), *agg_exprs).toArrow()
    )
    matrices = (
        to_matrix(cells[name], length) for name, (_, length) in agg_specs.items()
    )
    return Bounds(cells["leaf"].to_numpy(), cells["size"].to_numpy(), *matrices)
