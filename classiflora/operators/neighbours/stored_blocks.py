"""k-NN search over stored examples partitioned by block, based on Lu et al. (2012).

Each query first searches its home block to obtain a search radius, then only the blocks within that radius.
Queries are transferred in batches (tiles), and only the blocks they need are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted_column_names
from classiflora.operators.arrays import (
    restore_nulls,
    row_bytes,
    ensure_single_chunk,
    to_list_array,
)
from classiflora.operators.distribution import (
    ROW_KEY,
    checkpoint_measured,
    cogroup_salted,
    with_row_key,
)
from classiflora.operators.neighbours.block import ExampleBlock
from classiflora.operators.neighbours.cells import CellMap, partition_examples
from classiflora.session import broadcast_bytes, ship_package, task_bytes
from classiflora.sources.storage import Storage

NEIGHBOURS_TYPE = "array<struct<distance: double, id: long, label: int>>"

_NEIGHBOUR = pa.struct(
    [("distance", pa.float64()), ("id", pa.int64()), ("label", pa.int32())]
)
_BLOCKS_SCHEMA = "examples array<struct<id: long, label: int, features: array<double>, group: long, mark: long>>, _block long"
_TILE_TYPE = (
    "array<struct<features: array<double>, group: long, skip_from: long, skip_to: long, radius: double, "
    f"reach: double, {ROW_KEY}: long>>"
)
_SEARCH_RESULT_SCHEMA = f"{ROW_KEY} long, neighbours {NEIGHBOURS_TYPE}"
_QUERIES_PER_TILE = 1024


def write_blocks(
    examples: DataFrame, count: int, width: int, block_rows: int, folder: str
) -> None:
    """Write `Scope.examples` output as Parquet, with one row and one partition per block, and save the cell map."""
    partitioned, cell_map = partition_examples(examples, count, width, block_rows)
    block_examples = F.collect_list(F.struct(*examples.columns)).alias("examples")
    partitioned.repartition("_block").groupBy("_block").agg(
        block_examples
    ).write.parquet(f"{folder}/blocks", partitionBy="_block")
    Storage(examples.sparkSession, folder).write(
        f"{folder}/cells.npz", cell_map.to_bytes()
    )


class StoredBlocks:
    """A nearest-neighbour index backed by the output of `write_blocks`."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self._blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
        self._cell_map = CellMap.from_bytes(
            Storage(spark, folder).read(f"{folder}/cells.npz")
        )
        self._shared_map = spark.sparkContext.broadcast(self._cell_map)

    def search(self, rows: DataFrame, k: int) -> DataFrame:
        """Add a `neighbours` column with the search results for each row's `_query`."""
        with_home_block = with_row_key(rows.withColumn("_block", self._home_block()))
        query_tile = (
            F.array(F.col("_query").withField(ROW_KEY, F.col(ROW_KEY)))
            .cast(_TILE_TYPE)
            .alias("_tile")
        )
        home_results = self._search_home(
            with_home_block.filter(F.isnotnull("_query")).select(
                ROW_KEY, "_block", query_tile
            ),
            k,
        )
        checkpointed, metrics = checkpoint_measured(
            home_results, tiles=F.count("_block")
        )

        results = checkpointed.filter("NOT _unfinished").select(ROW_KEY, "neighbours")
        if metrics["tiles"]:
            further_results = self._search_further(
                checkpointed.filter(F.isnotnull("_block")).select(
                    ROW_KEY, "_block", "_tile"
                ),
                k,
            )
            results = results.union(
                _merge_top_k(
                    checkpointed.filter("_unfinished")
                    .select(results.columns)
                    .union(further_results),
                    k,
                )
            )
        neighbours = F.when(
            F.isnotnull("_block"), F.coalesce("neighbours", F.array())
        ).alias("neighbours")
        return with_home_block.join(results, ROW_KEY, "left").select(
            *quoted_column_names(rows), neighbours
        )

    def _home_block(self) -> Column:
        cell_map = self._shared_map

        @F.arrow_udf("long")
        def find_home_block(queries: pa.Array) -> pa.Array:
            return restore_nulls(
                pa.array(cell_map.value.home_blocks(queries.drop_null())), queries
            )

        return find_home_block("_query")

    def _search_home(self, tiles: DataFrame, k: int) -> DataFrame:
        """Search each query's home block.

        Return one `neighbours` row per query, plus tiles of `_unfinished` queries for each block
        they still need to search.
        """
        cell_map = self._shared_map

        def search_home_block(block_tiles: pa.Table, block: pa.Table) -> pa.Table:
            queries, neighbours = _search_block(
                block_tiles, block, cell_map.value.width, k
            )
            radius = _kth_distance(neighbours, k)
            home_blocks = np.full(len(queries), block["_block"][0].as_py())
            query_batch = pa.RecordBatch.from_struct_array(queries)
            bounded_queries = query_batch.set_column(
                query_batch.column_names.index("radius"), "radius", pa.array(radius)
            )

            unfinished = np.zeros(len(queries), bool)
            target_blocks = []
            indices_per_tile = []
            for target_block, query_indices in cell_map.value.further_blocks(
                queries, home_blocks, radius
            ):
                unfinished[query_indices] = True
                for start in range(0, len(query_indices), _QUERIES_PER_TILE):
                    target_blocks.append(target_block)
                    indices_per_tile.append(
                        query_indices[start : start + _QUERIES_PER_TILE]
                    )
            forwarded_queries = bounded_queries.to_struct_array().take(
                np.concatenate([home_blocks[:0], *indices_per_tile])
            )
            forwarded_tiles = {
                ROW_KEY: query_batch[ROW_KEY].take(
                    np.array([indices[0] for indices in indices_per_tile], np.int64)
                ),
                "_block": np.array(target_blocks, np.int64),
                "_tile": to_list_array(
                    forwarded_queries, list(map(len, indices_per_tile))
                ),
            }
            results = {
                ROW_KEY: query_batch[ROW_KEY],
                "neighbours": neighbours,
                "_unfinished": unfinished,
            }
            return pa.concat_tables(
                [pa.table(results), pa.table(forwarded_tiles)],
                promote_options="default",
            )

        return self._in_blocks(
            tiles,
            search_home_block,
            f"{_SEARCH_RESULT_SCHEMA}, _unfinished boolean, _block long, _tile {_TILE_TYPE}",
        )

    def _search_further(self, tiles: DataFrame, k: int) -> DataFrame:
        """Return one `neighbours` row per (query, block) pair with a match within the query's radius."""
        width = self._cell_map.width

        def search_further_block(block_tiles: pa.Table, block: pa.Table) -> pa.Table:
            queries, neighbours = _search_block(block_tiles, block, width, k)
            results = pa.table(
                {ROW_KEY: queries.field(ROW_KEY), "neighbours": neighbours}
            )
            return results.filter(neighbours.value_lengths().to_numpy() > 0)

        return self._in_blocks(tiles, search_further_block, _SEARCH_RESULT_SCHEMA)

    def _in_blocks(
        self,
        tiles: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `search_fn(block_tiles, block)` to each queried block.

        Small query sets are broadcast to avoid shuffling the examples. Large or skewed ones use a
        salted cogroup, so a call may receive only some of a block's tiles.
        """
        spark = tiles.sparkSession
        block_rows = self._cell_map.block_rows
        queries_per_block = dict(
            tiles.groupBy("_block").agg(F.sum(F.size("_tile"))).collect()
        )
        queried_blocks = self._blocks
        if len(queries_per_block) < self._cell_map.block_count:
            queried_blocks = queried_blocks.filter(
                f"_block IN ({', '.join(map(str, [-1, *queries_per_block]))})"
            )

        query_count = sum(queries_per_block.values())
        queries_per_task = min(
            block_rows,
            max(
                query_count // spark.sparkContext.defaultParallelism,
                4 * _QUERIES_PER_TILE,
            ),
        )
        # Each Python worker holds its own copy of the broadcast queries in addition to its blocks.
        max_broadcast_bytes = min(broadcast_bytes(spark), task_bytes(spark))
        exceeds_broadcast_limit = (
            query_count * row_bytes(self._cell_map.width, other_columns=8)
            > max_broadcast_bytes
        )
        if (
            exceeds_broadcast_limit
            or max(queries_per_block.values(), default=0) > 2 * queries_per_task
        ):
            return cogroup_salted(
                tiles,
                queried_blocks,
                "_block",
                queries_per_task,
                search_fn,
                schema,
                block_rows,
                F.size("_tile"),
            )
        broadcast_tiles = spark.sparkContext.broadcast(tiles.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row_index, 1)
                for batch in batches
                for row_index in range(len(batch))
            ):
                block_tiles = broadcast_tiles.value.filter(
                    pc.equal(broadcast_tiles.value["_block"], block["_block"][0])
                )
                yield from search_fn(block_tiles, pa.table(block)).to_batches()

        return queried_blocks.mapInArrow(search_partition, schema)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's `neighbours` rows into its top `k`. Spark also applies the rank limit before the shuffle."""
    exploded = candidates.select(ROW_KEY, F.inline("neighbours"))
    fields = exploded.columns[1:]
    ranked = exploded.withColumn(
        "rank", F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(*fields))
    )
    sorted_neighbours = F.sort_array(F.collect_list(F.struct(*fields))).alias(
        "neighbours"
    )
    return ranked.filter(F.col("rank") <= k).groupBy(ROW_KEY).agg(sorted_neighbours)


def _search_block(
    tiles: pa.Table, stored_block: pa.Table, width: int, k: int
) -> tuple[pa.StructArray, pa.ListArray]:
    """Flatten the tiles and return the queries together with their neighbours in one stored block."""
    queries = ensure_single_chunk(tiles["_tile"]).flatten()
    if not len(queries):
        return queries, pa.array([], pa.list_(_NEIGHBOUR))
    block = ExampleBlock(
        pa.Table.from_struct_array(
            ensure_single_chunk(stored_block["examples"]).flatten()
        ),
        width,
    )
    return queries, block.search_in_parts(queries, k)


def _kth_distance(neighbours: pa.ListArray, k: int) -> np.ndarray:
    """Return the distance to each list's k-th neighbour, or infinity if it has fewer than `k`."""
    offsets = neighbours.offsets.to_numpy()
    has_k_neighbours = np.diff(offsets) == k
    radius = np.full(len(neighbours), math.inf)
    radius[has_k_neighbours] = neighbours.values.field("distance").to_numpy()[
        offsets[1:][has_k_neighbours] - 1
    ]
    return radius
