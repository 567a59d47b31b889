"""Match rows to their group's kernel machines for scoring, regardless of model count or size."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classiflora.functions.columns import quoted_column_names
from classiflora.operators.arrays import row_bytes, ensure_single_chunk
from classiflora.operators.distribution import (
    ROW_KEY,
    checkpoint_counted,
    cogroup_salted,
    join_lookup_table,
    with_row_key,
)
from classiflora.operators.svm.scoring import apply_by_group, read_machines
from classiflora.session import broadcast_bytes, ship_package, task_bytes

_EXPECTED_TERMS_PER_GROUP = 512
_VECTOR_COLUMNS = ("vector_id", "weight", "vector")


class TermTable:
    """Wrapper around `KernelModel.terms`, whose vectors have `width` dimensions.

    A small table is broadcast. Otherwise terms and input rows are shuffled by group, and a group that
    exceeds the task memory budget is split into shards, each holding a subset of every machine's vectors.
    """

    def __init__(self, terms: DataFrame, width: int, by: str | None):
        self._terms = terms
        self._width = width
        self._by = by
        self._term_bytes = row_bytes(width, other_columns=len(terms.columns))

    @cached_property
    def local(self) -> pa.Table | None:
        """The terms collected to the driver, or None if they exceed the broadcast threshold."""
        if self._terms.count() * self._term_bytes > broadcast_bytes(
            self._terms.sparkSession
        ):
            return None
        return self._terms.withColumn("_group", self._group()).toArrow()

    @property
    def is_sharded(self) -> bool:
        return self.local is None and self._large_groups[1] > 0

    def without_vectors(self, width: int) -> TermTable:
        """Return a table with one row per machine and no vectors, for input of a different `width`."""
        return TermTable(_blank_vectors(self._terms), width, self._by)

    def apply(
        self,
        df: DataFrame,
        func: Callable,
        result_type: str,
        input_col: str = "features",
    ) -> DataFrame:
        """Add `_result`, computed by `func(machines, points)`. Each row is returned once per shard of its group."""
        if self.local is None:
            return self._apply_shuffled(df, func, result_type, input_col)
        width = self._width
        machines = self._broadcast_machines

        @F.arrow_udf(result_type)
        def apply(features: pa.Array, group: pa.Array) -> pa.Array:
            return apply_by_group(machines.value, features, group, width, func)

        # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF in filters on its result.
        return df.withColumn(
            "_result", apply.asNondeterministic()(input_col, self._group())
        )

    def _apply_shuffled(
        self, df: DataFrame, func: Callable, result_type: str, input_col: str
    ) -> DataFrame:
        width, columns = self._width, df.columns

        def apply(rows: pa.Table, terms: pa.Table) -> pa.Table:
            features = ensure_single_chunk(rows[input_col])
            group = ensure_single_chunk(rows["_group"])
            result = apply_by_group(
                read_machines(terms, width), features, group, width, func
            )
            return rows.select(columns).append_column("_result", result)

        keyed_df, terms = (
            side.withColumn("_group", self._group())
            for side in (with_row_key(df), self._terms)
        )
        cogroup_args = (
            (*self._in_shards(keyed_df, terms), "_part")
            if self.is_sharded
            else (keyed_df, terms, "_group")
        )
        rows_per_task = task_bytes(df.sparkSession) // row_bytes(width) + 1
        schema = StructType([*df.schema, *StructType.fromDDL(f"_result {result_type}")])
        scored_df = cogroup_salted(
            *cogroup_args, rows_per_task, apply, schema, _EXPECTED_TERMS_PER_GROUP
        )
        return scored_df.unionByName(
            keyed_df.filter(F.isnull("_group")).select(quoted_column_names(df)),
            allowMissingColumns=True,
        )

    def _in_shards(
        self, df: DataFrame, terms: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add the shard key `_part`, replicating rows and machines to every shard. Only shard 0 keeps intercepts."""
        large_groups, group_count = self._large_groups
        shard_count = F.coalesce("_shards", F.lit(1))
        shard_ids = F.explode(F.sequence(F.lit(0), shard_count - 1))
        df, terms = (
            join_lookup_table(
                side.dropna(subset="_group"),
                large_groups,
                32 * group_count,
                ["_group"],
                [salt_col],
                "left",
            )
            for side, salt_col in ((df, ROW_KEY), (terms, "vector_id"))
        )
        sharded = terms.withColumn(
            "_shard", F.pmod(F.xxhash64("pair_id", "vector_id"), shard_count)
        )
        sharded = sharded.unionByName(
            _blank_vectors(terms).withColumn("_shard", shard_ids)
        )
        sharded = sharded.withColumn(
            "intercept", F.when(F.col("_shard") == 0, F.col("intercept")).otherwise(0.0)
        )
        sides = df.withColumn("_shard", shard_ids), sharded
        return tuple(
            side.withColumn("_part", F.xxhash64("_group", "_shard")).drop("_shards")
            for side in sides
        )

    @cached_property
    def _large_groups(self) -> tuple[DataFrame, int]:
        """The groups with `_shards` greater than one, and the number of such groups."""
        shard_count = F.ceil(
            F.count("vector") * self._term_bytes / task_bytes(self._terms.sparkSession)
        ).alias("_shards")
        return checkpoint_counted(
            self._terms.groupBy(self._group().alias("_group"))
            .agg(shard_count)
            .filter("_shards > 1")
        )

    @cached_property
    def _broadcast_machines(self) -> Broadcast:
        spark = self._terms.sparkSession
        ship_package(spark)
        return spark.sparkContext.broadcast(read_machines(self.local, self._width))

    def _group(self) -> Column:
        return (F.col(self._by) if self._by else F.lit(0)).cast("long")


def _blank_vectors(terms: DataFrame) -> DataFrame:
    null_columns = {
        name: F.lit(None).cast(terms.schema[name].dataType) for name in _VECTOR_COLUMNS
    }
    return terms.drop(*_VECTOR_COLUMNS).distinct().withColumns(null_columns)
