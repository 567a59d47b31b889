"""Bucket fingerprints by their masked bits, splitting large buckets into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.operators.distribution import checkpoint_counted, join_lookup_table

FINGERPRINT_BITS = 64
TILE_ROWS = 256


def split_bits(start: int, end: int, num_blocks: int) -> list[range]:
    """Split a range of bit positions into contiguous blocks of nearly equal width."""
    boundaries = [
        start + (end - start) * i // num_blocks for i in range(num_blocks + 1)
    ]
    return [range(low, high) for low, high in zip(boundaries, boundaries[1:])]


def build_bitmask(*bit_ranges: range) -> int:
    """Return an unsigned mask with exactly the bits in `bit_ranges` set. The ranges must be disjoint."""
    return sum(1 << position for bit_range in bit_ranges for position in bit_range)


def mask_array(masks: Sequence[int]) -> Column:
    """Convert unsigned masks to a Spark array of signed longs."""
    return F.lit(
        [mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks]
    ).cast("array<long>")


def bucket_tiles(
    fingerprints: DataFrame, masks: Sequence[int], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Bucket rows by `fingerprint` under each mask. The input must be materialised, with unique fingerprints.

    Returns the mask index `table` and two arrays of rows, `left` and `right`. A bucket of up to
    `tile_rows` rows produces one row in which both arrays hold the whole bucket. Larger buckets are salted
    into tiles of about that size and produce one row per unordered pair of tiles, including self-pairs.
    This spreads skewed buckets across tasks while covering each pair of rows exactly once. `one_tile` is
    true when both arrays hold the same rows. Single-row groups are dropped.
    """
    keyed = fingerprints.select(
        F.struct("*").alias("member"),
        F.posexplode(mask_array(masks)).alias("table", "mask"),
    )
    fingerprint = F.col("member.fingerprint")
    keyed = keyed.select(
        "table", fingerprint.bitwiseAND(F.col("mask")).alias("key"), "member"
    )

    tile_counts = keyed.groupBy("table", "key").agg(
        F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")
    )
    skewed_buckets, num_skewed = checkpoint_counted(tile_counts.filter("tiles > 1"))
    num_tiles = F.coalesce("tiles", F.lit(1))
    salted = (
        join_lookup_table(
            keyed,
            skewed_buckets,
            48 * num_skewed,
            ["table", "key"],
            [fingerprint],
            "left",
        )
        .withColumn("own", F.pmod(F.hash(fingerprint), num_tiles))
        .select(
            "table",
            "key",
            "member",
            "own",
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
        )
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
    )

    def collect_tile(tile_index_col: str) -> Column:
        return F.collect_list(
            F.when(F.col("own") == F.col(tile_index_col), F.col("member"))
        )

    # Repartition first: most groups are tiny, so map-side aggregation would only increase the shuffle size.
    group_keys = ["table", "key", "low", "high"]
    return (
        salted.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            collect_tile("low").alias("left"),
            collect_tile("high").alias("right"),
            F.count("*").alias("rows"),
        )
        .filter("rows > 1")
        .select(
            "table", "left", "right", (F.col("low") == F.col("high")).alias("one_tile")
        )
    )
