"""Weighted SimHash fingerprints (Charikar 2002), searched with permuted block tables (Manku et al. 2007).

A fingerprint depends only on its text, so fingerprints from different runs can be compared. No Python
worker is involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.llm.buckets import (
    FINGERPRINT_BITS,
    TILE_ROWS,
    bucket_tiles,
    mask_array,
    build_bitmask,
    split_bits,
)
from classiflora.llm.documents import DOCUMENT_KEY, document_key_columns, text_or_empty
from classiflora.llm.expressions import indices, extract_words
from classiflora.operators.distribution import join_salted

HAMMING_RADIUS = 3
KEY_BLOCKS = 3


def fingerprint_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return `doc_id`, `text_hash` and the full-text SimHash `fingerprint` of each distinct document.

    Terms are shingles of lowercased words; a text shorter than one shingle forms a single term. Terms are
    weighted by frequency times length, which downweights runs of short, common words. Texts with no words,
    including nulls, get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    starts = indices(F.greatest(F.size("words") - shingle_words + 1, F.lit(1)))
    terms = (
        docs.select(
            *document_key_columns(),
            extract_words(F.lower(text_or_empty())).alias("words"),
        )
        .withColumn("start", F.explode(starts))
        .select(
            *DOCUMENT_KEY,
            F.concat_ws(" ", F.slice("words", F.col("start") + 1, shingle_words)).alias(
                "term"
            ),
        )
    )
    return vote(terms.withColumn("weight", F.octet_length("term")), DOCUMENT_KEY)


def vote(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows of `term` and `weight` into one SimHash `fingerprint` per key.

    A term's weight is added for each bit set in its hash and subtracted for each unset bit. A fingerprint
    bit is set if its sum is positive, so a tie gives 0. Sums are partially aggregated before the shuffle.
    """
    hashed = terms.select(*keys, F.xxhash64("term").alias("hash"), "weight")
    bits = [
        F.expr(
            f"IF(sum((shiftright(hash, {position}) & 1) * weight) * 2 > sum(weight), shiftleft(1L, {position}), 0L)"
        )
        for position in range(FINGERPRINT_BITS)
    ]
    return hashed.groupBy(*keys).agg(
        reduce(Column.bitwiseOR, bits).alias("fingerprint")
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one (`fingerprint`, `other`, `distance`) row per pair of distinct fingerprints within `radius` bits.

    Null fingerprints are ignored. See `with_neighbour_counts` for the parameters.
    """
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    neighbours = _find_neighbours(distinct_fingerprints, radius, key_blocks, tile_rows)
    pairs = neighbours.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs.withColumn("distance", distance(F.col("fingerprint"), F.col("other")))


def with_neighbour_counts(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Count neighbours within a materialized table of `doc_id` and `fingerprint`, without generating row pairs.

    Adds `n_near`, the number of other rows within `radius` bits, and `first_near_id`, the smallest id
    among those and the row itself. Both are null for a null fingerprint.

    Each fingerprint is split into `radius + key_blocks` blocks, so any two neighbours share at least
    `key_blocks`. Each combination of that many blocks keys one table: by default 20 tables with
    keys of about 32 bits. More key blocks mean more tables and smaller buckets. Neither `key_blocks` nor
    `tile_rows` affects the result.
    """
    doc_fingerprints = fingerprints.select("doc_id", "fingerprint").dropna(
        subset="fingerprint"
    )
    fingerprint_stats = doc_fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("first")
    )
    neighbour_stats = _find_neighbours(
        fingerprint_stats, radius, key_blocks, tile_rows
    ).select(
        "fingerprint",
        F.aggregate(
            "near.rows", F.lit(0).cast("long"), lambda acc, row_count: acc + row_count
        ).alias("rows"),
        F.array_min("near.first").alias("first"),
    )
    grouped_stats = fingerprint_stats.unionByName(neighbour_stats).groupBy(
        "fingerprint"
    )
    counts = grouped_stats.agg(
        (F.sum("rows") - 1).alias("n_near"), F.min("first").alias("first_near_id")
    )
    keyed_rows = fingerprints.drop("n_near", "first_near_id").select(
        "fingerprint", F.struct("*").alias("row")
    )
    return join_salted(
        keyed_rows, counts, ["fingerprint"], ["row.doc_id"], "left"
    ).select("row.*", "n_near", "first_near_id")


def _find_neighbours(
    fingerprints: DataFrame, radius: int, key_blocks: int, tile_rows: int
) -> DataFrame:
    """Return rows of `fingerprint` and a `near` array. Each neighbour appears once across a fingerprint's rows."""
    if radius < 0 or not 0 < key_blocks <= FINGERPRINT_BITS - radius:
        raise ValueError(
            f"The search needs a radius of 0 or more, a key block, and at most {FINGERPRINT_BITS} blocks in all."
        )
    # Comparing blocks under a bitmask is equivalent to permuting them to the front and comparing prefixes.
    masks = [
        build_bitmask(*blocks)
        for blocks in combinations(
            split_bits(0, FINGERPRINT_BITS, radius + key_blocks), key_blocks
        )
    ]

    def is_new_neighbour(candidate: Column) -> Column:
        differing_bits = F.col("fingerprint").bitwiseXOR(candidate["fingerprint"])
        earlier_masks = F.slice(mask_array(masks), 1, F.col("table"))
        already_matched = F.exists(
            earlier_masks, lambda mask: differing_bits.bitwiseAND(mask) == 0
        )
        return F.bit_count(differing_bits).between(1, radius) & ~already_matched

    def pair_tiles(query_side: str, candidate_side: str) -> Column:
        return F.struct(
            F.col(f"{query_side}.fingerprint").alias("own"),
            F.col(candidate_side).alias("others"),
        )

    directed_pairs = F.array(pair_tiles("left", "right"), pair_tiles("right", "left"))
    return (
        bucket_tiles(fingerprints, masks, tile_rows)
        .select(
            "table",
            F.inline(
                F.slice(directed_pairs, 1, F.when(F.col("one_tile"), 1).otherwise(2))
            ),
        )
        .select("table", "others", F.explode("own").alias("fingerprint"))
        .select(
            "fingerprint",
            F.explode(F.array(F.filter("others", is_new_neighbour))).alias("near"),
        )
        .filter(F.size("near") > 0)
    )
