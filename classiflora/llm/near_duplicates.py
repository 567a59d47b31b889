"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Fingerprints are deduplicated before the search, and tasks emit spanning trees instead of all pairs, so
the row count grows linearly with the size of a duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.llm.buckets import (
    FINGERPRINT_BITS,
    TILE_ROWS,
    bucket_tiles,
    build_bitmask,
    split_bits,
)
from classiflora.llm.components import connected_components
from classiflora.llm.documents import (
    DOCUMENT_KEY,
    drop_documents,
    document_key_columns,
    keep_documents,
    text_or_empty,
)
from classiflora.operators.arrays import tiles
from classiflora.operators.distribution import join_salted, write_scratch_table
from classiflora.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_PARTS_PER_SEGMENT = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the component's
    smallest id), `component_size` (its row count) and `is_first`, which flags one document per component.
    Null and blank texts have fingerprint 0 and are matched normally. Null ids sort last within a component.
    `tile_rows` limits how many fingerprints are compared at once and does not affect the result.
    """
    ring = Pigeonring(max_distance)
    ship_package(docs.sparkSession)
    fingerprint = _simhash(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = write_scratch_table(
        docs.select(*document_key_columns(), fingerprint), "prints"
    )

    groups = bucket_tiles(
        doc_fingerprints.select("fingerprint").distinct(), ring.keys, tile_rows
    )
    fingerprints = F.sort_array(F.array_union("left.fingerprint", "right.fingerprint"))
    edges = groups.select("table", fingerprints.alias("fingerprints")).mapInArrow(
        ring.link, "a long, b long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    with_roots = join_salted(
        doc_fingerprints, roots, ["fingerprint"], DOCUMENT_KEY, "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    components = (
        with_roots.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    first_key = F.coalesce("first", sort_key)
    return join_salted(with_roots, components, ["root"], DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unchanged row per component: the one with the smallest id."""
    clustered = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    duplicates = write_scratch_table(
        clustered.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("count > 1 OR NOT is_first"),
        "copies",
    )
    unique_docs = drop_documents(docs, duplicates)
    duplicated_firsts = duplicates.filter("is_first")
    if duplicated_firsts.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        keep_documents(docs, duplicated_firsts).dropDuplicates(["doc_id", "text"])
    )


class Pigeonring:
    """Pigeonring filter for Hamming distance search (Qin and Xiao, 2018).

    A fingerprint is split into a ring of `max_distance + 1` segments. If two fingerprints are within
    `max_distance`, there is a segment from which every chain of consecutive segments stays within its
    proportional share of the distance. That allows no differing bits in the first segment and one in the
    second, so the first segment and all but one part of the second are equal. Those bits form the bucket
    `keys`: 28 bits at distance 3, versus 16 for a single segment. Chains are then checked per candidate pair.
    """

    def __init__(self, max_distance: int):
        n_segments = max_distance + 1
        if not 0 < n_segments <= FINGERPRINT_BITS // _PARTS_PER_SEGMENT:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // _PARTS_PER_SEGMENT - 1}."
            )
        ring = split_bits(0, FINGERPRINT_BITS, n_segments) * 2
        self._max_distance = max_distance
        self._budgets = [
            length * max_distance // n_segments for length in range(2, n_segments)
        ]
        self.keys, chains = [], []
        for start in range(n_segments):
            next_segment = ring[start + 1]
            for excluded_bits in split_bits(
                next_segment.start, next_segment.stop, _PARTS_PER_SEGMENT
            ):
                self.keys.append(
                    build_bitmask(ring[start])
                    | build_bitmask(next_segment) - build_bitmask(excluded_bits)
                )
                chains.append(
                    [
                        build_bitmask(*ring[start : start + length])
                        for length in range(2, n_segments)
                    ]
                )
        self._chains = np.array(chains, np.uint64).T

    def near(self, differences: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs that pass their table's chain filters and the full distance check."""
        candidates = np.arange(len(differences))
        for masks, budget in zip(self._chains, self._budgets):
            candidates = candidates[
                np.bitwise_count(differences[candidates] & masks[tables[candidates]])
                <= budget
            ]
        return candidates[
            np.bitwise_count(differences[candidates]) <= self._max_distance
        ]

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within each sorted group, emit edges from fingerprints to the first one in their connected component.

        Each vectorised pass compares fingerprints at a fixed offset, across all groups in the batch.
        """
        for batch in batches:
            sizes = batch["fingerprints"].value_lengths().to_numpy()
            values = batch["fingerprints"].flatten().to_numpy()
            bits = values.view(np.uint64)
            tables = np.repeat(batch["table"].to_numpy(), sizes)
            group_ends = np.repeat(np.cumsum(sizes), sizes)
            roots = np.arange(len(values))
            left = np.arange(len(values))
            for offset in range(1, sizes.max(initial=0)):
                left = left[left + offset < group_ends[left]]
                matched = left[
                    self.near(bits[left] ^ bits[left + offset], tables[left])
                ]
                _union_sets(roots, matched, matched + offset)
            has_parent = values != values[roots]
            yield pa.record_batch(
                {"a": values[has_parent], "b": values[roots[has_parent]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every index points to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _simhash(text: Column, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for tile in tiles(len(hashes), FINGERPRINT_BITS):
        bit_counts += (
            np.unpackbits(hashes[tile].view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
