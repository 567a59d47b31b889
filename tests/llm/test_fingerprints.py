from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from classiflora.llm.fingerprints import (
    fingerprint_documents,
    hamming_similarity,
    find_near_fingerprint_pairs,
    with_neighbour_counts,
)
from tests.llm.support import assert_native_plan, prose, table, with_clashing_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, fingerprint long"


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    shingles = [
        " ".join(words[i : i + 5]).encode() for i in range(max(len(words) - 4, 1))
    ]
    weighted_hashes = [
        (xxhash.xxh64(shingle, seed=42).intdigest(), len(shingle))
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(
            weight if digest >> bit & 1 else -weight
            for digest, weight in weighted_hashes
        )
        > 0
    )


def make_clustered_fingerprints() -> list[tuple[int, int]]:
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 5))
        for i in range(150)
    ]
    return [(doc_id, value - 2**63) for doc_id, value in enumerate(values)]


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_edge_case_fingerprints_match_reference_simhash(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two, WORDS"),
        (4, "Two, WORDS"),
        (4, "other"),
        (None, prose(1, 20_000)),
    ]
    rows.append((5, "aa bb cc dd ee ff"))
    fingerprints_df = fingerprint_documents(with_clashing_columns(table(spark, rows)))
    assert_native_plan(fingerprints_df)
    actual = [
        (row.doc_id, row.fingerprint % 2**64) for row in fingerprints_df.collect()
    ]
    assert len(actual) == 7 and set(actual) == {
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    }
    assert fingerprint_documents(table(spark, [])).isEmpty()


def test_similarity_decreases_as_more_text_changes(spark):
    shared_word_counts = {0: 400, 1: 390, 2: 200, 3: 0}
    rows = [
        (10 * i + kind, f"{prose(i, n)} {prose(99, 400 - n)}")
        for i in range(10)
        for kind, n in shared_word_counts.items()
    ]
    fingerprints_df = fingerprint_documents(table(spark, rows))
    fingerprints_df = fingerprints_df.selectExpr(
        "doc_id div 10 AS i", "doc_id % 10 AS kind", "fingerprint"
    )
    joined_df = fingerprints_df.join(
        fingerprints_df.filter("kind = 0").selectExpr("i", "fingerprint AS original"),
        "i",
    )
    means = dict(
        joined_df.groupBy("kind")
        .agg(F.avg(hamming_similarity(F.col("fingerprint"), F.col("original"))))
        .collect()
    )
    assert 1 == means[0] > means[1] > 0.85 > means[2] > 0.6 > means[3] > 0.4


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile_rows"), [(3, 3, 256), (5, 1, 8), (0, 1, 8)]
)
def test_near_pairs_match_brute_force(spark, radius, key_blocks, tile_rows):
    fingerprints = make_clustered_fingerprints()
    pairs = combinations(sorted({value for _, value in fingerprints}), 2)
    result_df = find_near_fingerprint_pairs(
        spark.createDataFrame(fingerprints, SCHEMA), radius, key_blocks, tile_rows
    )
    assert collect_sorted_rows(result_df) == [
        (a, b, hamming_distance(a, b))
        for a, b in pairs
        if hamming_distance(a, b) <= radius
    ]


def test_neighbour_counts_match_brute_force(spark, either_plan):
    fingerprints = make_clustered_fingerprints()
    neighbours = {
        doc_id: [
            other_id
            for other_id, other_value in fingerprints
            if hamming_distance(value, other_value) <= 3
        ]
        for doc_id, value in fingerprints
    }
    df = spark.createDataFrame([*fingerprints, (999, None)], SCHEMA).withColumns(
        {"row": F.lit(1), "n_near": F.lit("old")}
    )
    result_df = with_neighbour_counts(df, tile_rows=8)
    assert_native_plan(result_df)
    assert result_df.columns == [
        "doc_id",
        "fingerprint",
        "row",
        "n_near",
        "first_near_id",
    ]
    expected = [
        (doc_id, len(neighbour_ids) - 1, min(neighbour_ids))
        for doc_id, neighbour_ids in neighbours.items()
    ]
    assert collect_sorted_rows(result_df, "doc_id", "n_near", "first_near_id") == [
        *expected,
        (999, None, None),
    ]
    assert with_neighbour_counts(spark.createDataFrame([], SCHEMA)).isEmpty()
