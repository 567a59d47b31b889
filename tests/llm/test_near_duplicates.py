from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from classiflora.llm.buckets import bucket_tiles
from classiflora.llm.components import connected_components
from classiflora.llm.near_duplicates import (
    Pigeonring,
    drop_near_duplicates,
    find_near_duplicates,
)
from classiflora.llm.queries import simhash_near_duplicates
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def min_node_by_component(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return min_node_by_component(fingerprints, edges)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_pigeonring_matches_exact_hamming_distance_filter(distance):
    rng = random.Random(distance)
    ring = Pigeonring(distance)
    bit_positions = [*combinations(range(64), min(distance, 3))] + [
        rng.sample(range(64), n % 9) for n in range(20_000)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    accepted = np.zeros(len(differences), bool)
    for key_index, key_mask in enumerate(ring.keys):
        candidates = np.flatnonzero(differences & np.uint64(key_mask) == 0)
        accepted[
            candidates[
                ring.near(differences[candidates], np.full(len(candidates), key_index))
            ]
        ] = True
    assert (accepted == (np.bitwise_count(differences) <= distance)).all()


def test_tiling_skewed_bucket_yields_each_pair_exactly_once(spark, either_plan):
    tile_pairs = bucket_tiles(
        spark.range(200).toDF("fingerprint"), [1 << 63], tile_rows=16
    ).collect()
    candidate_pairs = []
    for row in tile_pairs:
        pairs = (
            combinations(row.left, 2)
            if row.one_tile
            else ((a, b) for a in row.left for b in row.right)
        )
        candidate_pairs += [
            tuple(sorted((a.fingerprint, b.fingerprint))) for a, b in pairs
        ]
    assert (
        sorted(candidate_pairs) == list(combinations(range(200), 2))
        and max(len(row.left) for row in tile_pairs) < 40
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100)] + [(999, i) for i in range(200, 400)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)] + [
        (7, 7),
        (5, 6),
    ]
    expected = min_node_by_component({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_components_match_brute_force_with_many_near_duplicates(
    spark, large_data_plans
):
    base_words = prose(1, 300).split()
    texts = [
        " ".join(base_words[:i] + [f"Edit{i}"] * (i % 9) + base_words[i + i % 9 :])
        for i in range(120)
    ]
    texts += [prose(seed, 30) for seed in range(2, 12)] + [
        None,
        "",
        " \t",
        "ÉA b",
        "Éa\x0bB",
        "éa b",
        "one\xa0word",
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    actual_rows = find_near_duplicates(
        table(spark, list(enumerate(texts))), tile_rows=8
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual_rows} == fingerprints
    assert {
        row.doc_id: row.component_id for row in actual_rows
    } == reference_connected_components(fingerprints, 3)
    assert all(row.is_first == (row.doc_id == row.component_id) for row in actual_rows)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text, a, b, c, d = prose(1, 100_000), *(
        prose(seed, 40) for seed in range(2, 6)
    )
    rows = [(1, long_text), (2, long_text + " more"), (3, a), (3, a), (4, a), (None, a)]
    rows += [(None, b), (None, c), (3, d), (5, None), (6, "")]
    actual_rows = drop_near_duplicates(
        with_clashing_columns(table(spark, rows))
    ).collect()
    assert len(actual_rows) == 6 and {row[:2] for row in actual_rows} == {
        (1, long_text),
        (3, a),
        (None, b),
        (None, c),
        (3, d),
        (5, None),
    }
    assert_clashing_columns_unchanged(actual_rows)
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_simhash_query_matches_reference_on_sample_documents(spark, data_root):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"])
        for doc in read_parquet_rows(data_root / "sf0.001", "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, 3
        ).items()
    ]
    actual_df = simhash_near_duplicates(spark, str(data_root / "sf0.001"))
    assert collect_sorted_rows(
        actual_df, "doc_id", "fingerprint", "component_id"
    ) == sorted(expected)
