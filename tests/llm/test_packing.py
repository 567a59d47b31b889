from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classiflora.llm.packing import optimal_bucket_lengths, pack_batches
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, n_tokens long"


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def brute_force_min_padding(histogram: dict[int, int], num_buckets: int) -> int:
    *shorter, longest = sorted(histogram)
    return min(
        padding(histogram, [*subset, longest])
        for subset in combinations(shorter, min(num_buckets - 1, len(shorter)))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_bucket_lengths_minimise_padding(histogram, num_buckets):
    boundaries = optimal_bucket_lengths(histogram, num_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= num_buckets
    assert padding(histogram, boundaries) == brute_force_min_padding(
        histogram, num_buckets
    )


def test_batches_preserve_all_tokens_and_respect_token_budget(spark, either_plan):
    rng = random.Random(1)
    rows = [(i, 7 if i % 3 == 0 else rng.randint(1, 50)) for i in range(400)]
    rows += [
        (400, 1000),
        (401, 9),
        (401, 9),
        (None, 5),
        (402, 0),
        (403, None),
        (404, -3),
    ]
    lengths = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    packed = pack_batches(lengths, max_length=20, buckets=3, token_budget=100)
    sequences = packed.collect()

    token_counts = Counter()
    batches = defaultdict(list)
    for sequence in sequences:
        token_counts[sequence.doc_id] += sequence.n_tokens
        batches[sequence.batch_id].append(sequence)
        assert sequence.token_start == 20 * sequence.part
    assert token_counts == {doc_id: max(count or 0, 0) for doc_id, count in rows} | {
        401: 18
    }
    assert sorted(sequence.doc_id for sequence in batches.pop(None)) == [402, 403, 404]
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        assert (
            len({sequence.bucket for sequence in batch}) == 1
            and len(batch) * batch[0].bucket_length <= 100
        )
        assert sorted(sequence.slot for sequence in batch) == list(range(len(batch)))
    assert (
        sum(len(batch) < 100 // batch[0].bucket_length for batch in batches.values())
        <= 3
    )
    histogram = Counter(
        sequence.n_tokens for sequence in sequences if sequence.n_tokens
    )
    assert sum(
        sequence.padding or 0 for sequence in sequences
    ) == brute_force_min_padding(histogram, 3)
    assert collect_sorted_rows(
        pack_batches(lengths.repartition(7), 20, 3, 100)
    ) == collect_sorted_rows(packed)


def test_handles_empty_input_and_zero_token_documents(spark):
    assert pack_batches(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert collect_sorted_rows(
        pack_batches(spark.createDataFrame([(1, 0)], SCHEMA)), "doc_id", "batch_id"
    ) == [(1, None)]


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_batches(spark.createDataFrame([], SCHEMA), max_length=100, token_budget=99)
