"""Length bucketing of sequences into training batches to minimise padding."""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.operators.distribution import checkpoint
from classiflora.operators.running import with_preceding_aggregates


def pack_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents, given as `doc_id` and `n_tokens`, to training batches.

    Documents longer than `max_length` are split into several sequences rather than truncated. Each sequence
    is padded to its bucket length, and bucket lengths are chosen to minimise total padding.
    Within a bucket, sequences are shuffled by `seed` and grouped into batches of at most `token_budget`
    tokens, including padding; only the bucket's last batch may be partial.

    Returns one row per sequence: `doc_id`, `part`, `token_start`, `n_tokens`, `bucket`, `bucket_length`,
    `padding`, `batch_id` (consecutive from 0) and `slot` within the batch. A document whose token count is
    null or below 1 gets one row with 0 tokens and no bucket or batch. Duplicate rows and rows with a null
    id are packed normally. The result does not depend on partitioning.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a token budget that holds a sequence of max_length."
        )
    sequences = checkpoint(_split_into_sequences(lengths, max_length))
    nonempty = sequences.filter("n_tokens > 0")
    histogram = dict(nonempty.groupBy("n_tokens").count().collect())
    boundaries = optimal_bucket_lengths(histogram, buckets)

    bucket_counts = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_counts[bisect_left(boundaries, length)] += count
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_offsets = list(
        accumulate(
            (-(-n // batch_size) for n, batch_size in zip(bucket_counts, batch_sizes)),
            initial=0,
        )
    )

    bucketed = nonempty.withColumns(
        {
            "bucket": F.size(
                F.filter(
                    _long_array_literal(boundaries),
                    lambda boundary: boundary < F.col("n_tokens"),
                )
            ),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "part"),
        }
    )
    ranked = with_preceding_aggregates(
        bucketed,
        ["bucket"],
        ["draw", "doc_id", "part", "n_tokens"],
        rank=("sum", F.lit(1)),
    )
    length, batch_size, batch_offset = (
        _long_array_literal(values)[F.col("bucket")]
        for values in (boundaries, batch_sizes, batch_offsets)
    )
    batched = ranked.select(
        *sequences.columns,
        "bucket",
        length.alias("bucket_length"),
        (length - F.col("n_tokens")).alias("padding"),
        (batch_offset + F.call_function("div", F.col("rank"), batch_size)).alias(
            "batch_id"
        ),
        (F.col("rank") % batch_size).alias("slot"),
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` bucket lengths, in ascending order, that minimise total padding.

    `histogram` maps each length to its sequence count, which must be positive.
    """
    lengths = [0, *sorted(histogram)]
    cum_counts = list(accumulate(histogram.get(length, 0) for length in lengths))
    costs = [length * count for length, count in zip(lengths, cum_counts)]
    backpointers = [[0] * len(lengths)]
    for _ in range(min(buckets, len(histogram)) - 1):
        costs, previous_ends = _add_bucket_dp_step(costs, lengths, cum_counts)
        backpointers.append(previous_ends)

    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(lengths[end])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket_dp_step(
    costs: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """For each j, return the min and argmin over i of costs[i] + lengths[j] * (cum_counts[j] - cum_counts[i]).

    Uses the convex hull trick: each i is a line in lengths[j] with slope -cum_counts[i]. Slopes decrease and
    lengths increase, so the lower envelope can be kept in a deque and this DP step takes linear time.
    """

    def padded_cost(i: int, j: int) -> int:
        return costs[i] + lengths[j] * (cum_counts[j] - cum_counts[i])

    def is_dominated(left: int, middle: int, right: int) -> bool:
        middle_delta = costs[middle] - costs[left]
        right_delta = costs[right] - costs[left]
        return right_delta * (cum_counts[middle] - cum_counts[left]) <= middle_delta * (
            cum_counts[right] - cum_counts[left]
        )

    envelope, previous_ends = deque([0]), [0]
    for j in range(1, len(lengths)):
        while len(envelope) > 1 and padded_cost(envelope[1], j) <= padded_cost(
            envelope[0], j
        ):
            envelope.popleft()
        previous_ends.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], j):
            envelope.pop()
        envelope.append(j)
    return [padded_cost(i, j) for j, i in enumerate(previous_ends)], previous_ends


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(
        F.lit(0), F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length)
    )
    parts = lengths.select(
        "doc_id", "n_tokens", F.posexplode(starts).alias("part", "token_start")
    )
    sequence_length = F.least(total_tokens - F.col("token_start"), F.lit(max_length))
    return parts.select(
        "doc_id", "part", "token_start", sequence_length.alias("n_tokens")
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<long>")
