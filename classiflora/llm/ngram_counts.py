"""Sharded n-gram counting. N-grams are shuffled in sorted, packed chunks (a few bytes per n-gram), never one per row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.llm.kneser_ney import (
    SmoothingParams,
    estimate_discounts,
    pack_ngrams,
    unpack_ngrams,
    lookup_sorted_values,
)
from classiflora.operators.arrays import positions_by_value
from classiflora.operators.distribution import (
    cached,
    group_round_robin,
    materialize_and_release_shuffle,
    task_count,
)
from classiflora.session import task_bytes

ORDERS = ("unigrams", "bigrams", "trigrams")
# Each task processes several shards sequentially to amortise its startup cost.
SHARDS_PER_TASK = 4

_BYTES_PER_TRIGRAM = 32
_MAX_PENDING_NGRAMS = 1 << 19
_NO_NGRAMS = np.empty((3, 0), np.int64)
_CHUNK_SCHEMA = "shard long, order long, ngrams binary, sender long"
_SHARD_SCHEMA = (
    "shard int, tokens long, unigrams binary, bigrams binary, trigrams binary"
)


@dataclass(frozen=True)
class ShardLayout:
    """Mapping from contexts to shards. Pivots are assigned round-robin.

    Contexts of a skewed (`crowded`) pivot are split by first symbol across its primary shard and the next `extra` shards.
    """

    shards: int
    crowded: list[int]
    extra: list[int]

    def shards_of(self, contexts: np.ndarray, base: int) -> np.ndarray:
        pivots, first_symbols = np.divmod(contexts, base)
        return (
            (pivots + first_symbols % (self.extra_of(pivots) + 1)) % self.shards
        ).astype(np.min_scalar_type(self.shards))

    def extra_of(self, pivots: np.ndarray) -> np.ndarray:
        return lookup_sorted_values(
            np.array(self.crowded, np.int64), np.array(self.extra, np.int64), pivots
        )


class _NgramChunk(NamedTuple):
    """Packed n-grams for a shard. An aggregated chunk sent by another shard contains replicas."""

    shard: int
    order: int
    ngrams: bytes
    sender: int


def sum_ngram_counts(ngrams: np.ndarray, base: int) -> np.ndarray:
    """Sort n-grams, given as rows of contexts, last symbols and counts, and sum the counts of duplicates."""
    contexts, ranks = np.unique(ngrams[0], return_inverse=True)
    unique_keys, inverse = np.unique(ranks * base + ngrams[1], return_inverse=True)
    return np.stack(
        [
            contexts[unique_keys // base],
            unique_keys % base,
            np.bincount(inverse, ngrams[2]).astype(np.int64),
        ]
    )


def count_in_shards(
    runs: DataFrame, base: int, n_languages: int
) -> tuple[DataFrame, ShardLayout, SmoothingParams]:
    """Aggregate the packed trigram counts in `ngrams` into one row per `shard`, with `tokens` and all `ORDERS`."""
    with cached(runs) as cached_runs:
        layout = _plan_shard_layout(cached_runs, base)
        n_tasks = task_count(runs.sparkSession, layout.shards // SHARDS_PER_TASK)

        def exchange(
            df: DataFrame, send: Callable, receive: Callable, label: str
        ) -> DataFrame:
            def map_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for row in _unpack_rows(batches):
                    yield from _table(send(row, layout, base)).to_batches()

            def reduce_shard(pieces: pa.Table) -> pa.Table:
                return _table(receive(pieces["shard"][0].as_py(), pieces, layout, base))

            grouped = group_round_robin(
                df.mapInArrow(map_batches, _CHUNK_SCHEMA),
                n_tasks,
                F.col("shard"),
                "shard",
            )
            return materialize_and_release_shuffle(
                grouped.applyInArrow(reduce_shard, _CHUNK_SCHEMA), label
            )

        trigrams = exchange(cached_runs, _send_trigrams, _receive_trigrams, "trigrams")
    bigrams = exchange(trigrams, _send_bigrams, _receive_bigrams, "bigrams")
    unigrams = exchange(bigrams, _send_unigrams, _receive_unigrams, "unigrams")
    pieces = unigrams.union(bigrams).union(trigrams)
    shards = group_round_robin(pieces, n_tasks, F.col("shard"), "shard").applyInArrow(
        lambda group: _shard(group, base), _SHARD_SCHEMA
    )
    return (
        materialize_and_release_shuffle(shards, "shards"),
        layout,
        _smoothing(pieces.filter("shard = sender"), base, n_languages),
    )


def _plan_shard_layout(runs: DataFrame, base: int) -> ShardLayout:
    """Plan the shards, splitting skewed pivots that would fill over half of one. These average fewer than two per shard.

    A shard may need replicas of as many bigrams and unigrams as there are symbols. It is sized for at least
    that many trigrams, so that replication grows no faster than the text.
    """

    def count_by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _unpack_rows(batches):
            yield pa.record_batch(
                list(np.unique(row["ngrams"][0] // base, return_counts=True)),
                ["pivot", "size"],
            )

    trigrams_per_shard = max(task_bytes(runs.sparkSession) // _BYTES_PER_TRIGRAM, base)
    sizes = (
        runs.mapInArrow(count_by_pivot, "pivot long, size long")
        .rollup("pivot")
        .agg(F.sum("size").alias("size"))
    )
    size_by_pivot = dict(
        sizes.filter(
            F.isnull("pivot") | (2 * F.col("size") > trigrams_per_shard)
        ).collect()
    )
    n_shards = -(-(size_by_pivot.pop(None, 0) or 0) // trigrams_per_shard)
    skewed_pivots = sorted(size_by_pivot)
    return ShardLayout(
        n_shards,
        skewed_pivots,
        [
            min((2 * size_by_pivot[pivot] - 1) // trigrams_per_shard, n_shards - 1)
            for pivot in skewed_pivots
        ],
    )


def _send_trigrams(row: dict, layout: ShardLayout, base: int) -> Iterator[_NgramChunk]:
    return _partition_by_shard(
        row["ngrams"], 3, layout.shards_of(row["ngrams"][0], base), sender=-1
    )


def _receive_trigrams(
    shard: int, pieces: pa.Table, layout: ShardLayout, base: int
) -> Iterator[_NgramChunk]:
    yield _NgramChunk(shard, 3, pack_ngrams(*_total(pieces, base)), shard)


def _send_bigrams(row: dict, layout: ShardLayout, base: int) -> Iterator[_NgramChunk]:
    """Send bigram continuation counts (distinct preceding symbols) to each pivot's primary shard for aggregation."""
    contexts, last_symbols, _ = row["ngrams"]
    bigrams = sum_ngram_counts(
        np.stack([contexts // base, last_symbols, np.ones_like(last_symbols)]), base
    )
    return _partition_by_shard(bigrams, 2, bigrams[0] % layout.shards, row["shard"])


def _receive_bigrams(
    shard: int, pieces: pa.Table, layout: ShardLayout, base: int
) -> Iterator[_NgramChunk]:
    """Aggregate the shard's bigrams and replicate those of skewed pivots to their extra shards."""
    bigrams = _total(pieces, base)
    extra_shards = layout.extra_of(bigrams[0])
    for offset in range(extra_shards.max() + 1):
        yield _NgramChunk(
            (shard + offset) % layout.shards,
            2,
            pack_ngrams(*bigrams[:, extra_shards >= offset]),
            shard,
        )


def _send_unigrams(row: dict, layout: ShardLayout, base: int) -> Iterator[_NgramChunk]:
    """Request the unigrams for both symbols of each bigram. Non-replica bigrams add 1 to their last symbol's count."""
    pivots, last_symbols, _ = row["ngrams"]
    unique_pivots = np.unique(pivots)
    continuations = np.stack(
        [
            pivots // base,
            last_symbols,
            np.full_like(last_symbols, row["shard"] == row["sender"]),
        ]
    )
    unigrams = sum_ngram_counts(
        np.hstack(
            [
                continuations,
                [*np.divmod(unique_pivots, base), np.zeros_like(unique_pivots)],
            ]
        ),
        base,
    )
    return _partition_by_shard(
        unigrams, 1, (unigrams[0] * base + unigrams[1]) % layout.shards, row["shard"]
    )


def _receive_unigrams(
    shard: int, pieces: pa.Table, layout: ShardLayout, base: int
) -> Iterator[_NgramChunk]:
    """Aggregate the shard's unigrams and replicate them to the shards that requested them."""
    unigrams = _total(pieces, base)
    yield _NgramChunk(shard, 1, pack_ngrams(*unigrams[:, unigrams[2] > 0]), shard)
    keys = unigrams[0] * base + unigrams[1]
    for row in _unpack_rows(pieces.to_batches()):
        if row["sender"] != shard:
            requested = unigrams[
                :, np.searchsorted(keys, row["ngrams"][0] * base + row["ngrams"][1])
            ]
            yield _NgramChunk(
                row["sender"], 1, pack_ngrams(*requested[:, requested[2] > 0]), shard
            )


def _shard(pieces: pa.Table, base: int) -> pa.Table:
    """Merge a shard's aggregated chunks into one row, deduplicating unigrams that were requested more than once."""
    chunks_by_order = [[_NO_NGRAMS] for _ in ORDERS]
    for row in _unpack_rows(pieces.to_batches()):
        chunks_by_order[row["order"] - 1].append(row["ngrams"])
    unigrams, bigrams, trigrams = (np.hstack(chunks_by_order.pop(0)) for _ in ORDERS)
    unigrams = unigrams[
        :, np.unique(unigrams[0] * base + unigrams[1], return_index=True)[1]
    ]
    bigrams = bigrams[:, np.argsort(bigrams[0], kind="stable")]
    packed = {
        name: [pack_ngrams(*ngrams)]
        for name, ngrams in zip(ORDERS, (unigrams, bigrams, trigrams))
    }
    return pa.table(
        {
            "shard": pieces["shard"][:1].cast(pa.int32()),
            "tokens": [trigrams[2].sum()],
            **packed,
        }
    )


def _smoothing(pieces: DataFrame, base: int, n_languages: int) -> SmoothingParams:
    """Compute the discounts and unigram totals. `pieces` must contain each n-gram exactly once."""
    partial_counts = pieces.mapInArrow(
        partial(_compute_counts_of_counts, base),
        "order long, language long, times long, n long, total long",
    )
    aggregated = partial_counts.groupBy("order", "language", "times").agg(
        F.sum("n"), F.sum("total")
    )
    counts_of_counts, totals = np.zeros((2, len(ORDERS), n_languages, 5), np.int64)
    for order, language, frequency, n, total in aggregated.collect():
        (
            counts_of_counts[order - 1, language, frequency - 1],
            totals[order - 1, language, frequency - 1],
        ) = (n, total)
    discounts = [
        estimate_discounts(order_counts[:, :4]) for order_counts in counts_of_counts
    ]
    total = totals[0].sum(axis=1)
    discounted_mass = (
        discounts[0]
        * np.column_stack(
            [counts_of_counts[0, :, :2], counts_of_counts[0, :, 2:].sum(axis=1)]
        )
    ).sum(axis=1)
    return SmoothingParams(base, total, discounted_mass / total, *discounts)


def _compute_counts_of_counts(
    base: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and sum their counts by language and frequency (`times`, capped at 5)."""
    for row in _unpack_rows(batches):
        contexts, _, counts = row["ngrams"]
        bins = contexts // base ** (row["order"] - 1) * 5 + np.minimum(counts, 5) - 1
        n = np.bincount(bins)
        total = np.bincount(bins, counts).astype(np.int64)
        nonempty_bins = np.flatnonzero(n)
        keys = {
            "order": np.full_like(nonempty_bins, row["order"]),
            "language": nonempty_bins // 5,
            "times": nonempty_bins % 5 + 1,
        }
        yield pa.record_batch(
            keys | {"n": n[nonempty_bins], "total": total[nonempty_bins]}
        )


def _partition_by_shard(
    ngrams: np.ndarray, order: int, shards: np.ndarray, sender: int
) -> Iterator[_NgramChunk]:
    return (
        _NgramChunk(shard, order, pack_ngrams(*ngrams[:, indices]), sender)
        for shard, indices in positions_by_value(shards)
    )


def _total(pieces: pa.Table, base: int) -> np.ndarray:
    """Sum n-gram counts incrementally as chunks are unpacked, so duplicates do not accumulate in memory."""
    buffer, n_pending = [_NO_NGRAMS], 0
    for row in _unpack_rows(pieces.to_batches()):
        if n_pending > max(_MAX_PENDING_NGRAMS, buffer[0].shape[1]):
            buffer = [sum_ngram_counts(np.hstack(buffer), base)]
            n_pending = 0
        buffer.append(row["ngrams"])
        n_pending += buffer[-1].shape[1]
    return sum_ngram_counts(np.hstack(buffer), base)


def _unpack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for row in (
        record.as_py() for batch in batches for record in batch.to_struct_array()
    ):
        yield row | {"ngrams": unpack_ngrams(row["ngrams"])}


def _table(pieces: Iterable[_NgramChunk]) -> pa.Table:
    schema = pa.schema(
        [
            (name, pa.binary() if name == "ngrams" else pa.int64())
            for name in _NgramChunk._fields
        ]
    )
    return pa.Table.from_pylist([chunk._asdict() for chunk in pieces], schema)
