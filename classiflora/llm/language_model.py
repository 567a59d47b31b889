"""Per-language trigram models, fitted and applied using sharded count tables.

The counts are never collected on one node. To score a corpus, each task sends its documents' trigrams
to the shards that hold their counts. The shards return partial costs, which are summed per document.
Trigrams and costs are compressed for the shuffle, and the corpus is processed in a few sequential waves,
each of which releases its shuffle files before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classiflora.llm.documents import DOCUMENT_KEY, document_key_columns, sanitize_utf8
from classiflora.llm.kneser_ney import (
    ModelShard,
    SmoothingParams,
    pack,
    pack_ngrams,
    extract_trigrams,
    unpack,
    unpack_ngrams,
)
from classiflora.llm.ngram_counts import (
    ORDERS,
    SHARDS_PER_TASK,
    ShardLayout,
    sum_ngram_counts,
    count_in_shards,
)
from classiflora.llm.word_classes import (
    FIRST_WORD,
    START,
    Vocabulary,
    encode,
    encode_batch,
    fit_vocabulary,
)
from classiflora.operators.arrays import positions_by_value
from classiflora.operators.distribution import (
    estimated_bytes,
    materialize_and_release_shuffle,
    shuffle_partitions,
    task_count,
)
from classiflora.session import ship_package, task_bytes
from classiflora.sources.versions import Version

# The probability of a rare-token class is split evenly across 2**RARE_TOKEN_BITS tokens.
RARE_TOKEN_BITS = 16

# Costs are summed as fixed-point integers so that the result does not depend on summation order.
_UNITS_PER_BIT = 1 << 20
_BLOCK_BYTES = 1 << 22
_NO_SHARD = -1
_NO_TRIGRAMS = np.empty((2, 0), np.int64)

# A batch of rows without the text column, paired with each row's trigrams.
Block = tuple[pa.RecordBatch, list[np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted trigram model. `shards` holds one row of packed counts per shard.

    `loads` holds each shard's fraction of the training tokens.
    """

    vocabulary: Vocabulary
    smoothing: Broadcast[SmoothingParams]
    shards: DataFrame
    layout: ShardLayout
    loads: np.ndarray

    def perplexities(self, docs: DataFrame, waves: int = 3) -> DataFrame:
        """Return `n_tokens` and `perplexity` for each document and `lang`. Duplicate rows count once.

        A text with no tokens, or in a language unknown to the model, has 0 tokens and a null perplexity.
        Documents are scored in at most `waves` passes. More passes use less disk, but each rereads `docs`
        and the model. The result is independent of `waves`, partitioning and the number of shards.
        """
        if waves < 1:
            raise ValueError(f"waves must be positive, got {waves}.")
        text_bytes = estimated_bytes(docs)
        waves = min(waves, text_bytes // task_bytes(docs.sparkSession) + 1)
        texts = docs.select(
            *document_key_columns(),
            F.col("lang").cast("string"),
            sanitize_utf8().alias("text"),
        )
        buckets = (
            texts.filter(F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(waves)) == wave)
            for wave in range(waves)
        )
        costs = [
            materialize_and_release_shuffle(
                self._costs(df, text_bytes // waves), "costs"
            )
            for df in buckets
        ]
        bits_per_token = F.try_divide(F.sum("cost"), F.sum("n_tokens")) / _UNITS_PER_BIT
        by_document = reduce(DataFrame.union, costs).groupBy(
            *DOCUMENT_KEY, "lang", "n_tokens"
        )
        return by_document.agg(F.pow(2, bits_per_token).alias("perplexity"))

    def write(self, version: Version) -> None:
        """Write the model to an uncommitted version."""
        version.write("shards", self.shards)
        version.write("words", self.vocabulary.words)
        version.properties["language_model"] = {
            "smoothing": {
                name: np.asarray(value).tolist()
                for name, value in vars(self.smoothing.value).items()
            },
            "layout": vars(self.layout),
            "loads": self.loads.tolist(),
        }

    @classmethod
    def read(cls, version: Version) -> LanguageModel:
        ship_package(version.spark)
        metadata = version.properties["language_model"]
        broadcast = version.spark.sparkContext.broadcast
        if "layout" not in metadata:
            raise ValueError(
                "This model was saved with its most frequent words only; fit it again."
            )
        vocabulary = Vocabulary.of(version.read("words"))
        params = {
            name: np.array(value) for name, value in metadata["smoothing"].items()
        }
        smoothing = SmoothingParams(**params | {"base": vocabulary.size})
        layout = ShardLayout(**metadata["layout"])
        loads = np.array(metadata["loads"])
        return cls(
            vocabulary, broadcast(smoothing), version.read("shards"), layout, loads
        )

    def _costs(self, texts: DataFrame, text_bytes: int) -> DataFrame:
        """Score each row, replacing `text` with `n_tokens` and `cost`."""
        spark = texts.sparkSession
        encoder = _make_block_encoder(self.vocabulary)
        smoothing = self.smoothing
        layout = self.layout
        num_tasks = task_count(
            spark, min(text_bytes // task_bytes(spark), shuffle_partitions(spark))
        )
        # Documents are identified by their index in a block. Sorting keeps blocks deterministic across task retries.
        sorted_texts = self.vocabulary.beside(texts).sortWithinPartitions(
            "lang", *DOCUMENT_KEY
        )
        requests = sorted_texts.withColumn(
            "place", F.monotonically_increasing_id()
        ).mapInArrow(
            lambda batches: _build_shard_requests(
                encoder(batches), layout, smoothing.value.base
            ),
            "shard int, block long, trigrams binary, documents binary",
        )
        responses = self._beside_counts(requests, num_tasks).mapInArrow(
            lambda batches: _compute_partial_costs(batches, smoothing.value),
            "block long, documents binary, costs binary",
        )
        by_block = responses.repartition(num_tasks, "block").sortWithinPartitions(
            "block", F.isnull("documents")
        )
        schema = (
            StructType(texts.drop("text").schema.fields[:])
            .add("n_tokens", "long")
            .add("cost", "long")
        )
        return by_block.mapInArrow(_sum_partial_costs, schema)

    def _beside_counts(self, requests: DataFrame, num_tasks: int) -> DataFrame:
        """Co-partition requests and counts, so a task gets a few shard rows, each followed by its requests.

        Each shard is replicated in proportion to its share of the text, to avoid skew from frequent
        words. The replica is chosen by input partition ID, so a retried task routes each document to
        the same replica.
        """
        loads = np.maximum(np.append(0, self.loads), 1 / (len(self.loads) + 1))
        replicas = np.ceil(num_tasks * loads).astype(np.int32)
        num_replicas, first_task = (
            F.lit(values)[F.col("shard") - _NO_SHARD]
            for values in (replicas, np.cumsum(replicas) - replicas)
        )
        counts = self.shards.withColumn(
            "task", F.explode(F.sequence(first_task, first_task + num_replicas - 1))
        )
        routed_requests = requests.withColumn(
            "task", first_task + F.spark_partition_id() % num_replicas
        )
        combined = routed_requests.unionByName(counts, allowMissingColumns=True)
        partitioned = combined.repartitionById(
            max(num_tasks, int(replicas.sum()) // SHARDS_PER_TASK),
            F.col("task").cast("int"),
        )
        return partitioned.sortWithinPartitions("shard", F.isnull("unigrams"))


def fit_language_model(trusted: DataFrame) -> LanguageModel:
    """Fit a trigram model on rows of `lang` and `text`. Null texts are ignored, and rows are not deduplicated.

    Every token that occurs at least twice in a language gets its own symbol. Only singletons and unseen
    tokens are mapped to word-shape classes.
    """
    spark = trusted.sparkSession
    ship_package(spark)
    texts = trusted.select(F.col("lang").cast("string"), sanitize_utf8().alias("text"))
    vocabulary = fit_vocabulary(texts)
    base = vocabulary.size
    num_languages = len(vocabulary.languages)
    encoder = _make_block_encoder(vocabulary)
    if num_languages * base**2 >= 1 << 63:
        raise ValueError(
            "Contexts of so many languages and words do not fit in 64 bits."
        )

    partial_counts = vocabulary.beside(texts).mapInArrow(
        lambda batches: _count_trigrams(encoder(batches), base), "ngrams binary"
    )
    shards, layout, smoothing = count_in_shards(partial_counts, base, num_languages)
    token_counts = np.zeros(layout.shards)
    for shard, count in shards.select("shard", "tokens").collect():
        token_counts[shard] = count
    smoothing_bc = spark.sparkContext.broadcast(smoothing)
    return LanguageModel(
        vocabulary,
        smoothing_bc,
        shards.drop("tokens"),
        layout,
        token_counts / max(token_counts.sum(), 1),
    )


def _make_block_encoder(
    vocabulary: Vocabulary,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]:
    """Return a picklable function that workers can use to apply `_blocks` to rows from `vocabulary.beside`."""
    return partial(_blocks, vocabulary.shared, vocabulary.languages, vocabulary.size)


def _blocks(
    shared: Broadcast | None,
    languages: dict[str | None, int],
    base: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Block]:
    """Split batches into blocks of bounded size and extract each row's trigrams."""
    for batch in batches:
        for _, row_indices in positions_by_value(
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _BLOCK_BYTES
        ):
            rows = batch.slice(row_indices[0], len(row_indices))
            row_trigrams = [_NO_TRIGRAMS] * len(row_indices)
            texts, known_words, row_languages = (
                rows["text"],
                rows["known"],
                rows["lang"].to_pylist(),
            )
            for language in languages.keys() & row_languages:
                indices = [
                    i
                    for i, row_language in enumerate(row_languages)
                    if row_language == language
                ]
                if shared:
                    encoded = encode_batch(
                        (texts[i].as_py() for i in indices), shared.value[language]
                    )
                else:
                    encoded = (
                        encode(texts[i].as_py(), dict(known_words[i].as_py() or ()))
                        for i in indices
                    )
                for i, symbols in zip(indices, encoded):
                    if len(symbols):
                        row_trigrams[i] = extract_trigrams(
                            symbols, languages[language], base
                        )
            yield rows.drop_columns(["text", "known"]), row_trigrams


def _count_trigrams(blocks: Iterator[Block], base: int) -> Iterator[pa.RecordBatch]:
    for _, row_trigrams in blocks:
        contexts, last_symbols = np.hstack(
            [trigrams[:, :-1] for trigrams in row_trigrams]
        )
        if len(last_symbols):
            counts = sum_ngram_counts(
                np.stack([contexts, last_symbols, np.ones_like(last_symbols)]), base
            )
            yield pa.record_batch({"ngrams": [pack_ngrams(*counts)]})


def _build_shard_requests(
    blocks: Iterator[Block], layout: ShardLayout, base: int
) -> Iterator[pa.RecordBatch]:
    """For each block, emit a document metadata row and one row per shard of trigrams tagged by document index."""
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "block": pa.int64(),
            "trigrams": pa.binary(),
            "documents": pa.binary(),
        }
    )
    for rows, row_trigrams in blocks:
        sizes = np.array([trigrams.shape[1] for trigrams in row_trigrams], np.int64)
        block_id = rows["place"][0].as_py()
        documents = rows.drop_columns("place").append_column(
            "n_tokens", pa.array(np.maximum(sizes - 1, 0))
        )
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), documents.schema
        ) as writer:
            writer.write(documents)
        requests = [
            {
                "shard": _NO_SHARD,
                "block": block_id,
                "documents": sink.getvalue().to_pybytes(),
            }
        ]
        (contexts, last_symbols), doc_indices = np.hstack(row_trigrams), np.repeat(
            np.arange(len(rows), dtype=np.int32), sizes
        )
        for shard, indices in positions_by_value(layout.shards_of(contexts, base)):
            indices = indices[np.argsort(contexts[indices])]
            packed = pack_ngrams(
                contexts[indices], last_symbols[indices], doc_indices[indices]
            )
            requests.append({"shard": shard, "block": block_id, "trigrams": packed})
        yield pa.RecordBatch.from_pylist(requests, schema)


def _compute_partial_costs(
    batches: Iterator[pa.RecordBatch], smoothing: SmoothingParams
) -> Iterator[pa.RecordBatch]:
    """Score each request against the shard counts that precede it, holding one shard in memory at a time."""
    schema = pa.schema(
        {"block": pa.int64(), "documents": pa.binary(), "costs": pa.binary()}
    )
    shard, loaded_shard_id = None, _NO_SHARD
    for batch in batches:
        responses = []
        for row in (record.as_py() for record in batch.to_struct_array()):
            if row["unigrams"] is not None:
                shard = ModelShard(
                    *(unpack_ngrams(row[name]) for name in ORDERS), smoothing
                )
                loaded_shard_id = row["shard"]
            elif row["documents"] is not None:
                responses.append(row)
            else:
                if row["shard"] != loaded_shard_id:
                    # A shard that was assigned no n-grams has no counts row.
                    shard = ModelShard(*np.empty((3, 3, 0), np.int64), smoothing)
                    loaded_shard_id = row["shard"]
                responses.append(
                    {
                        "block": row["block"],
                        "costs": _score_shard_request(
                            shard, row["trigrams"], smoothing.base
                        ),
                    }
                )
        yield pa.RecordBatch.from_pylist(responses, schema)


def _score_shard_request(shard: ModelShard, trigrams: bytes, base: int) -> bytes:
    """Return a request's partial costs, packed as delta-encoded document indices followed by their costs."""
    contexts, last_symbols, doc_indices = unpack_ngrams(trigrams)
    languages, middle_symbols = np.divmod(contexts // base, base)
    unigram_bits = (middle_symbols < FIRST_WORD) * RARE_TOKEN_BITS - np.log2(
        shard.alone(languages, middle_symbols)
    )
    bits = (middle_symbols != START) * unigram_bits - (last_symbols != START) * np.log2(
        shard.factors(contexts, last_symbols)
    )
    costs = np.bincount(doc_indices, np.rint(bits * _UNITS_PER_BIT)).astype(np.int64)
    nonzero_indices = np.flatnonzero(costs)
    return pack(
        np.concatenate([np.diff(nonzero_indices, prepend=0), costs[nonzero_indices]])
    )


def _sum_partial_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum partial costs per document. Each block's metadata row must precede its cost rows."""
    rows = (record.as_py() for batch in batches for record in batch.to_struct_array())
    for _, responses in groupby(rows, lambda row: row["block"]):
        documents = pa.ipc.open_stream(next(responses)["documents"]).read_next_batch()
        total_costs = np.zeros(len(documents), np.int64)
        for response in responses:
            index_deltas, costs = unpack(response["costs"]).reshape(2, -1)
            total_costs[np.cumsum(index_deltas)] += costs
        yield documents.append_column("cost", pa.array(total_costs))
