"""Language model vocabulary: a symbol per token seen at least twice in a language, and word classes for the rest."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classiflora.operators.distribution import (
    ROW_KEY,
    join_salted,
    salt_column,
    materialize_and_release_shuffle,
    with_row_key,
)
from classiflora.session import broadcast_bytes

START, REPEAT, LOWER, CAPITALISED, UPPER, NUMBER, MIXED, PUNCTUATION, FIRST_WORD = (
    range(9)
)

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_OFFSET_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of `lang`, `token` and `symbol`, of any size. Null is treated as a separate language.

    `size` is the number of symbols per language. `shared` holds each language's tokens ordered by symbol,
    or is None if the vocabulary is too large to broadcast.
    """

    words: DataFrame
    languages: dict[str | None, int]
    size: int
    shared: Broadcast[dict[str | None, pa.ChunkedArray]] | None

    @classmethod
    def of(cls, words: DataFrame) -> Vocabulary:
        spark = words.sparkSession
        word_bytes = F.octet_length("token") + _OFFSET_BYTES
        totals = (
            words.groupBy("lang")
            .agg(F.count("*").alias("words"), F.sum(word_bytes).alias("bytes"))
            .collect()
        )
        totals.sort(key=lambda row: (row.lang is None, row.lang))
        languages = {row.lang: lang_id for lang_id, row in enumerate(totals)}
        broadcast_tokens = None
        if sum(row.bytes for row in totals) <= broadcast_bytes(spark):
            table = words.select("lang", "token", "symbol").toArrow()
            lang_ids = pc.index_in(
                table["lang"], pa.array(list(languages), table["lang"].type)
            )
            parts = (
                table.filter(pc.equal(lang_ids, lang_id)).sort_by("symbol")
                for lang_id in languages.values()
            )
            broadcast_tokens = spark.sparkContext.broadcast(
                {lang: part["token"] for lang, part in zip(languages, parts)}
            )
        return cls(
            words,
            languages,
            FIRST_WORD + max((row.words for row in totals), default=0),
            broadcast_tokens,
        )

    def beside(self, docs: DataFrame) -> DataFrame:
        """Add `known`, a per-row token-to-symbol map, to rows of `lang` and `text`. It is null if `shared` is set."""
        if self.shared is not None:
            return docs.withColumn("known", F.lit(None).cast("map<string, long>"))
        keyed_docs = with_row_key(docs)
        join_key = F.struct("lang", "token").alias("word")
        tokens = keyed_docs.mapInArrow(
            _distinct_tokens, f"{ROW_KEY} long, lang string, token string"
        )
        matched = join_salted(
            tokens.select(ROW_KEY, join_key),
            self.words.select(join_key, "symbol"),
            ["word"],
            [ROW_KEY],
        )
        symbol_map = F.map_from_entries(
            F.collect_list(F.struct("word.token", "symbol"))
        ).alias("known")
        return keyed_docs.join(
            matched.groupBy(ROW_KEY).agg(symbol_map), ROW_KEY, "left"
        ).drop(ROW_KEY)


def fit_vocabulary(docs: DataFrame) -> Vocabulary:
    """Build a vocabulary by counting the tokens in rows of `lang` and `text` and assigning symbols.

    Tokens seen only once fall back to word classes, so the classes model unseen words. Frequent tokens get
    low symbols, which pack efficiently. Tokens are ranked within salted groups, so no task sorts a whole language.
    """
    partial_counts = docs.select("lang", "text").mapInArrow(
        _count_tokens, "lang string, token string, count long"
    )
    counts = (
        partial_counts.groupBy("lang", "token")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    rarity = -F.floor(F.log2("count"))
    salt = salt_column(docs.sparkSession, "token")
    group = F.struct("lang", rarity.alias("rarity"), salt.alias("salt")).alias("group")
    grouped = materialize_and_release_shuffle(counts.select(group, "token"), "tokens")
    group_offset = F.sum("count").over(
        Window.partitionBy("group.lang").orderBy("group")
    ) - F.col("count")
    offsets = (
        grouped.groupBy("group").count().select("group", group_offset.alias("before"))
    )
    ranked = grouped.withColumn(
        "rank", F.row_number().over(Window.partitionBy("group").orderBy("token"))
    )
    symbol = (FIRST_WORD + F.col("before") + F.col("rank") - 1).alias("symbol")
    return Vocabulary.of(
        materialize_and_release_shuffle(
            ranked.join(offsets, "group").select("group.lang", "token", symbol), "words"
        )
    )


def encode(text: str, symbol_map: Mapping[str, int]) -> np.ndarray:
    """Encode a text as symbols. Rare tokens (those missing from `symbol_map`) map to their word shape class.

    Classes alone would make repetitive text score as fluent. A rare token that matches either of the previous
    two tokens is therefore encoded as `REPEAT`, as is any token that completes an immediately repeated bigram.
    """
    return _encode(
        [text],
        lambda tokens: np.array(
            [symbol_map.get(token, START) for token in tokens], np.int64
        ),
    )[0]


def encode_batch(texts: Iterable[str], words: pa.ChunkedArray) -> list[np.ndarray]:
    """Batch version of `encode`. `words` holds the vocabulary tokens ordered by symbol."""

    def look_up_symbols(tokens: list[str]) -> np.ndarray:
        indices = pc.index_in(words, pa.array(tokens, words.type))
        symbols = np.full(len(tokens), START)
        symbols[indices.drop_null().to_numpy()] = FIRST_WORD + np.flatnonzero(
            indices.is_valid()
        )
        return symbols

    return _encode(texts, look_up_symbols)


def _encode(
    texts: Iterable[str], look_up_symbols: Callable[[list[str]], np.ndarray]
) -> list[np.ndarray]:
    token_to_id = defaultdict(count().__next__)
    ids_per_text = [
        np.fromiter(map(token_to_id.__getitem__, _TOKEN.findall(text)), np.int32)
        for text in texts
    ]
    tokens = list(token_to_id)
    symbols = look_up_symbols(tokens)
    rare_ids = np.flatnonzero(symbols == START)
    symbols[rare_ids] = [
        _classify_token_shape(tokens[token_id]) for token_id in rare_ids.tolist()
    ]
    return [
        _mark_repeated_tokens(symbols[token_ids], token_ids)
        for token_ids in ids_per_text
    ]


def _mark_repeated_tokens(symbols: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    is_rare = symbols < FIRST_WORD
    padded = np.concatenate([[-3, -2, -1], tokens])
    matches_lag2 = padded[2:] == padded[:-2]
    symbols[
        matches_lag2[1:] & (is_rare | matches_lag2[:-1])
        | is_rare & (padded[3:] == padded[2:-1])
    ] = REPEAT
    return symbols


def _classify_token_shape(token: str) -> int:
    if token.isalpha():
        return (
            LOWER
            if token.islower()
            else CAPITALISED if token.istitle() else UPPER if token.isupper() else MIXED
        )
    return NUMBER if token.isdigit() else MIXED if token[0].isalnum() else PUNCTUATION


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_lang = defaultdict(Counter)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts_by_lang[lang].update(_TOKEN.findall(text.as_py()))
        for lang, token_counts in counts_by_lang.items():
            yield pa.record_batch(
                {
                    "lang": pa.repeat(pa.scalar(lang, pa.string()), len(token_counts)),
                    "token": pa.array(list(token_counts), pa.string()),
                    "count": pa.array(list(token_counts.values()), pa.int64()),
                }
            )


def _distinct_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tokens = [
            pa.array(list(set(_TOKEN.findall(text.as_py()))), pa.string())
            for text in batch["text"]
        ]
        parent_rows = batch.select([ROW_KEY, "lang"]).take(
            np.repeat(np.arange(len(batch)), list(map(len, tokens)))
        )
        yield parent_rows.append_column("token", pa.concat_arrays(tokens))
