"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998) for a single shard of n-gram counts.

An n-gram consists of a context and a last symbol. A context is encoded as an integer whose base is the
vocabulary size, with digits (language, middle, first) for a trigram, (language, middle) for a bigram and the
language for a unigram. Dropping a digit backs off one order. A trigram's language and middle symbol form its *pivot*.

A token's probability is its unigram probability times a context factor. The factor depends on the unigram
only if the bigram was observed, and the unigram cost is added in the trigram where the token is the pivot. A shard
can therefore score independently, given the bigrams of its pivots and the unigrams of both symbols in those bigrams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from classiflora.llm.word_classes import START

# Fallback for when a language has too few n-grams of an order to estimate its discounts.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def extract_trigrams(symbols: np.ndarray, language: int, base: int) -> np.ndarray:
    """Return a row of contexts and a row of next symbols. A trailing `START` makes the final symbol a pivot too."""
    padded = np.concatenate([[START, START], symbols, [START]])
    return np.stack([(language * base + padded[1:-1]) * base + padded[:-2], padded[2:]])


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate each language's discounts for counts of 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    frequencies = counts_of_counts.astype(float)
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = frequencies[:, :1] / (frequencies[:, :1] + 2 * frequencies[:, 1:2])
        discounts = (
            counts - (counts + 1) * scale * frequencies[:, 1:] / frequencies[:, :3]
        )
    is_valid = ((discounts > 0) & (discounts < counts)).all(axis=1, keepdims=True)
    return np.where(is_valid, discounts, _DEFAULT_DISCOUNTS)


class NgramTable:
    """Sorted n-grams of one order, with their discounted probabilities and each context's backoff weight."""

    def __init__(
        self, ngrams: np.ndarray, order: int, base: int, discounts: np.ndarray
    ):
        contexts, last_symbols, counts = ngrams
        self._contexts, context_indices = np.unique(contexts, return_inverse=True)
        self._ngrams = context_indices * base + last_symbols
        self._base = base
        applied_discounts = discounts[
            contexts // base ** (order - 1), np.minimum(counts, 3) - 1
        ]
        totals = np.bincount(context_indices, counts)
        self._shares = (counts - applied_discounts) / totals[context_indices]
        self._left_over = np.bincount(context_indices, applied_discounts) / totals

    def interpolate(
        self,
        contexts: np.ndarray,
        last_symbols: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> np.ndarray:
        """Return n-gram probabilities interpolated with those of the next lower order."""
        seen, indices = _find(self._contexts, contexts)
        discounted_probs = lookup_sorted_values(
            self._ngrams, self._shares, indices * self._base + last_symbols[seen]
        )
        probabilities = lower_order_probs.copy()
        probabilities[seen] = (
            discounted_probs + self._left_over[indices] * lower_order_probs[seen]
        )
        return probabilities


@dataclass(frozen=True)
class SmoothingParams:
    """Per-language smoothing parameters shared by all shards."""

    base: int
    unigram_totals: np.ndarray
    unigram_left_over: np.ndarray
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray


class ModelShard:
    """The model for a subset of contexts. Each order is passed as sorted rows of contexts, last symbols and counts.

    Unigrams and bigrams use continuation counts: the number of distinct symbols observed before them.
    """

    def __init__(
        self,
        unigrams: np.ndarray,
        bigrams: np.ndarray,
        trigrams: np.ndarray,
        smoothing: SmoothingParams,
    ):
        self._smoothing, base = smoothing, smoothing.base
        languages, symbols, counts = unigrams
        applied_discounts = smoothing.unigram_discounts[
            languages, np.minimum(counts, 3) - 1
        ]
        self._unigrams = languages * base + symbols
        self._shares = (counts - applied_discounts) / smoothing.unigram_totals[
            languages
        ]
        self._bigrams = NgramTable(bigrams, 2, base, smoothing.bigram_discounts)
        self._trigrams = NgramTable(trigrams, 3, base, smoothing.trigram_discounts)

    def alone(self, languages: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for symbols that are pivots of this shard or end one of its bigrams."""
        base = self._smoothing.base
        backoff = self._smoothing.unigram_left_over
        return (
            lookup_sorted_values(
                self._unigrams, self._shares, languages * base + symbols
            )
            + backoff[languages] / base
        )

    def factors(self, contexts: np.ndarray, last_symbols: np.ndarray) -> np.ndarray:
        """Return the ratio of each symbol's probability given its context to its unigram probability."""
        base = self._smoothing.base
        unigram_probs = self.alone(contexts // base**2, last_symbols)
        bigram_probs = self._bigrams.interpolate(
            contexts // base, last_symbols, unigram_probs
        )
        return (
            self._trigrams.interpolate(contexts, last_symbols, bigram_probs)
            / unigram_probs
        )


def pack(values: np.ndarray) -> bytes:
    """Serialise integers as zstd-compressed byte planes, so that small values take few bytes."""
    values, planes = values.astype("<u8"), np.zeros((8, len(values)), np.uint8)
    for byte_index in range((int(values.max(initial=0)).bit_length() + 7) // 8):
        planes[byte_index] = values.view(np.uint8)[byte_index::8]
    return planes.size.to_bytes(8, "little") + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"),
        np.uint8,
    )
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def pack_ngrams(
    contexts: np.ndarray, last_symbols: np.ndarray, values: np.ndarray
) -> bytes:
    """Serialise n-grams with one value each. Contexts must be in ascending order and are delta-encoded."""
    return pack(np.concatenate([np.diff(contexts, prepend=0), last_symbols, values]))


def unpack_ngrams(packed: bytes) -> np.ndarray:
    ngrams = unpack(packed).reshape(3, -1)
    return np.stack([np.cumsum(ngrams[0]), *ngrams[1:]])


def _find(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted `keys` and return the indices of the matches in `queries` and in `keys`."""
    key_indices = np.searchsorted(keys, queries)
    found = (
        np.flatnonzero(keys.take(key_indices, mode="clip") == queries)
        if len(keys)
        else key_indices[:0]
    )
    return found, key_indices[found]


def lookup_sorted_values(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the value for each query, or 0 if it is not in the sorted `keys`."""
    found, key_indices = _find(keys, queries)
    result = np.zeros(len(queries), values.dtype)
    result[found] = values[key_indices]
    return result
