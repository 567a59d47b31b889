"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character, and a Viterbi pass
tracks only the best score and its piece count. Ties are broken in favour of the path with the longest last
piece, as in the SentencePiece and Hugging Face tokenizers. Scores are summed in double precision.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.llm.automaton import NO_MATCH, ROOT, Automaton
from classiflora.llm.documents import sanitize_utf8
from classiflora.operators.arrays import positions_by_value
from classiflora.session import ship_package

SPACE = "▁"

# An unknown character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_PIECES = 1 << 21
_CHARS_PER_BATCH = 1 << 21
_MIN_VECTORIZED_BATCH = 32
_MAX_VECTORIZED_BATCH = 8192


def mark_spaces(text: str) -> str:
    """Replace spaces with the `SPACE` marker, and prepend one to non-empty text."""
    return SPACE + text.replace(" ", SPACE) if text else ""


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities.

    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte. Without it,
    a run of such characters is one token. `normalise` converts text to the form used by the pieces.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True
    normalise: Callable[[str], str] = mark_spaces

    def __post_init__(self) -> None:
        if not 0 < len(self.scores) <= _MAX_PIECES:
            raise ValueError(
                f"A vocabulary is copied to every worker, and must hold 1 to {_MAX_PIECES} pieces."
            )

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load a vocabulary from a SentencePiece model file.

        A BPE model stores merge ranks instead of log probabilities. Its probabilities are estimated from
        those ranks using Zipf's law, so token counts only approximate the model's own.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
        has_byte_pieces = any(map(model.is_byte, range(len(model))))
        return cls(
            dict(zip(model.id_to_piece(ids), scores.tolist())),
            has_byte_pieces,
            model.normalize,
        )

    def count(self, texts: Iterable[str]) -> list[int]:
        """Return the number of tokens in each text."""
        batches = _batch_texts(map(self.normalise, texts), _CHARS_PER_BATCH)
        return [
            count for batch in batches for count in self._viterbi.count(batch).tolist()
        ]

    @cached_property
    def _viterbi(self) -> _CountingViterbi:
        return _CountingViterbi(self.scores, self.byte_fallback)


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of the full text (0 if null or empty). Rows are counted independently."""
    spark = docs.sparkSession
    ship_package(spark)
    # Broadcast a copy without the cached automaton, so each worker builds its own.
    broadcast_vocabulary = spark.sparkContext.broadcast(replace(vocabulary))

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_vocabulary.value.count(text.as_py() for text in texts), pa.int64()
        )

    return docs.withColumn("n_tokens", count_tokens(sanitize_utf8()))


class _CountingViterbi:
    """Counts tokens in a batch of texts, processing each distinct word once.

    The best path to a character is stored as a score, a token count, and whether it ends in a run of unknown
    characters that merge into one token. Lookback is bounded by the longest piece, so a ring buffer of paths
    handles words of any length. Pieces are tried longest first, and only a strictly higher score replaces the best.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = Automaton(list(scores))
        self._byte_fallback = byte_fallback
        self._spaces_part_words = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        # A sentinel piece represents an unknown character. It ends every match list with no single-character piece.
        self._unknown = len(scores)
        self._lengths = np.array([*map(len, scores), 1])
        self._scores = np.array(
            [*scores.values(), min(scores.values()) - _UNKNOWN_PENALTY]
        )
        longest = np.array(self._automaton.longest)
        shorter = np.array([*self._automaton.shorter, NO_MATCH])
        self._longest = np.where(longest == NO_MATCH, self._unknown, longest)
        self._shorter = np.where(
            (shorter == NO_MATCH) & (self._lengths > 1), self._unknown, shorter
        )
        self._ring = int(self._lengths.max()) + 1

    def count(self, normalised_texts: list[str]) -> np.ndarray:
        texts = pa.array(normalised_texts, pa.large_string())
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
        content = texts.buffers()[2]
        offsets = np.sort(
            np.append(
                text_offsets, self._word_starts(np.frombuffer(content, np.uint8))
            ),
            kind="stable",
        )
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), content
        ).dictionary_encode()

        counts = np.zeros(len(words.dictionary), np.int32)
        for length, indices in positions_by_value(
            pc.utf8_length(words.dictionary).to_numpy()
        ):
            for batch in np.array_split(
                indices, len(indices) // _MAX_VECTORIZED_BATCH + 1
            ):
                batch_words = words.dictionary.take(batch)
                if len(batch) < _MIN_VECTORIZED_BATCH:
                    counts[batch] = [
                        self._count_word(word) for word in batch_words.to_pylist()
                    ]
                else:
                    codes = str(batch_words.buffers()[2], "utf-8").encode("utf-32-le")
                    counts[batch] = self._count_in_lockstep(
                        np.frombuffer(codes, np.int32).reshape(len(batch), length)
                    )
        cumulative_counts = np.append(0, np.cumsum(counts[words.indices.to_numpy()]))
        return np.diff(cumulative_counts[np.searchsorted(offsets, text_offsets)])

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return the byte offset of each run of spaces, or an empty array if a piece could cross word boundaries."""
        if not self._spaces_part_words:
            return np.empty(0, np.int64)
        first, second, third = SPACE.encode()
        spaces = np.flatnonzero(content == first)
        spaces = spaces[
            (content[1:][spaces] == second) & (content[2:][spaces] == third)
        ]
        return spaces[np.diff(spaces, prepend=-4) > 3]

    def _unknown_tokens(
        self, code: np.ndarray | int, after_unknown: np.ndarray | bool
    ) -> np.ndarray | int:
        return (
            1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
            if self._byte_fallback
            else 1 - after_unknown
        )

    def _count_word(self, word: str) -> int:
        paths = deque([(0.0, 0, False)], self._ring)
        state = ROOT
        for code in map(ord, word):
            state = self._automaton.step(state, code)
            piece, best_path = self._longest.item(state), None
            while piece != NO_MATCH:
                score, count, after_unknown = paths[-self._lengths.item(piece)]
                score += self._scores.item(piece)
                if best_path is None or score > best_path[0]:
                    unknown = piece == self._unknown
                    best_path = (
                        score,
                        count
                        + (self._unknown_tokens(code, after_unknown) if unknown else 1),
                        unknown,
                    )
                piece = self._shorter.item(piece)
            paths.append(best_path)
        return paths[-1][1]

    def _count_in_lockstep(self, words: np.ndarray) -> np.ndarray:
        """Vectorized `_count_word` over the rows of a code point matrix. Each word uses one ring buffer column."""
        width = len(words)
        all_rows = np.arange(len(words))
        states = np.full(len(words), ROOT)
        path_scores, counts, in_unknown = (
            np.zeros(self._ring * width, dtype) for dtype in (float, np.int64, bool)
        )
        slots = all_rows
        for position, codes in enumerate(words.T, start=1):
            states = self._automaton.step_all(states, codes)
            slots = position % self._ring * width + all_rows
            best_pieces = self._longest[states]
            best_scores = (
                path_scores[slots - self._lengths[best_pieces] * width]
                + self._scores[best_pieces]
            )
            rows = all_rows
            pieces = self._shorter[best_pieces]
            while len(active := np.flatnonzero(pieces != NO_MATCH)):
                rows, pieces = rows[active], pieces[active]
                scores = (
                    path_scores[slots[rows] - self._lengths[pieces] * width]
                    + self._scores[pieces]
                )
                improved = np.flatnonzero(scores > best_scores[rows])
                best_scores[rows[improved]], best_pieces[rows[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = self._shorter[pieces]
            prev_slots = slots - self._lengths[best_pieces] * width
            unknown = best_pieces == self._unknown
            tokens = (
                np.where(
                    unknown, self._unknown_tokens(codes, in_unknown[prev_slots]), 1
                )
                if unknown.any()
                else 1
            )
            path_scores[slots], counts[slots], in_unknown[slots] = (
                best_scores,
                counts[prev_slots] + tokens,
                unknown,
            )
        return counts[slots]


def _batch_texts(texts: Iterable[str], chars_per_batch: int) -> Iterator[list[str]]:
    """Group consecutive texts into batches of at least `chars_per_batch` characters. The last may be smaller."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        if (size := size + len(text)) >= chars_per_batch:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
