"""Split a text into units for deduplication, and remove duplicate spans from it.

A unit is a line or a paragraph, compared ignoring case and whitespace. A passage pasted into the
middle of a line does not align with these, so word windows are used as units too. Windows are selected by
content (winnowing, Schleimer et al. 2003), so every copy of a passage yields the same ones.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Span = tuple[int, int]
# Start and end in code points, a 128-bit digest of the normalised words, and a checksum of the surrounding context.
Unit = tuple[int, int, bytes | None, int | None]

_LINE_FEEDS_BETWEEN = {"line": 1, "paragraph": 2}
# Whitespace lookup by code point. There is none above U+3000, so the last entry covers all higher code points.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LINE_CONTINUATION = re.compile(r"[^\S\n]*\S")


class _WordIndex:
    """The start and end offsets of each word in a text, along with its normalised form."""

    def __init__(self, text: str):
        self._codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.starts, self.ends = _find_true_runs(
            ~_IS_SPACE.take(self._codes, mode="clip")
        )
        self.normalised = " ".join(["", *text.casefold().split(), ""]).encode()
        self._spaces = np.flatnonzero(
            np.frombuffer(self.normalised, np.uint8) == ord(" ")
        )

    def __len__(self) -> int:
        return len(self.starts)

    def content(self, start_word: int, end_word: int) -> bytes:
        return self.normalised[
            self._spaces.item(start_word) + 1 : self._spaces.item(end_word)
        ]

    def blocks(self, min_newlines: int) -> Iterable[Span]:
        """Return the word ranges separated by at least `min_newlines` newlines."""
        line_numbers = np.searchsorted(
            np.flatnonzero(self._codes == ord("\n")), self.starts
        )
        breaks = (np.flatnonzero(np.diff(line_numbers) >= min_newlines) + 1).tolist()
        return zip([0, *breaks], [*breaks, len(self)])


@dataclass(frozen=True)
class Units:
    """Splits texts into deduplication units.

    `block` is "line" or "paragraph". Every non-blank block is a unit, regardless of length. If the first
    occurrence of a passage of at least `passage_words` words is retained, every later occurrence is detected
    in full, at any position; duplicates over half that length may be detected too. Set it to None to compare
    whole blocks only. `min_chars` is the minimum length by which a removal may extend into a retained line.
    """

    block: str = "line"
    min_chars: int = 25
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.block not in _LINE_FEEDS_BETWEEN or (
            self.passage_words is not None and self.passage_words < 2
        ):
            raise ValueError(
                'block must be "line" or "paragraph", and a passage needs two words or more.'
            )

    @property
    def _width(self) -> int:
        return self.passage_words // 2 + 1

    @property
    def _reach(self) -> int:
        """The maximum number of words a passage can extend beyond its outermost winnowed window."""
        return self.passage_words - self._width

    def of(self, text: str) -> list[Unit]:
        """Return the blocks and winnowed windows of a text. Only windows have a checksum."""
        words = _WordIndex(text)
        blocks = dict.fromkeys(words.blocks(_LINE_FEEDS_BETWEEN[self.block]))
        return self._digested(words, blocks | self._winnowed(words))

    def at_borders(
        self,
        text: str,
        starts: np.ndarray,
        ends: np.ndarray,
        is_duplicate: np.ndarray,
        near_boundary: np.ndarray,
    ) -> list[Unit]:
        """Given flags for some of a text's units, return every window that may mark a shared passage's boundary.

        Known duplicate spans are also returned, as units without a digest.
        """
        if not near_boundary.any():
            return _units_without_digest(starts[is_duplicate], ends[is_duplicate])
        words = _WordIndex(text)
        start_words, end_words = np.searchsorted(words.starts, [starts, ends])
        duplicate_mask = _coverage_mask(
            start_words[is_duplicate], end_words[is_duplicate], len(words)
        )
        is_unresolved = ~sliding_window_view(duplicate_mask, self._width).all(axis=1)
        boundary_starts = end_words[near_boundary] - self._width
        in_range = _coverage_mask(
            boundary_starts - self._reach,
            boundary_starts + self._reach + 1,
            len(is_unresolved),
        )
        windows = {
            (start, start + self._width): None
            for start in np.flatnonzero(is_unresolved & in_range).tolist()
        }
        run_starts, run_ends = _find_true_runs(duplicate_mask)
        return _units_without_digest(
            words.starts[run_starts], words.ends[run_ends - 1]
        ) + self._digested(words, windows)

    def cut(self, text: str, duplicate_spans: Iterable[Span]) -> tuple[str, list[Span]]:
        """Remove sorted spans from a text, and return the remaining text and the removed spans.

        Spans separated only by whitespace are merged. Around each removal, whitespace is kept from the side
        with more newlines, or dropped if the removal is at either end of the text.
        """
        merged: list[Span] = []
        for start, end in duplicate_spans:
            if merged and not text[merged[-1][1] : start].strip():
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        removed_spans = [
            self._sparing_neighbours(text, start, end) for start, end in merged
        ]

        segments = [text[: removed_spans[0][0]]]
        for (_, start), (end, _) in zip(
            removed_spans, [*removed_spans[1:], (len(text), len(text))]
        ):
            before, after = segments.pop(), text[start:end]
            left, right = before.rstrip(), after.lstrip()
            separator = max(
                before[len(left) :],
                after[: len(after) - len(right)],
                key=lambda space: space.count("\n"),
            )
            segments += [left, separator if left and right else "", right]
        return "".join(segments), removed_spans

    def _winnowed(self, words: _WordIndex) -> dict[Span, int]:
        """Select the first and last windows, plus the minimum-hash window in every run of `passage_words` words.

        The selected windows cover the text without gaps. Each checksum includes `_reach` + 1 words of context
        on either side, so it differs between two copies of a passage at the passage's outermost windows.
        """
        if self.passage_words is None or len(words) < self.passage_words:
            return {}
        prefix_sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            np.fromiter(
                map(zlib.crc32, words.normalised.split()), np.uint64, len(words)
            ),
            out=prefix_sums[1:],
        )
        hashes = (
            prefix_sums[self._width :] - prefix_sums[: -self._width]
        ) * _ODD_MULTIPLIER
        hash_windows = sliding_window_view(hashes, self._reach + 1)
        starts = np.union1d(
            hash_windows.argmin(axis=1) + np.arange(len(hash_windows)),
            [0, len(hashes) - 1],
        )
        ends = starts + self._width
        context_bounds = np.clip(
            [starts - self._reach - 1, ends + self._reach + 1], 0, len(words)
        ).tolist()
        return dict(
            zip(
                zip(starts.tolist(), ends.tolist()),
                map(zlib.crc32, map(words.content, *context_bounds)),
            )
        )

    def _digested(
        self, words: _WordIndex, checksums: Mapping[Span, int | None]
    ) -> list[Unit]:
        units, first_occurrence_ends = [], {}
        for start_word, end_word in sorted(checksums):
            content = words.content(start_word, end_word)
            if content:
                # Trim any overlap with the first occurrence, so removing this unit leaves the retained copy intact.
                start = words.starts.item(
                    max(start_word, first_occurrence_ends.get(content, 0))
                )
                first_occurrence_ends.setdefault(content, end_word)
                digest = hashlib.blake2b(content, digest_size=16).digest()
                units.append(
                    (
                        start,
                        words.ends.item(end_word - 1),
                        digest,
                        checksums[start_word, end_word],
                    )
                )
        return units

    def _sparing_neighbours(self, text: str, start: int, end: int) -> Span:
        """Shrink a span where it would remove fewer than `min_chars` characters from a retained line.

        By chance, the line after a duplicate paragraph often starts with the same word in several copies.
        """
        head, _, rest = text[start:end].partition("\n")
        if (
            rest
            and len(head.rstrip()) < self.min_chars
            and text[text.rfind("\n", 0, start) + 1 : start].strip()
        ):
            start = end - len(rest.lstrip())
        rest, _, tail = text[start:end].rpartition("\n")
        if (
            rest
            and len(tail.lstrip()) < self.min_chars
            and _LINE_CONTINUATION.match(text, end)
        ):
            end = start + len(rest.rstrip())
        return start, end


def _find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    start_counts, end_counts = (
        np.bincount(bounds.clip(0, size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _units_without_digest(starts: np.ndarray, ends: np.ndarray) -> list[Unit]:
    return [
        (start, end, None, None) for start, end in zip(starts.tolist(), ends.tolist())
    ]
