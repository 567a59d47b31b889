"""Column expressions over the segments of a text. All run in subquadratic time in the number of segments.

A span is a struct with a zero-based `start` and an exclusive `end`.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`. Inside a lambda, Spark would evaluate it per element."""
    return F.get(F.transform(F.array(value), body), 0)


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 up to but not including `count`."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def single_bit_mask(position: Column) -> Column:
    """Return a long with only the bit at `position` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def to_hex64(number: Column) -> Column:
    """Format a 64-bit long as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in extra_fields.items()),
    )


def extract_words(text: Column) -> Column:
    """Extract runs of Unicode letters and digits."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def ngrams(words: Column, n: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `n` words."""

    def build_ngrams(tokens: Column) -> Column:
        return F.transform(
            indices(F.size(tokens) - n + 1),
            lambda i: combine(*(tokens[i + k] for k in range(n))),
        )

    return let(words, build_ngrams)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass. `combine` must be associative."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = single_bit_mask(exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(indices(F.ceil(F.log2(F.size(items)))), items, scan_step)

    return let(values, scan)


def split_with_offsets(text: Column, separator: str) -> Column:
    """Split `text` into spans with a `value` field. The `separator` regex must not match the empty string."""

    def add_offsets(segments: Column) -> Column:
        leading_separators = F.array_prepend(
            F.regexp_extract_all(text, F.lit(separator), 0), ""
        )
        ends = prefix_scan(
            F.zip_with(
                leading_separators,
                segments,
                lambda sep, segment: F.length(sep) + F.length(segment),
            ),
            operator.add,
        )
        return F.zip_with(
            segments,
            ends,
            lambda segment, end: span(end - F.length(segment), end, value=segment),
        )

    return let(F.split(text, separator), add_offsets)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans. The input must be sorted by start."""

    def merge(items: Column, max_ends: Column) -> Column:
        count = F.size(items)
        group_starts = F.filter(
            indices(count),
            lambda i: F.when(i > 0, items[i]["start"] > max_ends[i - 1]).otherwise(
                True
            ),
        )
        group_ends = F.array_append(F.slice(group_starts, 2, count), count)
        merged = F.zip_with(
            group_starts,
            group_ends,
            lambda start_idx, end_idx: span(
                items[start_idx]["start"], max_ends[end_idx - 1]
            ),
        )
        return F.when(count > 0, merged).otherwise(F.array())

    def running_max_ends(items: Column) -> Column:
        return prefix_scan(F.transform(items, lambda item: item["end"]), F.greatest)

    return let(
        spans,
        lambda items: let(
            running_max_ends(items), lambda max_ends: merge(items, max_ends)
        ),
    )


def concat_replacing_spans(segments: Column, spans: Column, replacement: str) -> Column:
    """Concatenate an array of strings, substituting `replacement` for each span of elements.

    The spans must be sorted and must not overlap.
    """

    def extract_retained_text(items: Column, removed_spans: Column) -> Column:
        starts = F.array_prepend(
            F.transform(removed_spans, lambda removed: removed["end"]), 0
        )
        ends = F.array_append(
            F.transform(removed_spans, lambda removed: removed["start"]), F.size(items)
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(F.slice(items, start + 1, end - start), ""),
        )

    return F.array_join(
        let(
            segments,
            lambda items: let(
                spans, lambda removed_spans: extract_retained_text(items, removed_spans)
            ),
        ),
        replacement,
    )
