"""Detect and redact credentials using known patterns and the entropy of long strings.

Everything is a column expression, so a scan needs neither a shuffle nor a Python worker.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.llm.documents import text_or_empty
from classiflora.llm.expressions import (
    indices,
    concat_replacing_spans,
    let,
    merge_spans,
    span,
    split_with_offsets,
)

# Fixed-point scale for sums of count * log2(count), so the sliding window accumulates no rounding error.
_UNITS_PER_BIT = 1 << 40


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. Capture group `group` holds the secret and must end the match."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its thresholds for entropy-based detection.

    A run of these characters is a secret if any `window` of it has at least `min_entropy` bits per character.
    A shorter run of at least `min_length` is treated as a single window, with the threshold scaled in
    proportion to the maximum entropy for its length.
    """

    kind: str
    alphabet: str
    window: int
    min_entropy: float
    min_length: int = 20


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, 12, group=2),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16),
)

# Random windows average 3.6 bits in hexadecimal, 4.2 in base64 and about 4.0 in the others.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, min_entropy=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_entropy=4.0,
    ),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=24, min_entropy=3.4
    ),
    CharacterClass(
        "entropy_lower",
        string.ascii_lowercase + string.digits,
        window=24,
        min_entropy=3.5,
    ),
    CharacterClass(
        "entropy_upper",
        string.ascii_uppercase + string.digits,
        window=24,
        min_entropy=3.5,
    ),
)

# High-entropy false positives: words, numbers and paths with no letter adjacent to a
# digit; UUIDs; placeholders; and sequential characters.
ALLOW_LIST = (
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|sample|placeholder|dummy",
    r"(?i)abcdefgh|12345678",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern and by entropy. The allow list applies only to entropy findings."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """Return findings with `start`, `end` (in code points), `kind` and, for entropy findings, `entropy`.

        Findings are sorted by start, then by kind in declaration order. Different kinds can overlap, but a
        span matched by several character classes is reported once, under the first. `match_start` is the start
        of the full match, such as the name that a secret is assigned to.
        """
        findings = [_detect_by_pattern(text, rule) for rule in self.shapes]
        if self.classes:
            entropy_findings = [
                _detect_by_entropy(text, char_class, self.allow_list)
                for char_class in self.classes
            ]
            findings.append(let(F.concat(*entropy_findings), _deduplicate_by_span))
        ranked = F.transform(
            F.concat(*findings),
            lambda secret, i: F.struct(secret["start"], i, secret.alias("secret")),
        )
        return F.sort_array(ranked)["secret"]

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a `secrets` column, empty for null or empty text. Each row is scanned in full and independently."""
        return docs.withColumn("secrets", self.spans(text_or_empty()))

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each secret with `mask`, merging overlapping spans. Preserves all rows and null texts."""
        text = F.col("text")

        def mask_secrets(secrets: Column) -> Column:
            redacted = concat_replacing_spans(
                F.split(text, ""), merge_spans(secrets), mask
            )
            return F.when(F.size(secrets) > 0, redacted).otherwise(text)

        return docs.withColumn("text", let(self.spans(text_or_empty()), mask_secrets))


def peak_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over sliding windows of a string in the class's alphabet.

    A string shorter than the window is treated as a single window. A window's entropy is
    log2(size) - sum(count * log2(count)) / size. Each step changes two counts, so the sum is
    updated incrementally from a lookup table instead of being recomputed.
    """
    size = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(size + 1)
    ]
    deltas = F.array(
        *(F.lit(higher - lower).cast("long") for lower, higher in zip(terms, terms[1:]))
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("lowest"),
        )

    def compute_max_entropy(symbols: Column) -> Column:
        effective_size = F.least(F.size(symbols), F.lit(size))

        def slide_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[position]
            outgoing = F.when(position >= size, symbols[position - size]).otherwise(-1)
            change = deltas[counts[incoming]] - F.when(
                outgoing >= 0, deltas[counts[outgoing] - 1]
            ).otherwise(0)
            total = acc["total"] + F.when(incoming == outgoing, 0).otherwise(change)
            new_counts = F.transform(
                counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            return build_state(
                new_counts,
                total,
                F.when(position >= effective_size - 1, F.least(acc["lowest"], total)),
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        min_total = F.aggregate(indices(F.size(symbols)), initial_state, slide_window)[
            "lowest"
        ]
        return (
            F.log2(effective_size)
            - F.try_divide(min_total, effective_size) / _UNITS_PER_BIT
        )

    encoded = F.transform(
        F.split(value, ""),
        lambda character: F.instr(F.lit(char_class.alphabet), character) - 1,
    )
    return F.round(let(encoded, compute_max_entropy), 6)


def _find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the span of `group` in each leftmost non-overlapping match, with its `value` and `match_start`.

    Text with no matches is scanned only once.
    """

    def locate_matches(values: Column) -> Column:
        def build_spans(segments: Column) -> Column:
            def build_span(value: Column, index: Column) -> Column:
                end = segments[index + 1]["start"]
                return span(
                    end - F.length(value),
                    end,
                    value=value,
                    match_start=segments[index]["end"],
                )

            return F.transform(values, build_span)

        return F.when(
            F.size(values) > 0, let(split_with_offsets(text, pattern), build_spans)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), group), locate_matches)


def _build_finding(match: Column, kind: str, entropy: Column) -> Column:
    details = {
        "kind": F.lit(kind),
        "entropy": entropy.cast("double"),
        "match_start": match["match_start"],
    }
    return span(match["start"], match["end"], **details)


def _deduplicate_by_span(secrets: Column) -> Column:
    def keep_first_per_span(sorted_entries: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            return ~entry["span"].eqNullSafe(F.get(sorted_entries, index - 1)["span"])

        return F.transform(
            F.sort_array(F.filter(sorted_entries, is_first)["rank"]),
            lambda rank: secrets[rank],
        )

    def build_sort_key(secret: Column, rank: Column) -> Column:
        return F.struct(
            span(secret["start"], secret["end"]).alias("span"), rank.alias("rank")
        )

    return let(F.sort_array(F.transform(secrets, build_sort_key)), keep_first_per_span)


def _detect_by_pattern(text: Column, rule: SecretPattern) -> Column:
    matches = _find_match_spans(text, rule.pattern, rule.group)
    valid_matches = F.filter(
        matches, lambda match: match["end"] - match["start"] >= rule.min_length
    )
    return F.transform(
        valid_matches, lambda match: _build_finding(match, rule.kind, F.lit(None))
    )


def _detect_by_entropy(
    text: Column, char_class: CharacterClass, allow_list: tuple[str, ...]
) -> Column:
    def has_high_entropy(secret: Column) -> Column:
        effective_size = F.least(
            secret["end"] - secret["start"], F.lit(char_class.window)
        )
        return secret["entropy"] >= F.round(
            char_class.min_entropy
            * F.log2(effective_size)
            / math.log2(char_class.window),
            6,
        )

    min_length = min(char_class.min_length, char_class.window)
    candidates = _find_match_spans(
        text, f"[{re.escape(char_class.alphabet)}]{{{min_length},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    scored = F.transform(
        candidates,
        lambda match: _build_finding(
            match, char_class.kind, peak_entropy(match["value"], char_class)
        ),
    )
    return F.filter(scored, has_high_entropy)
