"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from classiflora.llm.queries import secret_scan
from classiflora.llm.secret_scan import CHARACTER_CLASSES, SecretScanner, peak_entropy
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    assert_native_plan,
    read_parquet_rows,
    table,
    with_clashing_columns,
)

RANDOM_KEY = "q7Zp2LmX9vRt4KcW8nYb3HsJ6dFg"
REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def find_secrets_by_pattern(
    text: str, whole: bool = False
) -> list[tuple[str, int, int]]:
    secrets = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def test_pattern_rules_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"token API_key ſecret secret = = AKIA QWERTY7 deadbeef01 𝄞".split(),
        " : ",
        '"',
        " ",
        "\n",
    ]
    docs = table(spark, [(i, "".join(rng.choices(parts, k=60))) for i in range(400)])
    scanned = SecretScanner(classes=()).scan(docs).collect()
    assert {secret.kind for row in scanned for secret in row.secrets} == {
        "assign",
        "access",
        "hex",
    }
    for row in scanned:
        assert [
            (secret.kind, secret.start, secret.end) for secret in row.secrets
        ] == find_secrets_by_pattern(row.text)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng, size = random.Random(2), characters.window
    rows = [
        (i, "".join(rng.choices(characters.alphabet[: 1 + i], k=size + i)))
        for i in range(70)
    ]
    for text, peak in (
        table(spark, rows)
        .select("text", peak_entropy(F.col("text"), characters))
        .collect()
    ):
        assert peak == pytest.approx(
            max(entropy(text[i : i + size]) for i in range(len(text) - size + 1)),
            abs=1e-6,
        )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_entropy_uses_entire_string_when_shorter_than_window(spark, characters):
    rng = random.Random(3)
    rows = [
        (size, "".join(rng.choices(characters.alphabet, k=size)))
        for size in range(1, characters.window)
    ]
    for text, peak in (
        table(spark, rows)
        .select("text", peak_entropy(F.col("text"), characters))
        .collect()
    ):
        assert peak == pytest.approx(entropy(text), abs=1e-6)


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits],
)
def test_redacts_short_keys_and_keys_with_small_alphabets(spark, alphabet):
    rng = random.Random(4)
    rows = [
        (size, "".join(rng.choices(alphabet, k=size)))
        for size in (20, 23, 24, 32)
        for _ in range(200)
    ]
    rows += [(0, RANDOM_KEY[:20]), (1, "z1" * 11), (1, "internationalisations")]
    redacted_counts = Counter(
        row.doc_id
        for row in SecretScanner().redact(table(spark, rows), "*").collect()
        if row.text == "*"
    )
    assert all(redacted_counts[size] >= 190 for size in (20, 23, 24, 32)) and (
        redacted_counts[0],
        redacted_counts[1],
    ) == (1, 0)


def test_key_matching_multiple_character_classes_is_reported_once(spark):
    (row,) = (
        SecretScanner()
        .scan(table(spark, [(1, f"{RANDOM_KEY.lower()} {RANDOM_KEY.upper()}")]))
        .collect()
    )
    assert [secret[:3] for secret in row.secrets] == [
        (0, 28, "entropy_base64"),
        (29, 57, "entropy_base64"),
    ]


def test_entropy_scan_detects_padded_key_and_respects_allow_list(spark):
    texts = {
        1: f"see {'A' * 200}{RANDOM_KEY}{'A' * 200}.",
        2: "3f2b8c1e-9d47-4a6b-b5e0-7c1d2f3a4b5c",
        3: "org/2017/the-quick-brown-fox-jumps-over-lazy-dogs",
        4: f"{RANDOM_KEY}EXAMPLE",
    }
    docs = table(spark, list(texts.items()))
    secrets_by_doc = dict(
        SecretScanner().scan(docs).select("doc_id", "secrets").collect()
    )
    assert [secret[:3] for secret in secrets_by_doc.pop(1)] == [
        (4, 432, "entropy_base64")
    ] and not any(secrets_by_doc.values())
    flagged_without_allow_list = (
        SecretScanner(allow_list=()).scan(docs).filter("size(secrets) > 0")
    )
    assert {1, 3, 4} <= {row.doc_id for row in flagged_without_allow_list.collect()}


def test_redaction_handles_edge_case_rows(spark):
    cases = [
        (None, None),
        ("", ""),
        ("nothing here", "nothing here"),
        ('𝄞 token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" é', '𝄞 token = "*" é'),
        (RANDOM_KEY, "*"),
        (RANDOM_KEY, "*"),
        ("é 0123456789abcdef " * 10_000, "é * " * 10_000),
    ]
    redacted = SecretScanner().redact(
        with_clashing_columns(table(spark, [(None, text) for text, _ in cases])), "*"
    )
    assert_native_plan(redacted)
    rows = redacted.collect()
    assert Counter(row.text for row in rows) == Counter(
        expected for _, expected in cases
    )
    assert_clashing_columns_unchanged(rows)
    assert SecretScanner().scan(table(spark, [])).isEmpty()


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    rows = [(1, f"𝄞 Token = '{'ab' * 8}'"), (2, "token=short"), (3, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: (row.spans, row.base_sha256)
        for row in secret_scan(spark, str(tmp_path)).collect()
    }
    expected = {1: "assign:2:27,hex:11:27", 2: "", 3: ""}
    assert actual == {
        doc_id: (spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected.items()
    }


def test_sample_documents_match_reference(spark, data_root):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_parquet_rows(data_root / "sf0.01", "documents")
    }
    rows = secret_scan(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        expected = find_secrets_by_pattern(texts[row.doc_id], whole=True)
        expected_spans = [":".join(map(str, secret)) for secret in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected) and set(
            expected_spans
        ) <= set(row.spans.split(","))
