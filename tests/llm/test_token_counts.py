from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import Unigram

from classiflora.llm.queries import token_counts
from classiflora.llm.token_counts import UnigramVocabulary, with_token_counts
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    prose,
    read_parquet_rows,
    table,
    with_clashing_columns,
)


def reference_token_counts(
    vocabulary: UnigramVocabulary, texts: list[str]
) -> list[int]:
    """Count the tokens in each full text using a Hugging Face Unigram tokenizer with the same vocabulary."""
    pieces = list(vocabulary.scores.items())
    min_score = min(vocabulary.scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", min_score)
        for byte in range(256)
        if vocabulary.byte_fallback
    ]
    model = Unigram(
        [("<unk>", min_score), *pieces, *byte_pieces], 0, vocabulary.byte_fallback
    )
    return [len(model.tokenize(vocabulary.normalise(text))) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -4.0]),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("abé 𝄞\n", max_size=25), max_size=5),
)
def test_counts_match_reference_with_tied_scores(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert vocabulary.count(texts) == reference_token_counts(vocabulary, texts)


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_reference_with_many_equal_length_words(seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices("abé", k=rng.randint(1, 4))): -float(rng.randint(1, 4))
        for _ in range(25)
    }
    vocabulary = UnigramVocabulary(
        scores | {"▁": -1.0, "▁a": -2.0}, byte_fallback=seed % 2 == 0
    )
    texts = ["".join(rng.choices("aabbé𝄞x ", k=rng.randint(0, 40))) for _ in range(500)]
    assert vocabulary.count(texts) == reference_token_counts(vocabulary, texts)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1.0, "a": -1.0, "b": -9.0, "c": -1.0, "bc": -1.0, "▁ab": -2.0}
    assert UnigramVocabulary(scores).count(["abc"]) == [3]


def test_sample_documents_match_reference(spark, data_root, vocabulary):
    docs = read_parquet_rows(data_root / "sf0.001", "documents")
    expected = reference_token_counts(vocabulary, [doc["text"] for doc in docs])
    actual = token_counts(spark, str(data_root / "sf0.001")).select(
        "doc_id", "n_tokens"
    )
    assert dict(actual.collect()) == {
        doc["doc_id"]: count for doc, count in zip(docs, expected)
    }


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "  two  spaces ")] * 2,
        (None, "a" * 3000),
        (4, prose(1, 100_000)),
    ]
    docs = with_clashing_columns(table(spark, rows)).withColumn(
        "n_tokens", F.lit("old")
    )
    actual = with_token_counts(docs, vocabulary).collect()
    assert [row.n_tokens for row in actual] == reference_token_counts(
        vocabulary, [row.text or "" for row in actual]
    )
    assert len(actual) == len(rows)
    assert_clashing_columns_unchanged(actual)
    assert with_token_counts(table(spark, []), vocabulary).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    malformed_docs = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    actual = with_token_counts(
        malformed_docs, UnigramVocabulary({"▁a": -1.0, "�": -2.0})
    )
    assert actual.select("n_tokens").first() == (2,)


def test_rejects_empty_vocabulary():
    with pytest.raises(ValueError):
        UnigramVocabulary({})
