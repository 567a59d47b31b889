from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from classiflora.llm.tables import read_corpus_table
from classiflora.operators.distribution import write_scratch_table
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    read_parquet_rows,
    with_clashing_columns,
)


def write_tables(source_dir, dest_dir, documents: list[dict]) -> str:
    for table_name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(source_dir / f"{table_name}.parquet"),
            dest_dir / f"{table_name}.parquet",
        )
    schema = pq.read_schema(source_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(documents, schema), dest_dir / "documents.parquet"
    )
    return str(dest_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, data_root, tmp_path, vocabulary
):
    source_dir = data_root / "sf0.001"
    docs = read_parquet_rows(source_dir, "documents")
    high_quality_ids = {
        label["doc_id"]
        for label in read_parquet_rows(source_dir, "labels")
        if label["quality"]
    }
    english_texts = [
        doc["text"]
        for doc in docs
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    ]
    words = [word for text in english_texts for word in text.split() if word.isalpha()]

    def sample_text(seed: int, n_words: int = 300) -> str:
        return " ".join(random.Random(seed).choices(words, k=n_words))

    # The spam text and the credential are fake test data.
    injected_texts = {
        1000: sample_text(1, 40_000),
        1001: "WIN!! CASH!! " * 100,
        1002: None,
        1003: sample_text(1, 40_000) + " more",
        1004: f"{sample_text(2)} {read_parquet_rows(source_dir, 'benchmark')[0]['text']} {sample_text(3)}",
        1005: f"{sample_text(4)} password = q7Zp2LmX9vRt4KcW",
        1006: sample_text(5),
    }
    rows = docs + [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in injected_texts.items()
    ]
    data_dir = write_tables(
        source_dir,
        tmp_path,
        [*rows, rows[-1], {"text": sample_text(6)}, {"doc_id": 1007}],
    )
    df = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    expected_columns = df.columns
    expected_ids = {*injected_texts, None, 1007}

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, [{1001, 1002}, {1003}, {1004}, set()], strict=True
    ):
        df = write_scratch_table(stage(spark, df, data_dir), name)
        expected_ids -= dropped_ids
        assert df.columns == expected_columns
        assert {
            row.doc_id
            for row in df.filter("doc_id >= 1000 OR doc_id IS NULL").collect()
        } == expected_ids

    retained_rows = df.collect()
    texts = {row.doc_id: row.text for row in retained_rows}
    assert (
        len(texts) == len(retained_rows)
        and texts[1000] == injected_texts[1000]
        and texts[1005].endswith("password = [REDACTED]")
    )
    assert all(row.n_chars == (row.text and len(row.text)) for row in retained_rows)
    assert_clashing_columns_unchanged(retained_rows)
    token_counts = dict(
        pack(spark, df, data_dir).groupBy("doc_id").sum("n_tokens").collect()
    )
    assert token_counts == dict(
        zip(texts, vocabulary.count(text or "" for text in texts.values()))
    )


def test_empty_corpus_produces_no_batches(spark, data_root, tmp_path, vocabulary):
    batches_df = corpus_pipeline.run(
        spark, write_tables(data_root / "sf0.001", tmp_path, [])
    )
    assert "batch_id" in batches_df.columns and batches_df.isEmpty()
