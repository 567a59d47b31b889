"""Predefined queries that run each operator with default settings on a full table in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.llm.decontamination import find_contamination
from classiflora.llm.expressions import to_hex64
from classiflora.llm.html_extraction import extract_main_text
from classiflora.llm.licence_scan import scan_licences
from classiflora.llm.licence_templates import default_templates
from classiflora.llm.near_duplicates import find_near_duplicates
from classiflora.llm.packing import pack_batches
from classiflora.llm.quality import fit_quality_classifier, filter_trusted_documents
from classiflora.llm.repeated_text import remove_repeats
from classiflora.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from classiflora.llm.tables import read_corpus_table
from classiflora.llm.token_counts import UnigramVocabulary, with_token_counts
from classiflora.operators.distribution import repartition_if_small

VOCABULARY_FILE = "piece_bpe_32k.model"


def default_vocabulary(tokenizer_dir: str | None = None) -> UnigramVocabulary:
    """Load the vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return UnigramVocabulary.from_sentencepiece(
        os.path.join(directory, VOCABULARY_FILE)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    with_counts = with_token_counts(
        _read_documents(spark, data_dir), default_vocabulary(tokenizer_dir)
    )
    return with_counts.select("doc_id", "lang", "source", "n_tokens")


def length_bucket_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's sequences to training batches and slots."""
    return pack_batches(token_counts(spark, data_dir, tokenizer_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of those matching known patterns.

    Spans cover the full match, so the span of an assignment starts at the variable name.
    """
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        def to_sortable_entry(secret: Column, index: Column) -> Column:
            text = F.concat_ws(
                ":", secret["kind"], secret["match_start"], secret["end"]
            )
            return F.struct(secret["match_start"], index, text.alias("text"))

        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_entry))["text"], ","
        )

    scanned = SecretScanner().scan(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(filter_by_kind(*kinds)))
        .cast("long")
        .alias("n_entropy"),
        F.array_max("secrets.entropy").alias("peak_entropy"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = find_near_duplicates(_read_documents(spark, data_dir))
    fingerprint = to_hex64(F.col("fingerprint")).alias("fingerprint")
    return components.select("doc_id", fingerprint, "component_id", "component_size")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, keeping the first occurrence, and report the removed spans."""
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).withColumns(
        {"n_removed": F.size("removed").cast("long"), "removed_chars": removed_chars}
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the trusted documents and return each document's perplexity and `keep` flag."""
    docs = _read_documents(spark, data_dir)
    classifier = fit_quality_classifier(
        filter_trusted_documents(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return classifier.classify(docs).drop("text_hash")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their positions."""
    scanned = scan_licences(_read_documents(spark, data_dir), default_templates(spark))
    return scanned.select("doc_id", "licence", "dice", "licences", "matches")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
