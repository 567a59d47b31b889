"""Turn raw documents into training batches: filter by quality, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the output of the previous stage, and the directory of corpus
tables. Every stage except the last preserves its input columns.

The quality stage drops null and blank texts, unless the model does not cover their language or the corpus
has too few rated documents; deduplication then keeps one of them, which is not assigned to a batch.
Duplicate rows are reduced to one. Rows with a null id are processed like any other, and an empty table
produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.llm.decontamination import drop_contaminated
from classiflora.llm.near_duplicates import drop_near_duplicates
from classiflora.llm.packing import pack_batches
from classiflora.llm.quality import fit_quality_classifier, filter_trusted_documents
from classiflora.llm.queries import default_vocabulary
from classiflora.llm.secret_scan import SecretScanner
from classiflora.llm.tables import read_corpus_table
from classiflora.llm.token_counts import with_token_counts
from classiflora.operators.distribution import repartition_if_small
from classiflora.session import build_session, scratch_folder
from classiflora.sources.sinks import write_and_read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the trusted documents and drop documents with a low likelihood under it."""
    docs = repartition_if_small(docs)
    trusted_df = filter_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return fit_quality_classifier(trusted_df).filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`."""
    return (
        SecretScanner()
        .redact(repartition_if_small(docs))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens and pack each document's sequences into training batches."""
    return pack_batches(
        with_token_counts(repartition_if_small(docs), default_vocabulary())
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, dest: str | None = None) -> DataFrame:
    """Apply all stages to the `documents` table.

    Each stage's output is written to `<dest>/<stage>` and read back; `dest` defaults to shared scratch space.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    dest = dest or scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        df = write_and_read(stage(spark, df, sf_dir), f"{dest}/{name}", "parquet")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--dest", required=True, help="folder that gets one Parquet table per stage"
    )
    args = parser.parse_args()
    run(SparkSession.getActiveSession() or build_session(), args.input, args.dest)


if __name__ == "__main__":
    main()
