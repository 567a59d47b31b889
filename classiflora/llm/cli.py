"""Apply one corpus operator to a Parquet table, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from classiflora.llm.decontamination import (
    WINDOW_WORDS,
    cut_contamination,
    drop_contaminated,
)
from classiflora.llm.fingerprints import (
    HAMMING_RADIUS,
    fingerprint_documents,
    with_neighbour_counts,
)
from classiflora.llm.html_extraction import extract_main_text
from classiflora.llm.licence_scan import scan_licences
from classiflora.llm.licence_templates import default_templates, read_templates
from classiflora.llm.near_duplicates import MAX_DISTANCE, drop_near_duplicates
from classiflora.llm.packing import pack_batches
from classiflora.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    filter_trusted_documents,
)
from classiflora.llm.repeated_text import remove_repeats
from classiflora.llm.secret_scan import SecretScanner
from classiflora.llm.text_units import Units
from classiflora.llm.token_counts import UnigramVocabulary, with_token_counts
from classiflora.operators.distribution import write_scratch_table, repartition_if_small
from classiflora.session import build_session
from classiflora.sources.sinks import require_no_path_overlap, write_records

_PROTECTED_PATH_ARGS = ("input", "labels", "benchmark", "templates", "model")


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Turn pages with `page_id` and `html` into documents with their main text."""
    return (
        extract_main_text(pages)
        .drop("html", "doc_id")
        .withColumnRenamed("page_id", "doc_id")
    )


def fit_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Save a classifier that is fitted to the well-rated documents, and report its thresholds."""
    classifier = fit_quality_classifier(
        filter_trusted_documents(docs, docs.sparkSession.read.parquet(args.labels))
    )
    classifier.save(args.model)
    return classifier.thresholds


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that a saved classifier accepts."""
    return QualityClassifier.load(docs.sparkSession, args.model).filter(docs)


def deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs, max_distance=args.max_distance)


def fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fingerprint each document, and count the others near it."""
    return with_neighbour_counts(
        write_scratch_table(fingerprint_documents(docs), "prints"), args.radius
    )


def trim_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut the lines or paragraphs, and the passages, that occur earlier in the corpus."""
    return remove_repeats(docs, Units(args.block))


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that quote a benchmark, or only cut the quotations."""
    remove = cut_contamination if args.cut else drop_contaminated
    return remove(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window_words
    )


def redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask credentials."""
    return SecretScanner().redact(docs)


def licences(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the licences that each document states."""
    spark = docs.sparkSession
    return scan_licences(
        docs,
        (
            read_templates(spark, args.templates)
            if args.templates
            else default_templates(spark)
        ),
    )


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's `n_tokens`."""
    return with_token_counts(
        docs, UnigramVocabulary.from_sentencepiece(args.vocabulary)
    )


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Plan training batches for documents that have `n_tokens`."""
    return pack_batches(
        docs, max_length=args.max_length, token_budget=args.token_budget
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    # A result that is read back from scratch space no longer tells the sink where it came from.
    require_no_path_overlap(
        spark, filter(None, map(vars(args).get, _PROTECTED_PATH_ARGS)), args.dest
    )
    write_records(
        args.apply(repartition_if_small(spark.read.parquet(args.input)), args),
        args.dest,
        "parquet",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m classiflora.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        apply: Callable[[DataFrame, Namespace], DataFrame], **paths: str
    ) -> ArgumentParser:
        own = commands.add_parser(
            apply.__name__.replace("_", "-"),
            help=apply.__doc__,
            description=apply.__doc__,
        )
        own.set_defaults(apply=apply)
        for name, meaning in {
            "input": "table to read",
            "dest": "folder for the result",
            **paths,
        }.items():
            own.add_argument(f"--{name}", required=True, help=meaning)
        return own

    command(extract)
    command(
        fit_quality,
        labels="table of doc_id, quality and toxic",
        model="folder of classifier versions",
    )
    command(filter_quality, model="folder of classifier versions")
    command(deduplicate).add_argument(
        "--max_distance", type=int, default=MAX_DISTANCE, help="in bits"
    )
    command(fingerprint).add_argument(
        "--radius", type=int, default=HAMMING_RADIUS, help="in bits"
    )
    command(trim_repeats).add_argument(
        "--block", choices=["line", "paragraph"], default="line"
    )
    decontaminating = command(decontaminate, benchmark="table of item_id and text")
    decontaminating.add_argument("--window_words", type=int, default=WINDOW_WORDS)
    decontaminating.add_argument(
        "--cut", action="store_true", help="keep the rest of each document"
    )
    command(redact)
    command(licences).add_argument(
        "--templates", help="folder with one text file per licence"
    )
    command(count_tokens, vocabulary="SentencePiece model file")
    packing = command(pack)
    packing.add_argument(
        "--max_length", type=int, required=True, help="tokens in the longest sequence"
    )
    packing.add_argument(
        "--token_budget",
        type=int,
        required=True,
        help="tokens in a batch, padding included",
    )
    return parser
