"""Command-line interface: `python -m classiflora <command> --help`. Reports are printed as JSON Lines."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted
from classiflora.functions.numbers import parse_decimal
from classiflora.jobs import predict, publish, study, train, uploads
from classiflora.operators.features import label_rows
from classiflora.session import build_session
from classiflora.sources.csv_files import list_files, read_csv_folder
from classiflora.sources.sinks import (
    FORMATS,
    read_records,
    replace_table,
    require_no_path_overlap,
    write_records,
)
from classiflora.sources.tables import SCHEMAS
from classiflora.spec import FLOWERS, DatasetSpec
from classiflora.streaming.batches import read_file_stream
from classiflora.streaming.predict import predict_json_files, predict_stream
from classiflora.streaming.train import train_on_files, train_on_requests


def _read_spec(path: str) -> DatasetSpec:
    return DatasetSpec.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


_OPTIONS = {
    "input": {"required": True, "help": "file or folder to read"},
    "input_format": {"choices": FORMATS, "default": "parquet"},
    "schema": {
        "help": "columns of a JSON or CSV input, such as 'id bigint, body string'"
    },
    "dest": {"required": True, "help": "folder to write"},
    "format": {"choices": FORMATS, "default": "json", "help": "format to write"},
    "table": {"required": True, "help": "name of the catalog table"},
    "model": {"required": True, "help": "folder of model versions"},
    "spec": {
        "type": _read_spec,
        "default": FLOWERS,
        "help": "JSON file of features, label and classes",
    },
    "k": {"type": int, "default": 1, "help": "number of neighbours"},
    "request": {"default": "{}", "help": "training request, such as '{\"C\": 2}'"},
    "probe": {
        "type": float,
        "nargs": "+",
        "required": True,
        "help": "one value per feature",
    },
    "all_classes": {
        "action": "store_true",
        "help": "reply with every class, not only the first",
    },
    "tag_field": {"required": True, "help": "field to set"},
    "tag_value": {"required": True, "help": "value to set it to"},
    "time_column": {
        "default": "sent_at",
        "help": "UTC timestamp that assigns a record to its day",
    },
    "day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "day to run, as YYYY-MM-DD",
    },
    "last_day": {"type": date.fromisoformat, "help": "run every day up to this one"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "keep running at this interval, such as '10 seconds'; else stop when caught up"
    },
    "files_per_batch": {"type": int},
    "request_format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "json: one bare body per line",
    },
    "examples": {
        "required": True,
        "help": "labelled Parquet table with an id and received_at",
    },
    "id_column": {
        "default": "specimen_id",
        "help": "unique integer column of the examples",
    },
}
_RECORD_OPTIONS = ("input", "input_format", "schema")
_STREAM_OPTIONS = ("checkpoint", "interval", "files_per_batch")


def _read_input_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.schema:
        return read_records(spark, args.input, args.schema, args.input_format)
    if args.input_format != "parquet":
        raise SystemExit("JSON and CSV input need --schema.")
    return spark.read.parquet(args.input)


def _read_labelled_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read typed features and labels. CSV columns are mapped by each file's header; invalid numbers become null."""
    if args.input_format != "csv":
        return _read_input_records(spark, args)
    parsed_features = {
        name: parse_decimal(F.col(quoted(name))) for name in args.spec.features
    }
    return read_csv_folder(spark, args.input, args.spec.columns).withColumns(
        parsed_features
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate CSV records, quarantine invalid ones, and report status counts per file."""
    records = read_csv_folder(spark, args.input, args.spec.columns)
    return uploads.validate(
        records, list_files(spark, args.input), args.dest, args.spec
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a nearest-neighbour model from a folder of labelled CSV files."""
    return train.train_from_csv(spark, args.input, args.model, args.spec, args.k)


def _train_svc(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a kernel SVM from a labelled table or CSV files, using the requested penalty."""
    if args.input_format == "csv":
        train.train_csv_on_request(
            spark, args.request, args.input, args.model, args.dest, args.spec
        )
    else:
        train.train_on_request(
            args.request,
            _read_input_records(spark, args),
            args.model,
            args.dest,
            args.spec,
            probability=True,
        )
    return read_records(spark, args.dest, "accuracy double")


def _holdout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a holdout evaluation per dataset in a folder partitioned as dataset_id=<number>/file_kind=<kind>/."""
    return train.evaluate_uploads(spark, args.input, args.spec, args.k)


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile a labelled table, fit a calibrated kernel SVM and score one sample row."""
    return study.study(
        _read_labelled_input(spark, args), args.probe, args.dest, args.spec
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a table of requests (request_id and JSON body) with the latest model."""
    predict.predict(
        _read_input_records(spark, args), args.model, args.dest, args.all_classes
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a folder of labelled CSV files with the latest model."""
    require_no_path_overlap(spark, [args.input], args.dest)
    scored = predict.score_records(
        read_csv_folder(spark, args.input, args.spec.columns), args.model
    )
    write_records(scored, args.dest, args.format)


def _tag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set a field to a constant on every record."""
    publish.tag(
        _read_input_records(spark, args),
        args.dest,
        args.tag_field,
        args.tag_value,
        args.format,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tag the records for a date or date range and overwrite the matching daily partitions."""
    days = publish.day_range(args.day, args.last_day)
    publish.refresh_days(
        _read_input_records(spark, args),
        args.time_column,
        days,
        args.dest,
        args.tag_field,
        args.tag_value,
    )


def _load_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a catalog table with the input records."""
    replace_table(_read_input_records(spark, args), args.table, args.dest)


def _stream_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score request files as they arrive, picking up new model versions."""
    paths = args.model, args.dest, args.checkpoint
    if args.request_format == "parquet":
        requests = read_file_stream(
            spark, args.input, SCHEMAS["predict_requests"], args.files_per_batch
        )
        predict_stream(
            requests, *paths, args.interval, args.all_classes
        ).awaitTermination()
    elif args.all_classes:
        raise SystemExit("Replies to JSON lines hold the first class only.")
    else:
        predict_json_files(
            spark, args.input, *paths, args.interval, args.files_per_batch
        ).awaitTermination()


def _stream_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the nearest-neighbour model as Parquet files of training requests arrive; write responses to --dest."""

    def read_examples() -> DataFrame:
        df = spark.read.parquet(args.examples).withColumnRenamed(args.id_column, "id")
        return label_rows(df, args.spec, "drop").select(
            "id", "features", "label", "received_at"
        )

    requests = read_file_stream(
        spark, args.input, SCHEMAS["train_requests"], args.files_per_batch
    )
    paths = args.model, args.dest, args.checkpoint
    train_on_requests(
        requests, read_examples, *paths, args.interval, args.spec
    ).awaitTermination()


def _stream_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the nearest-neighbour model as labelled CSV files arrive; write rejected records to --dest."""
    paths = args.input, args.model, args.dest, args.checkpoint
    train_on_files(
        spark, *paths, args.interval, args.files_per_batch, args.spec
    ).awaitTermination()


_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "validate": (_validate, ("input", "dest", "spec")),
    "train": (_train, ("input", "model", "k", "spec")),
    "train-svc": (_train_svc, (*_RECORD_OPTIONS, "request", "model", "dest", "spec")),
    "holdout": (_holdout, ("input", "k", "spec")),
    "study": (_study, (*_RECORD_OPTIONS, "probe", "dest", "spec")),
    "predict": (_predict, (*_RECORD_OPTIONS, "model", "dest", "all_classes")),
    "score": (_score, ("input", "model", "dest", "format", "spec")),
    "tag": (_tag, (*_RECORD_OPTIONS, "tag_field", "tag_value", "dest", "format")),
    "refresh": (
        _refresh,
        (
            *_RECORD_OPTIONS,
            "day",
            "last_day",
            "time_column",
            "tag_field",
            "tag_value",
            "dest",
        ),
    ),
    "load-table": (_load_table, (*_RECORD_OPTIONS, "table", "dest")),
    "stream-predict": (
        _stream_predict,
        ("input", "request_format", "model", "dest", "all_classes", *_STREAM_OPTIONS),
    ),
    "stream-retrain": (
        _stream_retrain,
        ("input", "examples", "id_column", "model", "dest", "spec", *_STREAM_OPTIONS),
    ),
    "stream-train": (
        _stream_train,
        ("input", "model", "dest", "spec", *_STREAM_OPTIONS),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="classiflora", description="Train, score and publish with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    report = args.run(SparkSession.getActiveSession() or build_session(), args)
    if report is not None:
        for (line,) in report.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)
