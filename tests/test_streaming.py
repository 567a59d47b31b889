"""Test streaming jobs across restarts, replayed batches and late-arriving rows. Malformed input is synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from classiflora.operators.neighbours.classifier import KNNClassifier
from classiflora.sources.models import ModelStore
from classiflora.sources.tables import SCHEMAS
from classiflora.sources.versions import VersionedFolder
from classiflora.spec import FLOWERS
from classiflora.streaming import monitors
from classiflora.streaming.batches import read_file_stream, read_batch_folders
from classiflora.streaming.predict import (
    predict_json_files,
    predict_stream,
    read_line_replies,
    read_replies,
)
from classiflora.streaming.train import (
    read_training_replies,
    train_on_files,
    train_on_requests,
)
from tests.support import (
    CSV_HEADER,
    make_examples_df,
    make_request_body,
    make_request_log,
    collect_sorted_rows,
    write_csv_files,
)


def append_to_input_stream(df, input_dir: Path):
    """Append the DataFrame to the input directory as one file and return a stream over that directory."""
    df.coalesce(1).write.parquet(str(input_dir), mode="append")
    return read_file_stream(
        df.sparkSession, str(input_dir), df.schema, files_per_batch=1
    )


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch's output was written."""
    last_batch_id = max(
        int(path.name) for path in Path(checkpoint, "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        Path(checkpoint, "commits", name).unlink(missing_ok=True)


def fit_two_flower_model(spark, labels=(0, 2)):
    return KNNClassifier(FLOWERS).fit(
        make_examples_df(spark, [[1] * 4, [5] * 4], labels)
    )


def test_predictions_are_unchanged_on_replay_and_new_batches_use_latest_model(
    spark, tmp_path, either_plan
):
    model_dir, dest, checkpoint = (
        f"{tmp_path}/{name}" for name in ("model", "replies", "checkpoint")
    )
    ModelStore(spark, model_dir).save(fit_two_flower_model(spark))
    assert read_replies(spark, dest).count() == 0
    stream = append_to_input_stream(
        make_request_log(spark, (1, None, make_request_body(1)), (2, None, "{")),
        tmp_path / "in",
    )
    predict_stream(stream, model_dir, dest, checkpoint).awaitTermination()

    delete_last_commit(checkpoint)
    ModelStore(spark, model_dir).save(fit_two_flower_model(spark, (1, 1)))
    VersionedFolder(spark, model_dir).begin().write(
        "examples", fit_two_flower_model(spark).examples
    )
    stream = append_to_input_stream(
        make_request_log(spark, (1, None, make_request_body(1))), tmp_path / "in"
    )
    predict_stream(stream, model_dir, dest, checkpoint).awaitTermination()
    replies = collect_sorted_rows(
        read_replies(spark, dest), "request_id", "model_version", "prediction", "reason"
    )
    assert replies == [(1, 1, 0, None), (1, 2, 1, None), (2, 1, None, "bad_json")]


def test_new_files_update_model_exactly_once(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("in", "model", "rejected", "checkpoint")]
    input_dir, model_dir, quarantine_dir, checkpoint = paths
    reordered_csv = "species,petal_width,petal_length,sepal_width,sepal_length\nIris-setosa,4.0,3,2,1\nrose,1,1,1,1\n"
    write_csv_files(
        Path(input_dir),
        first=f"{CSV_HEADER}\n1,2,3,4,Iris-setosa\n{CSV_HEADER}\n",
        second=reordered_csv,
        third=CSV_HEADER,
    )
    train_on_files(spark, *paths, files_per_batch=2).awaitTermination()

    delete_last_commit(checkpoint)
    write_csv_files(
        Path(input_dir),
        copied_from_an_archive=f"{CSV_HEADER}\n1,2,3,4,Iris-virginica\n",
    )
    os.utime(f"{input_dir}/copied_from_an_archive.csv", (1e9, 1e9))
    train_on_files(spark, *paths).awaitTermination()
    saved = ModelStore(spark, model_dir).load()
    assert (saved.version, collect_sorted_rows(saved.model.examples)) == (
        4,
        [([1, 2, 3, 4], 0, 2), ([1, 2, 3, 4], 2, 1)],
    )
    assert collect_sorted_rows(
        read_batch_folders(spark, quarantine_dir, "reason string")
    ) == [("bad_number",), ("unknown_label",)]


def test_training_and_prediction_streams_run_concurrently(spark, tmp_path):
    def submit_train_request(train_id, day):
        df = spark.createDataFrame(
            [(train_id, 1, datetime(2017, 11, day), "{}")], SCHEMAS["train_requests"]
        )
        return append_to_input_stream(df, tmp_path / "train")

    def submit_predict_request(request_id):
        return append_to_input_stream(
            make_request_log(spark, (request_id, None, make_request_body(5))),
            tmp_path / "predict",
        )

    rows = [
        (1, [1.0] * 4, 0, datetime(2017, 11, 2)),
        (2, [5.0] * 4, 2, datetime(2017, 11, 9)),
    ]
    examples_df = spark.createDataFrame(
        rows, "id long, features array<double>, label int, received_at timestamp_ntz"
    )
    model_dir = f"{tmp_path}/model"
    dest = f"{tmp_path}/replies"
    interval = "50 milliseconds"
    submit_train_request(10, day=1)
    paths = model_dir, f"{tmp_path}/trained", f"{tmp_path}/training"
    train_query = train_on_requests(
        submit_train_request(11, day=2), lambda: examples_df, *paths, interval
    )
    try:
        train_query.processAllAvailable()
        predict_query = predict_stream(
            submit_predict_request(1),
            model_dir,
            dest,
            f"{tmp_path}/answering",
            interval,
        )
        predict_query.processAllAvailable()
        for request_id, train_id, day in [(2, 12, 9), (3, 13, 5)]:
            submit_train_request(train_id, day)
            train_query.processAllAvailable()
            submit_predict_request(request_id)
            predict_query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
    replies = collect_sorted_rows(
        read_replies(spark, dest), "request_id", "model_version", "prediction"
    )
    assert replies == [(1, 1, 0), (2, 2, 2), (3, 2, 2)]
    assert ModelStore(spark, model_dir).current_notes()["train_id"] == 12


def test_every_training_request_gets_one_reply(spark, tmp_path):
    rows = [
        (2, [1.0] * 4, 0, datetime(2017, 11, 2)),
        (1, [1.0] * 4, 2, datetime(2017, 11, 9)),
    ]
    examples_df = spark.createDataFrame(
        rows, "id long, features array<double>, label int, received_at timestamp_ntz"
    )
    model_dir, dest, checkpoint = paths = [
        f"{tmp_path}/{name}" for name in ("model", "replies", "checkpoint")
    ]
    for day_by_train_id in ({10: 1, 11: 9, 12: 2}, {13: 5}):
        requests = [
            (train_id, 1, datetime(2017, 11, day), None)
            for train_id, day in day_by_train_id.items()
        ]
        stream = append_to_input_stream(
            spark.createDataFrame(requests, SCHEMAS["train_requests"]), tmp_path / "in"
        )
        train_on_requests(stream, lambda: examples_df, *paths).awaitTermination()
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(
        read_training_replies(spark, dest), "train_id", "n", "reply", "superseded_by"
    ) == [
        (10, 0, '{"accuracy":null}', 11),
        (11, 2, '{"accuracy":50.0}', None),
        (12, 1, '{"accuracy":100.0}', 11),
        (13, 1, '{"accuracy":100.0}', 11),
    ]
    assert ModelStore(spark, model_dir).load().version == 1


def test_every_json_line_gets_one_reply(spark, tmp_path):
    input_dir, model_dir, dest, checkpoint = paths = [
        f"{tmp_path}/{name}" for name in ("in", "model", "out", "checkpoint")
    ]
    ModelStore(spark, model_dir).save(fit_two_flower_model(spark))
    for files in (
        {"a": f"{make_request_body(1)}\n\n{{\n{make_request_body(5)}"},
        {"b": f"{make_request_body(1)}\n"},
    ):
        write_csv_files(Path(input_dir), **files)
        predict_json_files(spark, *paths).awaitTermination()
        delete_last_commit(checkpoint)
    replies = collect_sorted_rows(
        read_line_replies(spark, dest), "file", "line_no", "name", "value"
    )
    assert [(Path(file).stem, *rest) for file, *rest in replies] == [
        ("a", 1, "Iris-Setosa", 100.0),
        ("a", 2, None, None),
        ("a", 3, None, None),
        ("a", 4, "Iris-Setosa", 0.0),
        ("b", 1, "Iris-Setosa", 100.0),
    ]
    rejected_df = read_batch_folders(
        spark, f"{dest}/rejected", "line_no long, body string, reason string", "json"
    )
    assert collect_sorted_rows(rejected_df) == [
        (2, "", "bad_json"),
        (3, "{", "bad_json"),
    ]


def test_stream_without_files_saves_empty_model(spark, tmp_path):
    paths = (
        write_csv_files(tmp_path / "in"),
        f"{tmp_path}/model",
        f"{tmp_path}/rejected",
        f"{tmp_path}/checkpoint",
    )
    train_on_files(spark, *paths).awaitTermination()
    assert ModelStore(spark, paths[1]).load().model.examples.isEmpty()


def test_latest_models_ignore_late_and_duplicate_saves(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    checkpoint = f"{tmp_path}/checkpoint"
    time = datetime(2017, 11, 1)
    latest_save = (5, "a", None, 90.0, time, time)
    incomplete_save = (9, "a", 1.0, 99.0, time, None)
    for saves in (
        [latest_save, (1, "A", 1.0, 1.0, time, time)],
        [latest_save, incomplete_save, (3, "a", 2.0, 80.0, time, time)],
    ):
        stream = append_to_input_stream(
            spark.createDataFrame(saves, SCHEMAS["model_saves"]), tmp_path / "in"
        )
        monitors.track_latest_models(stream, table_dir, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(monitors.read_latest_models(spark, table_dir)) == [
        ("A", 1, 1.0, 1.0, time),
        ("a", 5, None, 90.0, time),
    ]


@pytest.mark.parametrize("forget_after", [None, "7 days"])
def test_hourly_counts_deduplicate_requests(spark, tmp_path, forget_after):
    table_dir = f"{tmp_path}/table"
    checkpoint = f"{tmp_path}/checkpoint"
    model = fit_two_flower_model(spark)
    duplicate = (1, "2017-11-05 10:59:59", make_request_body(1))
    late_requests = [
        (3, "2017-11-01 08:00:00", make_request_body(5)),
        (4, "2017-11-05 10:00:00", "{"),
    ]
    for requests in (
        [duplicate, duplicate, (2, None, make_request_body(1))],
        [duplicate, *late_requests],
    ):
        stream = append_to_input_stream(
            make_request_log(spark, *requests), tmp_path / "in"
        )
        monitors.track_prediction_mix(
            stream, model, table_dir, checkpoint, forget_after=forget_after
        ).awaitTermination()
        delete_last_commit(checkpoint)
    expected = [
        (datetime(2017, 11, 1, 8), 0, 0, 1, 0),
        (datetime(2017, 11, 5, 10), 1, 0, 0, 1),
    ]
    assert (
        collect_sorted_rows(monitors.read_prediction_mix(spark, table_dir)) == expected
    )


def test_late_specimens_are_aggregated_by_event_date(spark, tmp_path):
    def make_specimen(day, species):
        return (
            1,
            1,
            day and datetime(2017, 11, day),
            datetime(2017, 11, 30),
            1.0,
            1.0,
            1.0,
            1.0,
            species,
            None,
        )

    table_dir = f"{tmp_path}/table"
    checkpoint = f"{tmp_path}/checkpoint"
    model = fit_two_flower_model(spark)
    predicted_class, _, other_class = FLOWERS.classes
    for batch in (
        [(1, predicted_class), (20, predicted_class), (None, predicted_class)],
        [(1, other_class), (1, "rose")],
    ):
        df = spark.createDataFrame(
            [make_specimen(*record) for record in batch], SCHEMAS["specimens"]
        )
        monitors.track_daily_accuracy(
            append_to_input_stream(df, tmp_path / "in"), model, table_dir, checkpoint
        ).awaitTermination()
        delete_last_commit(checkpoint)
    expected = [(date(2017, 11, 1), 2, 1, 50.0), (date(2017, 11, 20), 1, 1, 100.0)]
    assert (
        collect_sorted_rows(monitors.read_daily_accuracy(spark, table_dir)) == expected
    )
