"""Tests for the batch jobs, mostly run through the CLI. Malformed records are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from classiflora.cli import main
from classiflora.jobs.predict import predict
from classiflora.jobs.publish import publish_scored_days, refresh_days, replay_schedule
from classiflora.jobs.study import study
from classiflora.jobs.train import train_on_request
from classiflora.sources.csv_files import read_csv_folder
from classiflora.sources.models import ModelStore
from classiflora.sources.tables import SCHEMAS
from classiflora.sources.versions import NoCompleteVersion
from classiflora.spec import FLOWERS, DatasetSpec
from tests.support import (
    CSV_HEADER,
    make_synthetic_flowers,
    make_request_body,
    make_request_log,
    collect_sorted_rows,
    write_csv_files,
)

FIRST = date(2017, 11, 1)
SECOND = date(2017, 11, 2)
TWO_FLOWERS_CSV = f"{CSV_HEADER}\n1,1,1,1,Iris-setosa\n5,5,5,5,Iris-virginica\n"


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command with keyword options and parses its JSON Lines output."""

    def run_command(command, *extra_args, **options):
        main(
            [
                command,
                *(f"--{name}={value}" for name, value in options.items()),
                *extra_args,
            ]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def two_days(spark):
    before_midnight = "2017-11-01 23:59:59.999999"
    midnight = "2017-11-02 00:00:00"
    return make_request_log(
        spark,
        (1, before_midnight, make_request_body(1)),
        *[(2, midnight, make_request_body(4))] * 2,
        (3, None, "{"),
    )


@pytest.fixture
def log_path(two_days, tmp_path):
    two_days.write.parquet(str(tmp_path / "log"))
    return tmp_path / "log"


def test_train_from_csv_and_predict_end_to_end(spark, run, tmp_path, log_path):
    reordered_csv = "species,petal_width,petal_length,sepal_width,sepal_length\nIris-versicolor,5.0,5,5,5\nrose,1,2,3,4\n"
    input_dir = write_csv_files(
        tmp_path / "in", first=TWO_FLOWERS_CSV, second=reordered_csv
    )
    model_path = tmp_path / "model"
    expected = {
        "n_rejected": 1,
        "n": 3,
        "n_correct": 2,
        "accuracy": 66.67,
        "reply": '{"accuracy":66.67}',
    }
    assert (
        run("train", input=input_dir, model=model_path)
        == run("train", input=input_dir, model=model_path)
        == [expected]
    )
    store = ModelStore(spark, str(model_path))
    assert collect_sorted_rows(store.load(1).model.examples) == collect_sorted_rows(
        store.load(2).model.examples
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{model_path}/rejected"), "line", "reason"
    ) == [("rose,1,2,3,4", "unknown_label")]

    run("predict", input=log_path, model=model_path, dest=tmp_path / "replies")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/replies"),
        "request_id",
        "reason",
        "prediction",
        "reply",
    ) == [
        (1, None, 0, '[{"name":"Iris-Setosa","value":100.0}]'),
        (2, None, 1, '[{"name":"Iris-Setosa","value":0.0}]'),
        (3, "bad_json", None, None),
    ]


def test_predict_uses_dataset_spec_saved_with_model(spark, run, tmp_path):
    spec = DatasetSpec(
        ("leaf_width", "age.years"), "tree.kind", ("oak", "ash"), ("Oak", "Ash")
    )
    (tmp_path / "spec.json").write_text(json.dumps(spec.to_dict()))
    input_dir = write_csv_files(
        tmp_path / "in",
        trees="age.years,tree.kind,leaf_width\n9,oak,1\n1,ash,9\n2,ash,8\n",
    )
    run(
        "train",
        input=input_dir,
        model=tmp_path / "model",
        spec=tmp_path / "spec.json",
        k=2,
    )
    requests = make_request_log(spark, (1, None, '{"age.years": 9, "leafWidth": 1}'))
    replies = predict(
        requests, f"{tmp_path}/model", f"{tmp_path}/replies", all_classes=True
    )
    assert collect_sorted_rows(replies, "reply") == [
        ('[{"name":"Oak","value":50.0},{"name":"Ash","value":50.0}]',)
    ]


def test_predicting_without_a_model_fails(two_days, tmp_path):
    with pytest.raises(NoCompleteVersion):
        predict(two_days, f"{tmp_path}/model", f"{tmp_path}/replies")


def test_predict_does_not_overwrite_input(spark, run, tmp_path, log_path, either_plan):
    run(
        "train",
        input=write_csv_files(tmp_path / "in", upload=TWO_FLOWERS_CSV),
        model=tmp_path / "model",
    )
    with pytest.raises(FileExistsError):
        run("predict", input=log_path, model=tmp_path / "model", dest=log_path)
    assert spark.read.parquet(str(log_path)).select("body").count() == 4


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_train_svc_does_not_overwrite_input(spark, run, tmp_path, file_format):
    rows = [
        (*point.tolist(), FLOWERS.classes[label])
        for point, label in zip(*make_synthetic_flowers(60, noise=0))
    ]
    table_path = str(tmp_path / "table")
    spark.createDataFrame(rows, FLOWERS.columns).write.save(
        table_path, file_format, header=True
    )
    with pytest.raises(FileExistsError):
        run(
            "train-svc",
            input=table_path,
            input_format=file_format,
            model=tmp_path / "model",
            dest=table_path,
        )
    assert spark.read.load(table_path, file_format, header=True).count() == len(rows)


def test_validate_reports_counts_for_every_file(spark, run, tmp_path):
    input_dir = write_csv_files(
        tmp_path / "in box",
        a=TWO_FLOWERS_CSV + "1,1\n5d,1,1,1,Iris-setosa\n",
        b=CSV_HEADER,
    )
    report = sorted(
        run("validate", input=input_dir, dest=tmp_path / "out"),
        key=lambda row: row["file"],
    )
    assert [list(row.values())[1:] for row in report] == [
        [4, 1, 1, 0, 2],
        [0, 0, 0, 0, 0],
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/accepted"), "petal_width", "label"
    ) == [(1.0, 0), (5.0, 2)]


def test_holdout_reports_datasets_missing_train_or_test_split(run, tmp_path):
    for dataset_id, file_kind in [(1, "train"), (1, "test"), (2, "test"), (3, "full")]:
        write_csv_files(
            tmp_path / f"dataset_id={dataset_id}" / f"file_kind={file_kind}",
            upload=TWO_FLOWERS_CSV,
        )
    report = sorted(tuple(row.values()) for row in run("holdout", input=tmp_path))
    assert report == [(1, 2, 2, 2, 100.0), (2, 0, 2, 0, 0.0), (3, 0, 0, 0, None)]


def test_train_svc_predict_and_study_end_to_end(spark, run, tmp_path, log_path):
    rows = [
        (*point.tolist(), FLOWERS.classes[label])
        for point, label in zip(*make_synthetic_flowers(300, noise=0))
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (1.0, None, 1.0, 1.0, "rose")], FLOWERS.columns
    )
    table_path = tmp_path / "table"
    labelled_df.write.parquet(str(table_path))
    with pytest.raises(ValueError, match="bad_value"):
        train_on_request(
            '{"C": 0}', labelled_df, f"{tmp_path}/model", f"{tmp_path}/reply"
        )

    (reply,) = run(
        "train-svc",
        input=table_path,
        request='{"C": "2"}',
        model=tmp_path / "model",
        dest=tmp_path / "reply",
    )
    assert reply["accuracy"] > 95
    assert ModelStore(spark, f"{tmp_path}/model").current_notes() == {"penalty": 2.0}
    run(
        "predict",
        "--all_classes",
        input=log_path,
        model=tmp_path / "model",
        dest=tmp_path / "replies",
    )
    ok_replies = (
        spark.read.parquet(f"{tmp_path}/replies").filter("status = 'ok'").collect()
    )
    assert [sum(row.percentages) for row in ok_replies] == pytest.approx(
        [100, 100], abs=0.02
    )

    (result,) = run(
        "study",
        "--probe",
        "5",
        "3.4",
        "1.5",
        "0.4",
        input=table_path,
        dest=tmp_path / "study",
    )
    assert result["n"] == 300 and result["probability"][0] > 0.9
    feature_stats, class_stats = (
        spark.read.json(f"{tmp_path}/study/{name}") for name in ("features", "classes")
    )
    assert collect_sorted_rows(feature_stats.filter("n_missing = 1"), "feature") == [
        ("sepal_width",)
    ]
    assert collect_sorted_rows(class_stats.filter("class_code = -1"), "n") == [(1,)]


def test_study_reads_input_once(spark, tmp_path):
    points, labels = make_synthetic_flowers(90)
    rows = [
        (i, *point, FLOWERS.classes[label])
        for i, (point, label) in enumerate(zip(points.tolist(), labels))
    ]
    df = spark.createDataFrame(rows, ["id", *FLOWERS.columns])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        study(df.mapInArrow(count_rows, df.schema), points[0].tolist(), str(tmp_path))
        .first()
        .n
        == 90
    )
    assert rows_read.value == 90


def test_train_svc_ignores_csv_column_order(spark, run, tmp_path):
    points, labels = make_synthetic_flowers(120)
    records = [
        FLOWERS.columns,
        *(
            [*map(str, point), FLOWERS.classes[label]]
            for point, label in zip(points, labels)
        ),
    ]
    model_terms = []
    for step in (1, -1):
        input_dir = write_csv_files(
            tmp_path / f"in{step}",
            upload="\n".join(",".join(record[::step]) for record in records),
        )
        model_path = f"{tmp_path}/model{step}"
        (reply,) = run(
            "train-svc",
            input=input_dir,
            input_format="csv",
            model=model_path,
            dest=tmp_path / "reply",
        )
        assert reply["accuracy"] > 90
        model_terms.append(
            collect_sorted_rows(
                ModelStore(spark, model_path).load().model.terms,
                "pair_id",
                "vector",
                "weight",
            )
        )
    assert model_terms[0] == model_terms[1]
    run("score", input=input_dir, model=model_path, dest=tmp_path / "scored")
    assert (
        spark.read.json(f"{tmp_path}/scored").filter("label = prediction").count() > 108
    )


def test_stream_retrain_then_predict_from_json_lines(spark, run, tmp_path):
    timestamp = datetime(2017, 11, 1)
    specimen = 1, 1, timestamp, timestamp, 1.0, 1.0, 1.0, 1.0, "Iris-setosa", None
    for name, row in {
        "specimens": specimen,
        "train_requests": (7, 1, timestamp, "{}"),
    }.items():
        spark.createDataFrame([row], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    model_path, requests_path, examples_path = (
        tmp_path / name for name in ("model", "train_requests", "specimens")
    )
    train_options, predict_options = (
        {"dest": tmp_path / name, "checkpoint": tmp_path / f"{name}-state"}
        for name in "ab"
    )
    run(
        "stream-retrain",
        input=requests_path,
        examples=examples_path,
        model=model_path,
        **train_options,
    )
    bodies_dir = write_csv_files(tmp_path / "bodies", first=make_request_body(2))
    run(
        "stream-predict",
        input=bodies_dir,
        request_format="json",
        model=model_path,
        **predict_options,
    )
    assert collect_sorted_rows(
        spark.read.json(f"{predict_options['dest']}/replies/*"), "line_no", "value"
    ) == [(1, 100.0)]


def test_streaming_commands_train_predict_and_publish(spark, run, tmp_path, log_path):
    input_dir = write_csv_files(tmp_path / "in", upload=TWO_FLOWERS_CSV)
    model_path = tmp_path / "model"
    replies_path = tmp_path / "replies"
    run(
        "stream-train",
        input=input_dir,
        model=model_path,
        dest=tmp_path / "rejected",
        checkpoint=tmp_path / "training",
    )
    run(
        "stream-predict",
        input=log_path,
        model=model_path,
        dest=replies_path,
        checkpoint=tmp_path / "answering",
    )
    run(
        "load-table",
        input=f"{replies_path}/*",
        table="published_replies",
        dest=tmp_path / "table",
    )
    assert collect_sorted_rows(
        spark.table("published_replies"), "request_id", "prediction"
    ) == [(1, 0), (2, 2), (2, 2), (3, None)]


def test_tag_rerun_overwrites_previous_output(run, tmp_path, log_path):
    for value in ("old", "new"):
        run(
            "tag",
            input=log_path,
            tag_field="stage",
            tag_value=value,
            dest=tmp_path / "out",
        )
    lines = [
        line
        for path in (tmp_path / "out").glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["stage"] for line in lines] == ["new"] * 4


def test_daily_partitions_are_overwritten_independently(
    spark, run, tmp_path, two_days, log_path
):
    dest = f"{tmp_path}/daily"
    run(
        "refresh",
        input=log_path,
        day=FIRST,
        last_day=SECOND,
        tag_field="tag",
        tag_value="old",
        dest=dest,
    )
    failing_df = two_days.filter("assert_true(request_id < 2, 'lost input') IS NULL")
    with pytest.raises(Exception, match="lost input"):
        refresh_days(failing_df, "sent_at", None, dest, "tag", "partial")
    assert collect_sorted_rows(spark.read.parquet(dest), "tag") == [("old",)] * 3
    for _ in range(2):
        output_df = refresh_days(two_days, "sent_at", [SECOND], dest, "tag", "new")
        assert collect_sorted_rows(output_df, "run_date", "tag") == [
            (FIRST, "old"),
            (SECOND, "new"),
            (SECOND, "new"),
        ]
    output_df = refresh_days(
        two_days.filter("request_id <> 2"), "sent_at", [SECOND], dest, "tag", "new"
    )
    assert collect_sorted_rows(output_df, "run_date", "tag") == [(FIRST, "old")]


def test_replay_schedule_is_idempotent_and_uses_last_successful_run(
    spark, tmp_path, two_days
):
    def replay_and_collect_tags(*runs):
        run_log = spark.createDataFrame(runs, SCHEMAS["refresh_runs"])
        return collect_sorted_rows(
            replay_schedule(run_log, two_days, str(tmp_path)), "tag"
        )

    success = (1, FIRST, 1, datetime(2017, 11, 2), True, "a")
    failure = (2, FIRST, 1, datetime(2017, 11, 3), False, "b")
    assert (
        replay_and_collect_tags(success, failure)
        == replay_and_collect_tags(success, failure)
        == [("a",)]
    )
    assert (
        replay_and_collect_tags(
            (3, FIRST, 1, datetime(2017, 11, 1, 12), True, "before the record arrived")
        )
        == []
    )


def test_republishing_one_day_preserves_other_partitions(spark, tmp_path, two_days):
    records = read_csv_folder(
        spark, write_csv_files(tmp_path / "in", upload=TWO_FLOWERS_CSV), FLOWERS.columns
    )
    publish_scored_days(records, two_days, None, f"{tmp_path}/out", "tag", "old")
    scored = publish_scored_days(
        records, two_days, [SECOND], f"{tmp_path}/out", "tag", "new"
    )
    assert collect_sorted_rows(scored, "run_date", "prediction", "tag") == [
        (FIRST, 0, "old"),
        (SECOND, 2, "new"),
    ]
    assert collect_sorted_rows(scored, "run_date", "request_id") == [
        (FIRST, 1),
        (SECOND, 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/invalid_requests"), "request_id", "reason"
    ) == [(3, "bad_json")]
