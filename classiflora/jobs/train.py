"""Training jobs that validate, fit and save a new model version before scoring and writing a response."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.functions.messages import accuracy_reply
from classiflora.functions.numbers import count_percent
from classiflora.jobs.uploads import quarantine_records
from classiflora.operators.distribution import (
    cached,
    checkpoint,
    checkpoint_measured,
    repartition_if_small,
)
from classiflora.operators.features import is_ok, label_rows, label_text_records
from classiflora.operators.metrics import accuracy, is_correct
from classiflora.operators.neighbours.classifier import KNNClassifier, KNNModel
from classiflora.operators.neighbours.validation import holdout_report
from classiflora.operators.requests import decode_train_requests
from classiflora.operators.svm.classifier import (
    KernelSVC,
    fit_param_grid,
    resolve_gamma,
)
from classiflora.operators.svm.pair_fit import Hyperparameters
from classiflora.sources.csv_files import list_files, read_csv_folder
from classiflora.sources.models import ModelStore
from classiflora.sources.sinks import (
    require_no_path_overlap,
    require_no_input_overwrite,
    write_records,
)
from classiflora.sources.tables import literal_rows
from classiflora.spec import FLOWERS, DatasetSpec

UPLOAD_PARTITIONS = "dataset_id bigint, file_kind string"


def fit_records(
    records: DataFrame,
    model_path: str,
    quarantine_path: str,
    spec: DatasetSpec = FLOWERS,
    k: int = 1,
) -> tuple[KNNModel, DataFrame]:
    """Fit and save a KNN model on the valid text records; return the reloaded model and the rejected records."""
    with cached(label_text_records(records, spec, "keep")) as validated:
        rejected = quarantine_records(validated, quarantine_path, spec)
        model = KNNClassifier(spec, k).fit(
            validated.filter(is_ok()).select("features", "label")
        )
        return (
            ModelStore(records.sparkSession, model_path).save_and_reload(model),
            rejected,
        )


def train_from_csv(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    spec: DatasetSpec = FLOWERS,
    k: int = 1,
) -> DataFrame:
    """Train a KNN model on a folder of labelled CSV files.

    Writes rejected records to `<model_path>/rejected`. Returns one row with `n_rejected`, `n`,
    `n_correct`, the training `accuracy` in percent, and that accuracy as a JSON `reply`.
    """
    records = read_csv_folder(spark, input_path, spec.columns)
    model, rejected = fit_records(
        records, model_path, f"{model_path}/rejected", spec, k
    )
    n_rejected = F.lit(rejected.count()).cast("long").alias("n_rejected")
    return model.training_accuracy().select(
        n_rejected, "*", accuracy_reply(F.col("accuracy")).alias("reply")
    )


def evaluate_uploads(
    spark: SparkSession, input_path: str, spec: DatasetSpec = FLOWERS, k: int = 1
) -> DataFrame:
    """Train on each dataset's 'train' files and evaluate on its 'test' files.

    The input is partitioned as `dataset_id=<number>/file_kind=<kind>/`.
    """
    splits = ("train", "test")
    file_kind = F.col("file_kind")
    records = read_csv_folder(
        spark,
        input_path,
        spec.columns,
        UPLOAD_PARTITIONS,
        where=file_kind.isin(*splits),
    )
    examples = checkpoint(
        label_text_records(records, spec, "drop").select(
            "dataset_id", file_kind, "features", "label"
        )
    )
    train_df, test_df = (examples.filter(file_kind == split) for split in splits)
    scored = KNNClassifier(spec, k, by="dataset_id").fit(train_df).transform(test_df)
    return holdout_report(
        train_df,
        scored,
        "dataset_id",
        groups=list_files(spark, input_path, UPLOAD_PARTITIONS),
    )


def train_on_request(
    body: str,
    labelled_df: DataFrame,
    model_path: str,
    response_path: str,
    spec: DatasetSpec = FLOWERS,
    probability: bool = False,
) -> DataFrame:
    """Fit a kernel SVM with the penalty from a request body such as `{"C": 2}`.

    Drops invalid rows from `labelled_df`. Writes the response `{"accuracy": ...}`, and returns the
    examples with `penalty`, the reloaded model's `prediction`, and that `accuracy`. Set `probability`
    if the model will serve prediction requests.
    """
    require_no_input_overwrite(labelled_df, response_path)
    penalty = _parse_requested_penalty(labelled_df.sparkSession, body)
    examples = label_rows(labelled_df, spec, "drop").drop(*spec.columns, "status")
    return _fit_and_write_response(
        KernelSVC(spec, penalty, probability=probability),
        examples,
        model_path,
        response_path,
    )


def train_csv_on_request(
    spark: SparkSession,
    body: str,
    input_path: str,
    model_path: str,
    response_path: str,
    spec: DatasetSpec = FLOWERS,
) -> DataFrame:
    """Like `train_on_request` with probabilities enabled, but read CSV files that each have their own header.

    Writes rejected records to `<model_path>/rejected`.
    """
    require_no_path_overlap(spark, [input_path], response_path)
    penalty = _parse_requested_penalty(spark, body)
    with cached(
        label_text_records(
            read_csv_folder(spark, input_path, spec.columns), spec, "keep"
        )
    ) as validated:
        quarantine_records(validated, f"{model_path}/rejected", spec)
        examples = validated.filter(is_ok()).select("features", "label")
        return _fit_and_write_response(
            KernelSVC(spec, penalty, probability=True),
            examples,
            model_path,
            response_path,
        )


def _parse_requested_penalty(spark: SparkSession, body: str) -> float:
    request = decode_train_requests(
        literal_rows(spark, [(body,)], "body string")
    ).first()
    if request.penalty is None:
        raise ValueError(f"The training request {body!r} is invalid: {request.status}.")
    return request.penalty


def _fit_and_write_response(
    classifier: KernelSVC, examples: DataFrame, model_path: str, response_path: str
) -> DataFrame:
    spark = examples.sparkSession
    penalty = classifier.getOrDefault(classifier.penalty)
    model = ModelStore(spark, model_path).save_and_reload(
        classifier.fit(examples), penalty=penalty
    )
    scored, metrics = checkpoint_measured(
        model.vote(repartition_if_small(examples)).drop("margins"),
        percent=count_percent(F.count_if(is_correct()), F.count("*")),
    )
    accuracy_percent = metrics["percent"]
    write_records(
        literal_rows(spark, [(accuracy_percent,)], "accuracy double"), response_path
    )
    return scored.withColumns(
        {"penalty": F.lit(penalty), "accuracy": F.lit(accuracy_percent)}
    )


def search_parameters(
    train_df: DataFrame,
    validation_df: DataFrame,
    penalties: Sequence[float],
    gamma_rules: Sequence[str | float],
    model_path: str,
    spec: DatasetSpec = FLOWERS,
) -> DataFrame:
    """Grid search the kernel SVM's penalty and gamma on a validation set, and save the best model.

    Ties are broken by the order of `penalties`, then the order of `gamma_rules`.
    """
    spark = train_df.sparkSession
    gammas = {
        rule: resolve_gamma(rule, train_df, len(spec.features)) for rule in gamma_rules
    }
    grid = list(product(penalties, gamma_rules))
    models = fit_param_grid(
        train_df,
        spec,
        [Hyperparameters(penalty, gammas[rule]) for penalty, rule in grid],
    )
    exploded_df = validation_df.withColumn(
        "setting", F.explode(F.lit(list(range(len(grid)))))
    )
    scores = dict.fromkeys(range(len(grid)), (0, 0))
    scores |= {
        row.setting: (row.n, row.n_correct)
        for row in accuracy(models.vote(exploded_df), "setting").collect()
    }
    best_index = max(scores, key=lambda grid_index: scores[grid_index][1])
    ModelStore(spark, model_path).save(
        models.for_group(best_index),
        penalty=grid[best_index][0],
        gamma=grid[best_index][1],
    )
    report = [
        (
            penalty,
            str(rule),
            gammas[rule],
            *scores[grid_index],
            grid_index == best_index,
        )
        for grid_index, (penalty, rule) in enumerate(grid)
    ]
    schema = "penalty double, gamma_rule string, gamma double, n long, n_correct long, best boolean"
    return literal_rows(spark, report, schema)
