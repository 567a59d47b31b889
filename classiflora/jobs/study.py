"""Exploratory analysis of a labelled dataset: summary statistics and a calibrated sample prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted
from classiflora.operators.distribution import cached, repartition_if_small
from classiflora.operators.features import label_dictionary, label_rows
from classiflora.operators.metrics import accuracy
from classiflora.operators.profile import class_shares, describe_columns
from classiflora.operators.svm.classifier import KernelSVC
from classiflora.sources.sinks import write_records
from classiflora.sources.tables import SCHEMAS, literal_rows
from classiflora.spec import FLOWERS, DatasetSpec


def study(
    labelled_df: DataFrame,
    sample_features: Sequence[float],
    output_path: str,
    spec: DatasetSpec = FLOWERS,
) -> DataFrame:
    """Profile the data, fit a kernel SVM with probability estimates, and score `sample_features`.

    Writes `<output_path>/features` and `<output_path>/classes` as JSON Lines. Returns one row with the
    valid example count `n`, the training `accuracy` as a fraction, and the sample's `probability`.
    The input is read once.
    """
    if len(sample_features) != len(spec.features):
        raise ValueError(f"The probe needs one value for each of {spec.features}.")
    required_cols = [
        *(["id"] if "id" in labelled_df.columns else []),
        *map(quoted, spec.columns),
    ]
    with cached(labelled_df.select(required_cols)) as projected_df:
        _write_dataset_summary(projected_df, output_path, spec)
        examples = label_rows(projected_df, spec, "drop")
        model = KernelSVC(spec, probability=True).fit(examples)
        metrics = accuracy(model.vote(repartition_if_small(examples))).first()
    row = metrics.n, metrics.n_correct / metrics.n, list(sample_features)
    result = literal_rows(
        labelled_df.sparkSession,
        [row],
        "n long, accuracy double, features array<double>",
    )
    return model.transform(result).select("n", "accuracy", "probability")


def _write_dataset_summary(
    labelled_df: DataFrame, output_path: str, spec: DatasetSpec
) -> None:
    label_set = spec.label, list(spec.classes), list(spec.display_names)
    label_sets_df = literal_rows(
        labelled_df.sparkSession, [label_set], SCHEMAS["label_sets"]
    )
    labels = labelled_df.select(
        F.lit(spec.label).alias("label_set"),
        F.col(quoted(spec.label)).alias("class_name"),
    )
    write_records(describe_columns(labelled_df, spec), f"{output_path}/features")
    write_records(
        class_shares(labels, label_dictionary(label_sets_df)), f"{output_path}/classes"
    )
