"""Evaluation plans for the k-nearest-neighbour (k-NN) classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.operators import metrics
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.features import label_text_records
from classiflora.operators.neighbours import validation
from classiflora.operators.neighbours.approximate import estimate_accuracy
from classiflora.operators.neighbours.classifier import KNNClassifier
from classiflora.operators.neighbours.history import replay_training
from classiflora.operators.neighbours.index import nearest_neighbour_field
from classiflora.operators.neighbours.scope import Scope
from classiflora.operators.records import assign_train_test_split
from classiflora.plans import inputs
from classiflora.sources.tables import read_table
from classiflora.spec import FLOWERS

_SPECIES_COUNT = len(FLOWERS.classes)


def knn_training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training-set accuracy for k=1 and k=5."""
    examples = inputs.specimen_examples(spark, data_dir)
    return validation.accuracy_by_k(examples, (1, 5), _SPECIES_COUNT).drop("best")


def knn_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-NN accuracy on the holdout specimens."""
    train_df, test_df = inputs.holdout_split(inputs.specimen_examples(spark, data_dir))
    return validation.holdout_report(
        train_df, KNNClassifier(FLOWERS).fit(train_df).transform(test_df)
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `knn_holdout_accuracy`, but use a shuffled 80/20 split to avoid bias from patterns in the ids."""
    split_df = assign_train_test_split(
        inputs.specimen_examples(spark, data_dir), "id", test_fraction=0.2, seed=1
    )
    train_df, test_df = (
        split_df.filter(F.col("side") == split) for split in ("train", "test")
    )
    return validation.holdout_report(
        train_df,
        KNNClassifier(FLOWERS).fit(train_df).transform(repartition_if_small(test_df)),
    )


def fit_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per uploaded dataset, and report each model's training accuracy.

    Accuracy below 100% means the dataset has identical measurements with conflicting labels.
    """
    examples = label_text_records(
        inputs.uploaded_records(spark, data_dir, "train"), FLOWERS, "drop"
    )
    models = KNNClassifier(FLOWERS, by="dataset_id").fit(examples)
    return (
        inputs.create_scratch_store(spark)
        .save_and_reload(models)
        .training_accuracy("dataset_id")
    )


def knn_fit_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per site, and evaluate each on that site's holdout specimens."""
    train_df, test_df = inputs.holdout_split(inputs.site_examples(spark, data_dir))
    models = inputs.create_scratch_store(spark).save_and_reload(
        KNNClassifier(FLOWERS, by="site_id").fit(train_df)
    )
    return validation.holdout_report(
        models.examples, models.transform(test_df), "site_id"
    )


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-NN confusion matrix on the holdout specimens."""
    train_df, test_df = inputs.holdout_split(inputs.specimen_examples(spark, data_dir))
    return metrics.confusion_matrix(
        KNNClassifier(FLOWERS).fit(train_df).transform(test_df), _SPECIES_COUNT
    )


def scan_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-NN holdout precision, recall and F1 for each cultivar."""
    spec = inputs.scan_spec(spark, data_dir)
    train_df, test_df = inputs.holdout_split(
        inputs.scan_examples(spark, data_dir, spec)
    )
    return metrics.class_report(
        KNNClassifier(spec).fit(train_df).transform(test_df), len(spec.classes)
    )


def knn_accuracy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate leave-one-out accuracy on scans to within one percentage point, using a bounded number of searches."""
    return estimate_accuracy(
        inputs.scan_examples(spark, data_dir, inputs.scan_spec(spark, data_dir)),
        error=0.01,
    )


def knn_cross_validate_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate k with five-fold cross-validation and flag the best."""
    examples = inputs.specimen_examples(spark, data_dir).withColumn(
        "fold", inputs.fold()
    )
    return validation.accuracy_by_k(
        examples, (1, 3, 5, 9, 15), _SPECIES_COUNT, fold="fold"
    )


def knn_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out prediction for each example."""
    examples = inputs.specimen_examples(spark, data_dir)
    return validation.predict_nearest(
        examples, repartition_if_small(examples), Scope(different="id"), at_least=2
    ).select(
        F.col("id").alias("specimen_id"),
        "label",
        nearest_neighbour_field("id").alias("neighbour_id"),
        nearest_neighbour_field("distance").alias("distance"),
        "prediction",
        metrics.is_correct().alias("correct"),
    )


def knn_leave_site_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's accuracy using only training examples from other sites."""
    examples = inputs.site_examples(spark, data_dir)
    scored_df = validation.predict_nearest(
        examples, repartition_if_small(examples), Scope(different="site_id")
    )
    return metrics.accuracy(scored_df, "site_id")


def knn_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy for increasing fractions of the training data, in arrival order."""
    train_df, test_df = inputs.holdout_split(
        inputs.specimen_examples(spark, data_dir, "received_at")
    )
    return validation.learning_curve(
        train_df, test_df, "received_at", (1, 10, 25, 50, 100)
    )


def knn_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy with each feature dropped in turn."""
    train_df, test_df = inputs.holdout_split(inputs.specimen_examples(spark, data_dir))
    return validation.feature_ablation(train_df, test_df, FLOWERS.features)


def knn_svc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows per species classified correctly by k-NN only, the stored SVC only, both or neither."""
    train_df, test_df = inputs.holdout_split(inputs.specimen_examples(spark, data_dir))
    knn_scored_df = (
        KNNClassifier(FLOWERS)
        .fit(train_df)
        .transform(test_df)
        .withColumnRenamed("prediction", "by_knn")
    )
    scored_df = inputs.stored_kernel_model(spark, data_dir).vote(
        knn_scored_df.select("features", "label", "by_knn")
    )
    knn_ok = metrics.is_correct("by_knn")
    svc_ok = metrics.is_correct()
    outcomes = {
        "n_both": knn_ok & svc_ok,
        "n_only_knn": knn_ok & ~svc_ok,
        "n_only_svc": ~knn_ok & svc_ok,
        "n_neither": ~knn_ok & ~svc_ok,
    }
    return metrics.sum_by_group(scored_df, ["label"], n=F.lit(1), **outcomes)


def train_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time accuracy for each training request, using the data received from its site by then."""
    requests = read_table(spark, data_dir, "train_requests").drop("body")
    replayed_df = replay_training(
        requests, inputs.site_examples(spark, data_dir, "received_at"), _SPECIES_COUNT
    )
    return replayed_df.select("train_id", "n", "n_correct", "accuracy")
