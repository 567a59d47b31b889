"""Plans for training kernel SVM classifiers and scoring with the stored model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.functions.votes import top_class
from classiflora.jobs.predict import predict, write_responses
from classiflora.jobs.study import study
from classiflora.jobs.train import search_parameters, train_on_request
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.features import is_ok
from classiflora.operators.metrics import reliability
from classiflora.operators.requests import decode_train_requests
from classiflora.operators.svm.calibration import Sigmoid, fit_sigmoids
from classiflora.operators.svm.classifier import KernelSVC
from classiflora.operators.svm.feature_map import RBFFeatureMap
from classiflora.plans import inputs
from classiflora.session import scratch_folder
from classiflora.sources.tables import literal_rows, read_table
from classiflora.spec import FLOWERS

# Sample feature vector that the study job scores with its trained classifier.
PROBE = (5.2, 3.5, 2.4, 1.2)


def rbf_kernel(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Return pairs of specimens and stored support vectors with an RBF similarity of at least `threshold`."""
    specimens = repartition_if_small(inputs.measured_specimens(spark, data_dir))
    similarities = inputs.stored_kernel_model(spark, data_dir).similar_vectors(
        specimens, threshold
    )
    return similarities.select(_specimen_id(), "vector_id", "similarity")


def rbf_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 64-component RBF kernel approximation, then apply it to every measured specimen."""
    df = inputs.measured_specimens(spark, data_dir)
    feature_map = RBFFeatureMap.fit(
        df, len(FLOWERS.features), gamma=0.25, components=64
    )
    return (
        inputs.create_scratch_store(spark)
        .save_and_reload(feature_map)
        .transform(repartition_if_small(df))
        .select(_specimen_id(), "mapped")
    )


def svc_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's one-vs-one margins and predicted class for every measured specimen."""
    model = inputs.stored_kernel_model(spark, data_dir)
    margin_cols = (
        F.col("margins")[i].alias(f"margin_{pair.class_a}{pair.class_b}")
        for i, pair in enumerate(model.pairs)
    )
    return model.vote(
        repartition_if_small(inputs.measured_specimens(spark, data_dir))
    ).select(_specimen_id(), *margin_cols, "prediction")


def svc_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's class probabilities for every measured specimen."""
    scored = inputs.stored_kernel_model(spark, data_dir).transform(
        repartition_if_small(inputs.measured_specimens(spark, data_dir))
    )
    top_class_col = top_class(F.col("probability")).alias("likeliest")
    return scored.select(
        _specimen_id(), *_per_class_columns("probability", "p"), top_class_col
    )


def svc_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the stored model and write responses with each class's name and percentage."""
    model = inputs.stored_kernel_model(spark, data_dir)
    requests = read_table(spark, data_dir, "predict_requests")
    responses = write_responses(
        requests, model, scratch_folder(spark, "replies"), all_classes=True
    )
    return responses.select(
        "request_id", "status", *_per_class_columns("percentages", "value"), "reply"
    )


def svc_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's predicted probabilities with the observed class frequencies."""
    examples = repartition_if_small(inputs.specimen_examples(spark, data_dir))
    return reliability(inputs.stored_kernel_model(spark, data_dir).transform(examples))


def svc_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit new calibration sigmoids to the stored model's margins on unseen examples."""
    model = inputs.stored_kernel_model(spark, data_dir)
    sigmoids = fit_sigmoids(
        model.pair_margins(
            repartition_if_small(inputs.specimen_examples(spark, data_dir))
        )
    )
    rows = [
        (pair.pair_id, *sigmoids.get(pair.pair_id, Sigmoid())) for pair in model.pairs
    ]
    return literal_rows(
        spark,
        rows,
        "pair_id long, n_a long, n_b long, fitted_a double, fitted_b double, loss double",
    )


def svc_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the one-vs-one SVMs, and return each one's margins on its training rows."""
    examples = inputs.specimen_examples(spark, data_dir)
    model = inputs.create_scratch_store(spark).save_and_reload(
        KernelSVC(FLOWERS, allow_empty=True).fit(examples)
    )
    margins = model.pair_margins(repartition_if_small(examples)).filter(
        "class_a < class_b"
    )
    return margins.select("class_a", "class_b", _specimen_id(), "label", "margin")


def svc_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the specimens, train and evaluate a calibrated classifier, and score `PROBE`."""
    result = study(
        inputs.specimens(spark, data_dir), PROBE, scratch_folder(spark, "study")
    )
    return result.select("n", "accuracy", *_per_class_columns("probability", "p"))


def svc_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the most recently requested valid penalty, falling back to the default."""
    request = _latest_train_request(spark, data_dir)
    labelled = inputs.specimens(spark, data_dir)
    scored = train_on_request(
        request,
        labelled,
        scratch_folder(spark, "model"),
        scratch_folder(spark, "reply"),
    )
    return scored.select(_specimen_id(), "penalty", "label", "prediction", "accuracy")


def svc_train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a calibrated model from the latest valid training request, then score every prediction request."""
    request = _latest_train_request(spark, data_dir)
    labelled = inputs.specimens(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    requests = read_table(spark, data_dir, "predict_requests")
    train_on_request(
        request, labelled, model_path, scratch_folder(spark, "reply"), probability=True
    )
    responses = predict(
        requests, model_path, scratch_folder(spark, "replies"), all_classes=True
    )
    return responses.select(
        "request_id",
        "status",
        "prediction",
        *_per_class_columns("percentages", "value"),
        "reply",
    )


def svc_holdout_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted classes and calibrated probabilities for the holdout set."""
    train_df, holdout_df = inputs.holdout_split(
        inputs.specimen_examples(spark, data_dir)
    )
    scored = KernelSVC(FLOWERS, probability=True).fit(train_df).transform(holdout_df)
    return scored.select(
        _specimen_id(), "label", "prediction", *_per_class_columns("probability", "p")
    )


def svc_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two penalties and both gamma presets on the holdout set, and save the best model."""
    train_df, holdout_df = inputs.holdout_split(
        inputs.specimen_examples(spark, data_dir)
    )
    report = search_parameters(
        train_df, holdout_df, (1, 2), ("auto", "scale"), scratch_folder(spark, "model")
    )
    return report.withColumn("penalty", F.col("penalty").cast("int"))


def svc_fit_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one classifier per site, then use it to score that site's examples."""
    examples = inputs.site_examples(spark, data_dir)
    models = inputs.create_scratch_store(spark).save_and_reload(
        KernelSVC(FLOWERS, by="site_id").fit(examples)
    )
    return models.transform(repartition_if_small(examples)).select(
        _specimen_id(), "site_id", "label", "prediction"
    )


def svc_classify_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the high-dimensional, imbalanced scans, then classify the holdout and unlabelled scans."""
    spec = inputs.scan_spec(spark, data_dir)
    scans = inputs.usable_scans(spark, data_dir, spec)
    is_train = F.isnotnull("label") & (inputs.fold() != 0)
    model = KernelSVC(spec).fit(scans.filter(is_train))
    return model.transform(repartition_if_small(scans.filter(~is_train))).select(
        F.col("id").alias("scan_id"), "label", "prediction"
    )


def _latest_train_request(spark: SparkSession, data_dir: str) -> str:
    valid_requests = decode_train_requests(
        read_table(spark, data_dir, "train_requests")
    ).filter(is_ok())
    latest = (
        valid_requests.orderBy(F.desc("logged_at"), F.desc("train_id"))
        .select("body")
        .first()
    )
    return latest.body if latest else "{}"


def _specimen_id() -> Column:
    return F.col("id").alias("specimen_id")


def _per_class_columns(array_col: str, prefix: str) -> list[Column]:
    return [
        F.col(array_col)[code].alias(f"{prefix}{code}")
        for code in range(len(FLOWERS.classes))
    ]
