"""Plans for k-nearest-neighbour (k-NN) joins, prediction and model reduction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.functions.messages import named_percentages
from classiflora.jobs.predict import predict
from classiflora.operators.distribution import repartition_if_small
from classiflora.operators.features import check_vectors, first_failure_reason, is_ok
from classiflora.operators.neighbours.approximate import search_with_recall
from classiflora.operators.neighbours.classifier import KNNClassifier, KNNModel
from classiflora.operators.neighbours.history import replay_predictions
from classiflora.operators.neighbours.index import (
    build_index,
    nearest_neighbour_field,
    explode_neighbours,
)
from classiflora.operators.neighbours.reduction import (
    deduplicate_points,
    select_prototypes,
)
from classiflora.operators.neighbours.scope import Scope
from classiflora.plans import inputs
from classiflora.session import scratch_folder
from classiflora.sources.models import ModelStore
from classiflora.sources.tables import read_table
from classiflora.spec import FLOWERS

_EMBEDDING_WIDTH = 64
_EXCLUDE_SELF = Scope(different="id")


def knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact `k` nearest examples for every valid request."""
    index = build_index(inputs.specimen_examples(spark, data_dir), k, at_least=k)
    pairs = explode_neighbours(index.search(inputs.valid_requests(spark, data_dir)))
    specimen_id = F.col("neighbour.id").alias("specimen_id")
    return pairs.select(
        "request_id",
        "neighbour_rank",
        specimen_id,
        "neighbour.label",
        "neighbour.distance",
    )


def knn_join_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact `k` nearest neighbours of every valid embedding, excluding self-matches."""
    valid_df = check_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", _EMBEDDING_WIDTH, "drop"
    )
    vectors = valid_df.select(F.col("vec_id").alias("id"), "features")
    return _neighbour_graph(
        build_index(vectors, k, _EXCLUDE_SELF, at_least=k + 1).search(
            repartition_if_small(vectors)
        ),
        "vec_id",
    )


def knn_join_approx(
    spark: SparkSession, data_dir: str, k: int = 10, recall: float = 0.9
) -> DataFrame:
    """Find `k` approximate nearest neighbours of every valid scan, with a minimum recall of `recall`."""
    scans = inputs.usable_scans(spark, data_dir)
    return _neighbour_graph(
        search_with_recall(scans, scans, k, recall, _EXCLUDE_SELF, at_least=k + 1),
        "scan_id",
    )


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 1-NN model, then respond to every request with the first class's percentage."""
    folder = scratch_folder(spark, "predict")
    ModelStore(spark, f"{folder}/model").save(
        KNNClassifier(FLOWERS).fit(inputs.specimen_examples(spark, data_dir))
    )
    responses = predict(
        read_table(spark, data_dir, "predict_requests"),
        f"{folder}/model",
        f"{folder}/replies",
    )
    return responses.select(
        "request_id",
        "status",
        "prediction",
        F.col("percentages")[0].alias("value"),
        "reply",
    )


def knn_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's display name and 5-NN vote percentage for every valid request."""
    model = KNNClassifier(FLOWERS, k=5).fit(inputs.specimen_examples(spark, data_dir))
    display_names = inputs.display_names(spark, data_dir, FLOWERS.label)
    entries = named_percentages(
        F.col("probability"), [display_names[name] for name in FLOWERS.classes]
    )
    scored = model.transform(inputs.valid_requests(spark, data_dir))
    per_class = scored.select(
        "request_id", "prediction", F.posexplode(entries).alias("class_code", "entry")
    )
    is_predicted = F.col("class_code") == F.col("prediction")
    return per_class.select(
        "request_id", "class_code", "entry.*", is_predicted.alias("predicted")
    )


def knn_predict_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cultivar of every unlabelled scan by majority vote of its five nearest labelled scans."""
    spec = inputs.scan_spec(spark, data_dir)
    scans = inputs.usable_scans(spark, data_dir, spec)
    scored = (
        KNNClassifier(spec, k=5)
        .fit(scans)
        .transform(repartition_if_small(scans.filter(F.isnull("label"))))
    )
    return scored.select(
        F.col("id").alias("scan_id"),
        "prediction",
        spec.display_name(F.col("prediction")).alias("display_name"),
        F.array_max("probability").alias("probability"),
    )


def knn_predict_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the model for the site that sent it."""
    models = KNNClassifier(FLOWERS, by="site_id").fit(
        inputs.site_examples(spark, data_dir)
    )
    scored = models.transform(inputs.all_requests(spark, data_dir, "site_id"))
    status = first_failure_reason(invalid=~is_ok(), no_model=F.isnull("prediction"))
    return scored.select(
        "request_id",
        status.alias("status"),
        nearest_neighbour_field("id").alias("specimen_id"),
        "prediction",
    )


def predict_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with its site's latest model as of the time the request was logged."""
    scored = replay_predictions(
        inputs.valid_requests(spark, data_dir, "site_id", "logged_at"),
        read_table(spark, data_dir, "train_requests").drop("body"),
        inputs.site_examples(spark, data_dir, "received_at"),
    )
    return scored.select(
        "request_id",
        "train_id",
        nearest_neighbour_field("id").alias("specimen_id"),
        "prediction",
    )


def retrain_impact(
    spark: SparkSession, data_dir: str, last_trained: date = date(2017, 11, 16)
) -> DataFrame:
    """Count valid requests by their predicted class before and after retraining on all examples."""
    old_model = KNNClassifier(FLOWERS).fit(
        inputs.examples_before(spark, data_dir, last_trained)
    )
    new_model = KNNClassifier(FLOWERS).fit(inputs.specimen_examples(spark, data_dir))
    baseline = old_model.transform(inputs.valid_requests(spark, data_dir))
    rescored = new_model.transform(
        baseline.select("features", F.col("prediction").alias("old_prediction"))
    )
    return rescored.groupBy(
        "old_prediction", F.col("prediction").alias("new_prediction")
    ).agg(F.count("*").alias("n"))


def request_novelty_top(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the `count` requests farthest from their nearest example; their predictions are the least reliable."""
    index = build_index(inputs.specimen_examples(spark, data_dir), 1, at_least=1)
    neighbours_df = index.search(inputs.valid_requests(spark, data_dir))
    candidates = neighbours_df.select(
        (-nearest_neighbour_field("distance")).alias("nearness"),
        "request_id",
        "neighbours",
    )
    # orderBy + limit takes the top N per partition, so only the global top N is collected into a list.
    top_n = (
        candidates.orderBy("nearness", "request_id")
        .limit(count)
        .agg(F.collect_list(F.struct("*")).alias("top"))
    )
    return (
        top_n.select(F.posexplode(F.sort_array("top")))
        .select("pos", "col.*")
        .select(
            "request_id",
            (F.col("pos") + 1).alias("novelty_rank"),
            nearest_neighbour_field("id").alias("specimen_id"),
            nearest_neighbour_field("distance").alias("distance"),
        )
    )


def knn_model_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model deduplicated by feature vector, and return its examples with label conflict counts."""
    model = KNNModel(
        deduplicate_points(inputs.specimen_examples(spark, data_dir)), FLOWERS
    )
    return (
        inputs.create_scratch_store(spark)
        .save_and_reload(model)
        .examples.select(
            F.col("id").alias("specimen_id"),
            *FLOWERS.feature_columns(),
            "label",
            "n_examples",
            "n_conflicting",
        )
    )


def knn_model_condense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a condensed model whose prototypes reproduce the full model's prediction for every example."""
    prototypes = select_prototypes(
        inputs.specimen_examples(spark, data_dir), len(FLOWERS.features)
    )
    model = inputs.create_scratch_store(spark).save_and_reload(
        KNNModel(prototypes, FLOWERS)
    )
    return model.examples.select(F.col("id").alias("specimen_id"), "label")


def _neighbour_graph(neighbours_df: DataFrame, id_alias: str) -> DataFrame:
    return explode_neighbours(neighbours_df).select(
        F.col("id").alias(id_alias),
        "neighbour_rank",
        F.col("neighbour.id").alias("neighbour_id"),
        "neighbour.distance",
    )
