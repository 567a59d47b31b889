"""A low-dimensional feature map whose dot products approximate the RBF kernel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.functions.numbers import hash_to_uniform
from classiflora.operators.arrays import from_matrix, restore_nulls, tiles, to_matrix
from classiflora.operators.svm.kernel import Landmarks, choose_landmarks, rbf
from classiflora.session import ship_package
from classiflora.sources.versions import Version

_LANDMARKS_PER_COMPONENT = 2


class RBFFeatureMap(Model):
    """Adds a `mapped` column on `transform`. Model size depends on the component count, not on data volume."""

    kind = "rbf_feature_map"

    def __init__(self, spark: SparkSession, landmarks: Landmarks):
        super().__init__()
        self._spark, self._landmarks = spark, landmarks

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_features: int,
        gamma: float,
        components: int,
        sample_size: int = 4096,
        seed: int = 1,
    ) -> RBFFeatureMap:
        """Fit the kernel's leading components on a DataFrame with `id` and `features` columns.

        Landmarks are selected from a uniform sample of about `sample_size` rows. The components come
        from the second moments of all rows' kernel values, summed on the executors.
        """
        fraction = sample_size / max(df.count(), 1)
        sample = (
            df.filter(hash_to_uniform(seed, "id") < fraction)
            .select("id", "features")
            .toArrow()
            .sort_by("id")
        )
        points = to_matrix(sample["features"], n_features)
        landmarks, _ = choose_landmarks(
            points, gamma, _LANDMARKS_PER_COMPONENT * components, seed
        )
        top_eigenvectors = np.linalg.eigh(_second_moments(df, landmarks))[1][:, ::-1][
            :, :components
        ]
        return cls(
            df.sparkSession,
            landmarks._replace(projection=landmarks.projection @ top_eigenvectors),
        )

    def tables(self) -> dict[str, DataFrame]:
        points, projection, _ = self._landmarks
        columns = np.arange(len(points)), from_matrix(points), from_matrix(projection)
        table = pa.table(columns, ["position", "point", "projection"])
        return {"landmarks": self._spark.createDataFrame(table).coalesce(1)}

    def parameters(self) -> dict:
        points, projection, gamma = self._landmarks
        return {
            "gamma": gamma,
            "width": points.shape[1],
            "components": projection.shape[1],
        }

    @classmethod
    def restore(cls, version: Version, parameters: dict) -> RBFFeatureMap:
        table = version.read("landmarks").toArrow().sort_by("position")
        points = to_matrix(table["point"], parameters["width"])
        projection = to_matrix(table["projection"], parameters["components"])
        return cls(version.spark, Landmarks(points, projection, parameters["gamma"]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(self._spark)
        basis, projection, gamma = self._landmarks

        @F.arrow_udf("array<double>")
        def map_features(features: pa.Array) -> pa.Array:
            points = to_matrix(features.drop_null(), basis.shape[1])
            mapped = np.empty((len(points), projection.shape[1]))
            for tile in tiles(len(points), len(basis)):
                # Multiply each row separately so that its result does not depend on its position in the batch.
                mapped[tile] = (rbf(points[tile], basis, gamma)[:, None] @ projection)[
                    :, 0
                ]
            return restore_nulls(from_matrix(mapped), features)

        return dataset.withColumn("mapped", map_features("features"))


def _second_moments(df: DataFrame, landmarks: Landmarks) -> np.ndarray:
    """Compute the Gram matrix of all mapped rows by summing per-partition matrices element-wise."""
    ship_package(df.sparkSession)
    n_landmarks, n_features = landmarks.points.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_landmarks, n_landmarks))
        for batch in batches:
            mapped = landmarks.map(to_matrix(batch["features"], n_features))
            gram += mapped.T @ mapped
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partial_sums_df = df.select("features").mapInArrow(
        sum_partition, "cell long, part double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["total"].to_numpy().reshape(n_landmarks, n_landmarks)
