"""The k-nearest-neighbour classifier, as a `pyspark.ml` estimator and model."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.functions.votes import top_class, vote_shares
from classiflora.operators.arrays import row_bytes
from classiflora.operators.metrics import accuracy, sum_by_group, with_accuracy
from classiflora.operators.neighbours.index import (
    NeighbourIndex,
    build_index,
    open_index,
)
from classiflora.operators.neighbours.scope import Scope
from classiflora.session import broadcast_bytes
from classiflora.sources.versions import Version
from classiflora.spec import DatasetSpec

_INDEX = "index"


class KNNClassifier(Estimator):
    """Fits a `KNNModel` to validated `features` and `label`; one per value of `by`, if given.

    Distance ties are broken by `id`. Without an `id` column, as in CSV records, ties are broken by
    class code and rows are deduplicated, with their count stored in `n_copies`.
    """

    k = Param(
        Params._dummy(), "k", "number of neighbours that vote", TypeConverters.toInt
    )

    def __init__(self, spec: DatasetSpec, k: int = 1, by: str | None = None):
        super().__init__()
        self.spec, self.by = spec, by
        self._set(k=k)

    def _fit(self, dataset: DataFrame) -> KNNModel:
        group_cols = [self.by] if self.by else []
        valid = dataset.dropna(subset=[*group_cols, "features", "label"])
        if "id" in dataset.columns:
            examples = valid.select(
                *dict.fromkeys([*group_cols, "id"]), "features", "label"
            )
        else:
            examples = merge_copies(
                valid.select(
                    *group_cols, "features", "label", F.lit(1).alias("n_copies")
                )
            )
        return KNNModel(examples, self.spec, self.getOrDefault(self.k), self.by)


class KNNModel(Model):
    """A model that stores its training examples. `transform` adds `neighbours`, `probability` and `prediction`.

    `probability` has one element per declared class: the unweighted fraction of neighbours in that class.
    All three are null for rows without features, and the last two are null for groups without a model.
    """

    kind = "nearest_neighbours"

    def __init__(
        self,
        examples: DataFrame,
        spec: DatasetSpec,
        k: int = 1,
        by: str | None = None,
        index_folder: str | None = None,
    ):
        super().__init__()
        if k < 1:
            raise ValueError(f"k must be positive, got {k}.")
        self.examples = examples
        self.spec = spec
        self.k = k
        self.by = by
        self.keyless = "id" not in examples.columns
        self._index_folder = index_folder

    def for_group(self, group_id: int) -> KNNModel:
        """Return a standalone model for one group."""
        return KNNModel(
            self.examples.filter(F.col(self.by) == group_id), self.spec, self.k
        )

    def training_accuracy(self, *by: str) -> DataFrame:
        """Compute `n`, `n_correct` and `accuracy` on the training set. An example can be its own neighbour."""
        weight = F.col("n_copies") if self.keyless else F.lit(1)
        if self.k > 1:
            return accuracy(self.transform(self.examples), *by, weight=weight)
        # A training example's nearest neighbour has identical features, so an aggregation replaces the search.
        point_key = [*filter(None, [self.by]), "features"]
        per_class = self.examples.groupBy(*point_key, "label").agg(
            F.sum(weight).alias("n"),
            F.min("label" if self.keyless else "id").alias("rank"),
        )
        per_point = per_class.groupBy(*point_key).agg(
            F.sum("n").alias("n"), F.min_by("n", "rank").alias("n_correct")
        )
        return with_accuracy(
            sum_by_group(per_point, by, n=F.col("n"), n_correct=F.col("n_correct"))
        )

    def tables(self) -> dict[str, DataFrame]:
        if not self.by:
            return {"examples": self.examples}
        # Sort so that loading one group can skip the others using Parquet statistics.
        sort_cols = [self.by, "features" if self.keyless else "id"]
        return {"examples": self.examples.orderBy(*sort_cols)}

    def parameters(self) -> dict:
        return {
            "spec": self.spec.to_dict(),
            "k": self.k,
            "by": self.by,
            "keyless": self.keyless,
        }

    def store_index(self, version: Version) -> None:
        """Add a search index to an uncommitted version of this model, if it is too large to broadcast."""
        if self.examples.count() * row_bytes(len(self.spec.features)) > broadcast_bytes(
            version.spark
        ):
            self._build_index(version.folder(_INDEX))
            version.properties[_INDEX] = True

    @classmethod
    def restore(cls, version: Version, parameters: dict) -> KNNModel:
        spec = DatasetSpec.from_dict(parameters["spec"])
        index_folder = (
            version.folder(_INDEX) if version.properties.get(_INDEX) else None
        )
        return cls(
            version.read("examples", merge_copies),
            spec,
            parameters["k"],
            parameters["by"],
            index_folder,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = vote_shares(F.col("neighbours.label"), len(self.spec.classes))
        scored = self._index.search(dataset).withColumn("probability", probabilities)
        return scored.withColumn("prediction", top_class(F.col("probability")))

    @cached_property
    def _index(self) -> NeighbourIndex:
        if self._index_folder:
            return open_index(
                self.examples.sparkSession,
                self._index_folder,
                self.k,
                Scope(same=self.by),
            )
        return self._build_index()

    def _build_index(self, folder: str | None = None) -> NeighbourIndex:
        examples = self.examples
        if self.keyless:
            repeated_labels = F.array_repeat(
                "label", F.least("n_copies", F.lit(self.k)).cast("int")
            )
            examples = examples.withColumn("id", F.explode(repeated_labels))
        return build_index(
            examples,
            self.k,
            Scope(same=self.by),
            at_least=0 if self.by else self.k,
            folder=folder,
        )


def merge_copies(examples: DataFrame) -> DataFrame:
    """Deduplicate keyless examples, summing `n_copies` over rows that match on all other columns."""
    keys = [name for name in examples.columns if name != "n_copies"]
    return examples.groupBy(*keys).agg(F.sum("n_copies").alias("n_copies"))
