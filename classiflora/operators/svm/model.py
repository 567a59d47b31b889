"""A fitted kernel classifier backed by a DataFrame."""

from __future__ import annotations

import math
import operator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted_column_names
from classiflora.operators.arrays import from_matrix
from classiflora.operators.distribution import ROW_KEY, with_row_key
from classiflora.operators.svm.scoring import (
    BinarySVM,
    decide,
    margin_matrix,
    score,
    strong_similarities,
)
from classiflora.operators.svm.terms import TermTable
from classiflora.sources.versions import Version
from classiflora.spec import DatasetSpec


class ClassPair(NamedTuple):
    class_a: int
    class_b: int
    pair_id: int


class KernelModel(Model):
    """A one-vs-one SVM model, with a separate set of binary SVMs for each value of `by` if given.

    `terms` has one row per basis vector: its `vector_id`, `weight` and `vector`, plus its SVM's
    `pair_id`, `class_a`, `class_b`, `gamma`, `intercept`, `sigmoid_a` and `sigmoid_b`. An SVM
    without vectors has a single row in which the first three columns are null.

    `transform` adds `margins`, ordered as in `pairs`, and `prediction`, the class with the most votes
    (ties go to the lowest class code). A calibrated model also adds `probability`, whose argmax can
    differ from `prediction`. Rows with null features or no matching model get nulls.
    """

    kind = "kernel_machines"

    def __init__(
        self,
        terms: DataFrame,
        spec: DatasetSpec,
        calibrated: bool,
        by: str | None = None,
    ):
        super().__init__()
        self.terms = terms
        self.spec = spec
        self.calibrated = calibrated
        self.by = by
        self._table = TermTable(terms, len(spec.features), by)

    @classmethod
    def from_tables(
        cls, class_pairs: DataFrame, support_vectors: DataFrame, spec: DatasetSpec
    ) -> KernelModel:
        """Import an externally trained, calibrated model whose support vectors have one column per feature."""
        vectors_df = support_vectors.select(
            "pair_id", "vector_id", "weight", F.array(*spec.features).alias("vector")
        )
        model = cls(
            class_pairs.join(vectors_df, "pair_id", "left"), spec, calibrated=True
        )
        actual_pairs = [pair[:2] for pair in model.pairs]
        if actual_pairs != list(combinations(range(len(spec.classes)), 2)):
            raise ValueError(
                f"The model must hold each pair of {len(spec.classes)} classes once, not {actual_pairs}."
            )
        return model

    @property
    def pairs(self) -> list[ClassPair]:
        """The distinct class pairs, in the order of `margins`."""
        columns = list(ClassPair._fields)
        terms = (
            self.terms.select(columns).distinct().toArrow()
            if self._table.local is None
            else self._table.local
        )
        return sorted(
            ClassPair(**pair)
            for pair in terms.group_by(columns).aggregate([]).to_pylist()
        )

    def for_group(self, group_id: int) -> KernelModel:
        """Return a standalone model for one group."""
        return KernelModel(
            self.terms.filter(F.col(self.by) == group_id).drop(self.by),
            self.spec,
            self.calibrated,
        )

    def vote(self, df: DataFrame) -> DataFrame:
        """Score rows like `transform`, but without the cost of computing `probability`."""
        return self._score(df, calibrated=False)

    def pair_margins(self, examples: DataFrame) -> DataFrame:
        """Explode each example into one row per class pair that includes its label.

        Adds `class_a`, `class_b`, `pair_id` and `margin`. All groups must have the same classes.
        """
        entries = (
            F.struct(*map(F.lit, pair), F.col("margins")[index])
            for index, pair in enumerate(self.pairs)
        )
        pairs = F.array(*entries).cast(
            "array<struct<class_a: int, class_b: int, pair_id: long, margin: double>>"
        )
        scored_df = self.vote(examples).select(
            *quoted_column_names(examples), F.inline(pairs)
        )
        return scored_df.filter("label IN (class_a, class_b)")

    def similar_vectors(self, df: DataFrame, threshold: float) -> DataFrame:
        """Add `vector_id` and `similarity`, with one row per vector whose kernel value is at least `threshold`."""
        find_matches = partial(strong_similarities, threshold=threshold)
        matches_df = self._table.apply(
            df, find_matches, "array<struct<vector_id: long, similarity: double>>"
        )
        return matches_df.select(*quoted_column_names(df), F.inline("_result"))

    def tables(self) -> dict[str, DataFrame]:
        # Sort the files so that Parquet statistics can skip other groups when loading a single group.
        group_cols = [self.by] if self.by else []
        return {
            "terms": self.terms.hint("rebalance", *group_cols).sortWithinPartitions(
                *group_cols, "pair_id"
            )
        }

    def parameters(self) -> dict:
        return {
            "spec": self.spec.to_dict(),
            "calibrated": self.calibrated,
            "by": self.by,
        }

    @classmethod
    def restore(cls, version: Version, parameters: dict) -> KernelModel:
        spec = DatasetSpec.from_dict(parameters["spec"])
        return cls(
            version.read("terms"), spec, parameters["calibrated"], parameters["by"]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._score(dataset, self.calibrated)

    def _score(self, df: DataFrame, calibrated: bool) -> DataFrame:
        fields = "margins: array<double>, prediction: int" + (
            ", probability: array<double>" if calibrated else ""
        )
        options = {"class_count": len(self.spec.classes), "calibrated": calibrated}
        df = df.drop("margins", "prediction", "probability")
        if self._table.is_sharded:
            max_pairs = max(math.comb(len(self.spec.classes), 2), 1)
            metadata_table = self._table.without_vectors(max_pairs)
            margins_df = self._with_summed_margins(df, max_pairs)
            scored_df = metadata_table.apply(
                margins_df, partial(decide, **options), f"struct<{fields}>", "_margins"
            )
        else:
            scored_df = self._table.apply(
                df, partial(score, **options), f"struct<{fields}>"
            )
        return scored_df.select(*quoted_column_names(df), "_result.*")

    def _with_summed_margins(self, df: DataFrame, max_pairs: int) -> DataFrame:
        """Add `_margins` by summing per-shard margins in a fixed order, so identical rows get identical sums."""

        def compute_partial_margins(
            machines: list[BinarySVM], points: np.ndarray
        ) -> pa.ListArray:
            return from_matrix(margin_matrix(machines, points, max_pairs))

        keyed_df = with_row_key(df).withColumnRenamed(ROW_KEY, "_scored")
        features_df = keyed_df.select("_scored", "features", *filter(None, [self.by]))
        partials_df = self._table.apply(
            features_df, compute_partial_margins, "array<double>"
        ).dropna(subset="_result")
        zeros = F.array_repeat(F.lit(0.0), max_pairs)
        sorted_partials = F.sort_array(F.collect_list("_result"))
        total = F.aggregate(
            sorted_partials, zeros, lambda acc, x: F.zip_with(acc, x, operator.add)
        )
        return keyed_df.join(
            partials_df.groupBy("_scored").agg(total.alias("_margins")),
            "_scored",
            "left",
        )
