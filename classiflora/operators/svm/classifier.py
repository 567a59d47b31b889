"""An RBF-kernel support vector classifier implemented as a `pyspark.ml` estimator."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.operators.distribution import checkpoint, repartition_if_small
from classiflora.operators.records import assign_row_ids
from classiflora.operators.svm.calibration import fit_sigmoids
from classiflora.operators.svm.model import KernelModel
from classiflora.operators.svm.pair_fit import FitOptions, Hyperparameters
from classiflora.operators.svm.training import fit_pairs, assign_fold, pooled_variance
from classiflora.spec import DatasetSpec

CALIBRATION_FOLDS = 5


class KernelSVC(Estimator):
    """Fits one soft-margin SVM per class pair, separately for each value of `by` if given.

    All rows contribute to the objective, but each decision function is limited to
    `options.landmarks` basis vectors, which keeps model size and per-row cost constant. With
    `probability`, sigmoids are fitted to out-of-fold margins. The result depends on the data and
    `options.seed`, not on row order or partitioning. The `id` column, if present, must be unique.
    Fitting fails on an empty training set unless `by` or `allow_empty` is set.
    """

    penalty = Param(
        Params._dummy(),
        "penalty",
        "cost C of margin violations",
        TypeConverters.toFloat,
    )
    gamma = Param(
        Params._dummy(), "gamma", "kernel width: 'auto', 'scale' or a positive number"
    )

    def __init__(
        self,
        spec: DatasetSpec,
        penalty: float = 1.0,
        gamma: str | float = "auto",
        probability: bool = False,
        by: str | None = None,
        options: FitOptions = FitOptions(),
        allow_empty: bool = False,
    ):
        super().__init__()
        if probability and by:
            raise ValueError("Probabilities are not available for per-group models.")
        self.spec = spec
        self.probability = probability
        self.by = by
        self.allow_empty = allow_empty or bool(by)
        self.options = replace(options, folds=CALIBRATION_FOLDS if probability else 0)
        self._set(penalty=penalty, gamma=gamma)

    def _fit(self, dataset: DataFrame) -> KernelModel:
        examples = _prepare_training_rows(dataset, self.by)
        gamma_param = self.getOrDefault(self.gamma)
        gamma = (
            1 / len(self.spec.features)
            if gamma_param in ("auto", "scale")
            else float(gamma_param)
        )
        param_grid = [Hyperparameters(self.getOrDefault(self.penalty), gamma)]
        fits = fit_pairs(
            examples,
            self.spec,
            param_grid,
            self.options,
            self.allow_empty,
            scale_gamma=gamma_param == "scale",
        )
        model = _build_model(
            fits.withColumn("variant", F.lit(0)), self.spec, self.by, F.col("group")
        )
        return self._calibrate(model, fits, examples) if self.probability else model

    def _calibrate(
        self, model: KernelModel, fits: DataFrame, examples: DataFrame
    ) -> KernelModel:
        fold_fits_df = fits.withColumn(
            "variant", F.explode(F.sequence(F.lit(1), F.lit(self.options.folds)))
        )
        out_of_fold_model = _build_model(
            fold_fits_df, self.spec, "fold", F.col("variant") - 1
        )
        calibration_df = repartition_if_small(examples).withColumn(
            "fold", assign_fold(self.options)
        )
        sigmoids = fit_sigmoids(out_of_fold_model.pair_margins(calibration_df))
        entries = (
            F.lit(item)
            for pair_id, sigmoid in sigmoids.items()
            for item in (pair_id, list(sigmoid.or_prior()))
        )
        sigmoid_params = F.create_map(*entries).cast("map<int, array<double>>")[
            F.col("pair_id").cast("int")
        ]
        terms = model.terms.withColumns(
            {"sigmoid_a": sigmoid_params[0], "sigmoid_b": sigmoid_params[1]}
        )
        return KernelModel(terms, self.spec, calibrated=True)


def fit_param_grid(
    examples: DataFrame,
    spec: DatasetSpec,
    param_grid: Sequence[Hyperparameters],
    options: FitOptions = FitOptions(),
) -> KernelModel:
    """Fit all grid entries in shared passes. The model is grouped by `setting`, the index into `param_grid`."""
    fits = fit_pairs(_prepare_training_rows(examples, None), spec, param_grid, options)
    return _build_model(
        fits.withColumn("variant", F.lit(0)), spec, "setting", F.col("setting")
    )


def resolve_gamma(gamma_param: str | float, examples: DataFrame, width: int) -> float:
    """Resolve gamma to a number: 'auto' is `1 / width`, and 'scale' divides that by the pooled feature variance."""
    if gamma_param == "auto":
        return 1 / width
    if gamma_param == "scale":
        return 1 / (width * examples.agg(pooled_variance(width)).first()[0])
    return float(gamma_param)


def _prepare_training_rows(dataset: DataFrame, by: str | None) -> DataFrame:
    group = (F.col(by) if by else F.lit(0)).cast("long").alias("group")
    columns = [
        group,
        F.col("features").cast("array<double>"),
        F.col("label").cast("int"),
    ]
    if "id" in dataset.columns:
        return dataset.select("id", *columns).dropna()
    return checkpoint(assign_row_ids(dataset.select(*columns).dropna()))


def _build_model(
    fits: DataFrame, spec: DatasetSpec, by: str | None, group: Column
) -> KernelModel:
    """Build an uncalibrated model from each fit's `variant`, storing `group` in the column named by `by`."""
    terms = fits.select(
        "*", F.posexplode_outer("vectors").alias("position", "vector")
    ).select(
        *([group.alias(by)] if by else []),
        (F.col("class_a") * len(spec.classes) + F.col("class_b"))
        .cast("long")
        .alias("pair_id"),
        "class_a",
        "class_b",
        "gamma",
        F.coalesce(F.get("intercepts", "variant"), F.lit(0.0)).alias("intercept"),
        *(
            F.lit(None).cast("double").alias(name)
            for name in ("sigmoid_a", "sigmoid_b")
        ),
        F.col("position").cast("long").alias("vector_id"),
        F.get(F.get("weights", "variant"), "position").alias("weight"),
        "vector",
    )
    return KernelModel(terms, spec, calibrated=False, by=by)
