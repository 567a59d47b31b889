"""Perplexity-based quality filtering with a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classiflora.llm.documents import drop_documents
from classiflora.llm.language_model import LanguageModel, fit_language_model
from classiflora.operators.distribution import (
    checkpoint,
    checkpoint_counted,
    write_scratch_table,
)
from classiflora.session import broadcast_bytes
from classiflora.sources.versions import VersionedFolder

_BINS_PER_DOUBLING = 256
_HOLDOUT_MODULUS = 4
_ID_BYTES = 32
# About three standard deviations of the per-token log loss, in bits.
_CHANCE_BITS = 20


@dataclass(frozen=True)
class QualityClassifier:
    """A language model and a table of perplexity `threshold` by `lang`. Some languages may have no threshold."""

    model: LanguageModel
    thresholds: DataFrame

    def classify(self, docs: DataFrame) -> DataFrame:
        """Classify whole documents by perplexity. Requires a `lang` column.

        Returns one row per distinct document and language: `doc_id`, `text_hash`, `lang`, `n_tokens`,
        `perplexity`, `threshold` and `keep`. The threshold is inclusive, and is the language's threshold
        scaled by a margin for sampling noise that shrinks with the token count. Null and blank texts
        have no perplexity and fail. If a language has no threshold, all of its documents pass.
        """
        scores = self.model.perplexities(docs)
        thresholds = F.broadcast(self.thresholds.withColumnRenamed("lang", "judged"))
        passes = F.coalesce(
            F.col("perplexity") <= F.col("threshold"), F.isnull("threshold")
        )
        joined = scores.join(
            thresholds, F.col("lang").eqNullSafe(F.col("judged")), "left"
        )
        noise_margin = F.pow(2, _CHANCE_BITS / F.sqrt(F.greatest("n_tokens", F.lit(1))))
        return (
            joined.drop("judged")
            .withColumn("threshold", F.col("threshold") * noise_margin)
            .withColumn("keep", passes)
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that pass `classify`, unchanged."""
        return drop_documents(docs, self.classify(docs).filter(~F.col("keep")))

    def save(self, path: str) -> int:
        """Save the classifier as a new version under `path` and return the version number."""
        folder = VersionedFolder(self.thresholds.sparkSession, path)
        version = folder.begin()
        self.model.write(version)
        version.write("thresholds", self.thresholds)
        return folder.commit(version).number

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> QualityClassifier:
        """Load a saved classifier, defaulting to the latest committed version."""
        stored = VersionedFolder(spark, path).load(version)
        return cls(LanguageModel.read(stored), stored.read("thresholds"))


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with `quality` 1 and never with `quality` 0 or as `toxic`."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = doc_labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    trusted_ids, count = checkpoint_counted(trusted_ids)
    if count * _ID_BYTES <= broadcast_bytes(docs.sparkSession):
        return docs.join(F.broadcast(trusted_ids), "doc_id", "left_semi")
    # Materialize the join: fitting reads its input three times and would shuffle the whole corpus each time.
    return write_scratch_table(docs.join(trusted_ids, "doc_id", "left_semi"), "trusted")


def fit_quality_classifier(
    trusted: DataFrame,
    quantile: float = 0.9,
    tolerance: float = 3.0,
    min_held_out: int = 3,
) -> QualityClassifier:
    """Fit a classifier on all of `trusted` (`doc_id`, `text`, `lang`). A null `lang` is a separate language.

    The model is trained on three quarters of the texts. The rest are held out to set each language's
    threshold: `tolerance` times the `quantile` of their perplexities. Calibrating on trusted text leaves
    a clean corpus intact, whereas calibrating on the corpus itself would always drop a fixed fraction. A
    language with fewer than `min_held_out` held-out texts falls back to the quantile pooled across languages.
    It gets no threshold only if it is missing from the model, or if the pooled holdout is also too small.
    """
    if not 0 < quantile <= 1 or tolerance <= 0:
        raise ValueError(
            "quantile must be above 0 and at most 1, and tolerance must be positive."
        )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0
    model = fit_language_model(trusted.filter(~is_held_out))
    scores = checkpoint(
        model.perplexities(trusted.filter(is_held_out), waves=1).select(
            "lang", "perplexity"
        )
    )

    def compute_thresholds(df: DataFrame) -> dict[str | None, float]:
        quantiles = perplexity_quantiles(df, quantile).filter(
            F.col("n") >= min_held_out
        )
        return {row.lang: row.perplexity * tolerance for row in quantiles.collect()}

    thresholds = compute_thresholds(scores)
    languages = model.vocabulary.languages
    if len(thresholds) < len(languages) and (
        pooled := compute_thresholds(scores.withColumn("lang", F.lit("all")))
    ):
        thresholds = dict.fromkeys(languages, pooled["all"]) | thresholds
    thresholds_df = trusted.sparkSession.createDataFrame(
        list(thresholds.items()), "lang string, threshold double"
    )
    return QualityClassifier(model, checkpoint(thresholds_df.coalesce(1)))


def perplexity_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the given quantile of `perplexity` per `lang`, rounded up by less than 0.3%.

    Uses a histogram of all `n` scores to avoid sorting a language's documents in a single task.
    """
    bin_index = F.ceil(F.log2("perplexity") * _BINS_PER_DOUBLING).alias("bin")
    histogram = scores.dropna(subset="perplexity").groupBy("lang", bin_index).count()
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("bin")) / F.sum("count").over(
        lang_window
    )
    quantile_value = F.pow(
        2, F.min(F.when(F.col("share") >= quantile, F.col("bin"))) / _BINS_PER_DOUBLING
    )
    with_cdf = histogram.withColumn("share", cdf)
    return with_cdf.groupBy("lang").agg(
        quantile_value.alias("perplexity"), F.sum("count").alias("n")
    )
