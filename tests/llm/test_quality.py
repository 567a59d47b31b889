from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from classiflora.llm import word_classes
from classiflora.llm.kneser_ney import ModelShard, pack, unpack, unpack_ngrams
from classiflora.llm.language_model import RARE_TOKEN_BITS, fit_language_model
from classiflora.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    perplexity_quantiles,
    filter_trusted_documents,
)
from classiflora.llm.tables import read_corpus_table
from classiflora.llm.word_classes import FIRST_WORD, START, encode
from classiflora.session import BROADCAST_BYTES, TASK_BYTES, changed_settings
from tests.llm.support import (
    assert_clashing_columns_unchanged,
    prose,
    get_shuffle_file_sizes,
    read_parquet_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of standard interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[list[int]], vocab_size: int):
        self._symbols, self._counts = vocab_size, {
            3: Counter(ngram for text in texts for ngram in self._trigrams(text))
        }
        for order in (2, 1):
            self._counts[order] = Counter(
                ngram[1:] for ngram in self._counts[order + 1]
            )
        self._discounts = {
            order: self._estimate(Counter(counts.values()))
            for order, counts in self._counts.items()
        }
        self._total, self._taken = Counter(), Counter()
        for order, counts in self._counts.items():
            for ngram, count in counts.items():
                self._total[ngram[:-1]] += count
                self._taken[ngram[:-1]] += self._discounts[order][min(count, 3)]

    def perplexity(self, text: list[int]) -> float:
        rare_bits = RARE_TOKEN_BITS * sum(symbol < FIRST_WORD for symbol in text)
        return 2 ** (
            (
                rare_bits
                - sum(math.log2(self._chance(ngram)) for ngram in self._trigrams(text))
            )
            / len(text)
        )

    def _chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self._chance(ngram[1:]) if len(ngram) > 1 else 1 / self._symbols
        )
        count = self._counts[len(ngram)][ngram]
        total = self._total[ngram[:-1]]
        discounted_count = count - self._discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self._taken[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    @staticmethod
    def _trigrams(text: list[int]):
        return zip([START, START, *text], [START, *text], text)

    @staticmethod
    def _estimate(count_freqs: Counter) -> list[float]:
        if count_freqs[1] and count_freqs[2] and count_freqs[3]:
            discounts = [
                k
                - (k + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[k + 1]
                / count_freqs[k]
                for k in (1, 2, 3)
            ]
            if all(0 < discount < k for k, discount in enumerate(discounts, start=1)):
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Return the sample documents, their labels, and a classifier trained only on even document IDs."""
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    return (
        docs,
        labels,
        fit_quality_classifier(
            filter_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 26])
def test_sharded_perplexities_match_reference_model(
    spark, data_root, large_data_plans, broadcast_bytes
):
    docs = read_corpus_table(
        spark, str(data_root / "sf0.001"), "documents"
    ).repartition(3)
    with changed_settings(spark, {BROADCAST_BYTES: str(broadcast_bytes)}):
        model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    assert model.layout.shards > 10 and model.layout.crowded
    assert (model.vocabulary.shared is None) == (broadcast_bytes == 0)

    vocabulary = model.vocabulary
    vocab_by_lang = defaultdict(dict)
    encoded = defaultdict(dict)
    for word in vocabulary.words.collect():
        vocab_by_lang[word.lang][word.token] = word.symbol
    assert all(
        sorted(token_ids.values())
        == list(range(FIRST_WORD, FIRST_WORD + len(token_ids)))
        for token_ids in vocab_by_lang.values()
    )
    for doc in read_parquet_rows(data_root / "sf0.001", "documents"):
        encoded[doc["lang"]][doc["doc_id"]] = encode(
            doc["text"], vocab_by_lang[doc["lang"]]
        ).tolist()
    expected = {}
    for texts in encoded.values():
        reference = ReferenceKneserNeyModel(
            [text for doc_id, text in texts.items() if doc_id % 2 == 0], vocabulary.size
        )
        expected |= {
            doc_id: reference.perplexity(text) for doc_id, text in texts.items()
        }
    assert dict(
        collect_sorted_rows(model.perplexities(docs), "doc_id", "perplexity")
    ) == pytest.approx(expected, rel=1e-6)


def test_word_order_affects_perplexity_of_infrequent_words(spark):
    frequent = prose(1, 3000)
    infrequent = prose(2, 200)
    model = fit_language_model(
        spark.createDataFrame(
            [(1, frequent, None)] * 3 + [(2, infrequent, None)] * 2, SCHEMA
        )
    )
    docs = spark.createDataFrame(
        [(1, infrequent, None), (2, " ".join(reversed(infrequent.split())), None)],
        SCHEMA,
    )
    scores = dict(collect_sorted_rows(model.perplexities(docs), "doc_id", "perplexity"))
    assert 100 * scores[1] < scores[2]


def test_conditional_probabilities_sum_to_one(sample):
    model = sample[2].model
    (shard_row,), base = (
        model.shards.select("unigrams", "bigrams", "trigrams").collect(),
        model.smoothing.value.base,
    )
    ngram_tables = [unpack_ngrams(packed) for packed in shard_row]
    symbols = np.arange(base)
    shard = ModelShard(*ngram_tables, model.smoothing.value)
    for context in [*ngram_tables[-1][0, ::5000], base * base - 1]:
        contexts = np.full(base, context)
        assert shard.alone(contexts // base**2, symbols) @ shard.factors(
            contexts, symbols
        ) == pytest.approx(1)


def test_keep_rates_on_held_out_labels(sample):
    docs, labels, classifier = sample
    classified = classifier.classify(docs).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        classified.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.15


def test_handles_edge_case_rows(spark, sample):
    docs, labels, classifier = sample
    trusted_text = (
        filter_trusted_documents(docs, labels)
        .filter("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # The spam text is synthetic test data.
    rows = [
        (1, None, "en"),
        (2, " ", "en"),
        (3, "BUY!! NOW!! " * 50, "en"),
        (4, "BUY!! " * 50, "xx"),
        (5, None, None),
    ]
    rows += [
        (6, trusted_text, "en"),
        (6, trusted_text, "en"),
        (None, trusted_text, "en"),
    ]
    rows += [(None, "$$$ x " * 90, "en"), (7, f"{trusted_text} " * 300, "en")]
    filtered = classifier.filter(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    assert Counter(row.doc_id for row in filtered) == Counter([4, 5, 6, 6, None, 7])
    assert_clashing_columns_unchanged(filtered)
    assert classifier.classify(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_save_and_load_preserve_predictions(spark, sample, tmp_path, either_plan):
    docs, _, classifier = sample
    assert classifier.save(str(tmp_path)) == 1
    reloaded = QualityClassifier.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        reloaded.classify(docs.repartition(5))
    ) == collect_sorted_rows(classifier.classify(docs))


@pytest.mark.parametrize("trusted", [0, 6])
def test_keeps_all_documents_when_training_data_is_insufficient(spark, trusted):
    rows = [(doc_id, "so so." * (doc_id + 1), "en") for doc_id in range(trusted)]
    classifier = fit_quality_classifier(
        spark.createDataFrame(rows, SCHEMA), min_held_out=6
    )
    classified = classifier.classify(
        spark.createDataFrame([(1, prose(1, 200), "en")], SCHEMA)
    )
    assert collect_sorted_rows(classified, "doc_id", "threshold", "keep") == [
        (1, None, True)
    ]


def test_classifies_languages_with_few_held_out_documents(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    docs = docs.withColumn("lang", F.nullif("lang", F.lit("fr")))
    classifier = fit_quality_classifier(filter_trusted_documents(docs, labels))
    # The spam text is synthetic test data.
    rows = [
        (1, text, lang)
        for lang in ("en", "de", "es", None)
        for text in (" ", "BUY!! NOW!! " * 50)
    ]
    assert classifier.filter(spark.createDataFrame(rows, SCHEMA)).isEmpty()
    assert all(
        row.keep
        for row in classifier.classify(filter_trusted_documents(docs, labels)).collect()
    )


def test_trusted_documents_exclude_toxic_conflicting_and_missing_labels(
    spark, either_plan
):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 1, 0),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    docs = table(spark, [(doc_id, "x") for doc_id in (1, 2, 3, 4, 5, 6, None)])
    assert collect_sorted_rows(filter_trusted_documents(docs, labels), "doc_id") == [
        (1,),
        (2,),
    ]


def test_quantiles_per_language(spark):
    scores = (
        [("en", float(value)) for value in range(1, 101)]
        + [(None, 8.0)] * 3
        + [("de", None)]
    )
    quantiles = perplexity_quantiles(
        spark.createDataFrame(scores, "lang string, perplexity double"), 0.9
    )
    assert dict(quantiles.drop("n").collect()) == pytest.approx(
        {"en": 90, None: 8}, rel=0.003
    )


def test_encodes_rare_and_repeated_tokens_as_word_classes():
    word_id = FIRST_WORD
    class_names = (
        "LOWER CAPITALISED UPPER NUMBER MIXED PUNCTUATION LOWER REPEAT".split()
    )
    symbols = encode(
        "the cat Cat CAT 42 c4t?! dog dog the the the the", {"the": word_id}
    ).tolist()
    assert symbols == [
        word_id,
        *(getattr(word_classes, name) for name in class_names),
        word_id,
        word_id,
        word_id,
        word_classes.REPEAT,
    ]


def test_pack_unpack_round_trip():
    numbers = np.sort(np.random.default_rng(1).integers(0, 2**62, 1000))
    assert (unpack(pack(numbers)) == numbers).all()


def test_batched_scoring_of_large_corpus_cleans_up_shuffle_files(spark, tmp_path):
    rows = [
        (doc_id % 150 or None, prose(doc_id % 150, 2000), "en") for doc_id in range(200)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    text_bytes = sum(len(row[1]) for row in rows)
    files_before = get_shuffle_file_sizes(spark)
    with changed_settings(spark, {TASK_BYTES: str(text_bytes // 8)}):
        model = fit_language_model(docs)
        scores = model.perplexities(docs)
        actual = Counter(scores.collect())
    assert (
        sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in files_before
        )
        < text_bytes / 2
    )
    assert len(actual) == 150 and actual == Counter(
        model.perplexities(docs, waves=1).collect()
    )


def test_fit_and_classify_clean_up_shuffle_files(spark):
    rows = [(doc_id, prose(doc_id % 100, 2000 + doc_id), "en") for doc_id in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    files_before = get_shuffle_file_sizes(spark)
    classified = fit_quality_classifier(docs).classify(docs)
    assert len(classified.collect()) == 200
    remaining_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in files_before
    )
    assert remaining_bytes < sum(len(row[1]) for row in rows) / 2
