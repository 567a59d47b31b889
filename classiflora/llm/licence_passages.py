"""Find passages that match a template's wording, regardless of line or sentence boundaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classiflora.llm.documents import DOCUMENT_KEY
from classiflora.llm.expressions import (
    WORD_SEPARATOR_PATTERN,
    let,
    merge_spans,
    ngrams,
    extract_words,
    span,
    split_with_offsets,
)
from classiflora.operators.distribution import checkpoint_counted, join_lookup_table

# Maximum number of consecutive unmatched words within a passage, such as a name filled into a template.
MAX_GAP_WORDS = 8

_TRIGRAM_BYTES = 64


def find_passages(
    texts: DataFrame,
    templates: DataFrame,
    min_coverage: float,
    normalise: Callable[[Column], Column],
) -> DataFrame:
    """Find spans that contain at least `min_coverage` of a template's word trigrams, merging any that overlap.

    `texts` has one row per document with its key and `text`, and `templates` has a normalised `text`. Returns the
    document key, `start` and `end` offsets in code points, and the `words` after applying `normalise`.
    """
    keyed_texts = texts.select(F.struct(*DOCUMENT_KEY).alias("document"), "text")
    spans = _split_at_gaps(
        _find_shared_trigrams(keyed_texts, templates, normalise), min_coverage
    )
    spans_by_document = spans.groupBy("document").agg(
        F.sort_array(F.collect_set("stretch")).alias("stretches")
    )

    def build_passages(words: Column) -> Column:
        def build_passage(word_span: Column) -> Column:
            first, last = word_span["start"], word_span["end"]
            normalised_words = F.transform(
                F.slice(words, first + 1, last - first + 1)["value"], normalise
            )
            return span(
                words[first]["start"], words[last]["end"], words=normalised_words
            )

        return F.transform(merge_spans(F.col("stretches")), build_passage)

    passages = let(
        split_with_offsets(F.col("text"), WORD_SEPARATOR_PATTERN), build_passages
    )
    return keyed_texts.join(spans_by_document.hint("merge"), "document").select(
        "document.*", F.inline(passages)
    )


def _find_shared_trigrams(
    texts: DataFrame, templates: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Join documents to templates on `trigram`. `place` is the word index and `size` the template's trigram count."""
    trigram_sets = templates.select(
        F.array_distinct(ngrams(extract_words(F.col("text")), 3, F.xxhash64)).alias(
            "own"
        )
    ).distinct()
    template_trigrams, count = checkpoint_counted(
        trigram_sets.select(
            F.xxhash64("own").alias("template"),
            F.size("own").alias("size"),
            F.explode("own").alias("trigram"),
        )
    )
    words = F.transform(F.split("text", WORD_SEPARATOR_PATTERN), normalise)
    doc_trigrams = texts.select(
        "document", F.posexplode(ngrams(words, 3, F.xxhash64)).alias("place", "trigram")
    )
    return join_lookup_table(
        doc_trigrams,
        template_trigrams,
        _TRIGRAM_BYTES * count,
        ["trigram"],
        ["document", "place"],
    )


def _split_at_gaps(shared_trigrams: DataFrame, min_coverage: float) -> DataFrame:
    """Split shared trigrams into spans at long gaps. The end of each `stretch` is an inclusive word index."""
    position = F.col("place")
    window = Window.partitionBy("document", "template").orderBy("place")
    flagged = shared_trigrams.withColumn(
        "opens", position - F.lag(position).over(window) - 3 > MAX_GAP_WORDS
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "document", "template", "size", "run"
    )
    word_span = span(F.min(position), F.max(position) + 2)
    coverage = F.count_distinct("trigram") / F.col("size")
    return runs.agg(word_span.alias("stretch"), coverage.alias("share")).filter(
        F.col("share") >= min_coverage
    )
