"""Detect licences using the Dice coefficient between sets of word bigrams.

A short notice barely affects the score of a long text, so each paragraph, line and sentence is compared as well
as the full text, as is each passage that matches a template's wording. Prefix filtering (Chaudhuri et al. 2006)
rules out most texts, which are then neither split nor shuffled. Case, punctuation, copyright statements
and the spelling of "licence" are ignored. No Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classiflora.llm.documents import DOCUMENT_KEY, document_key_columns, text_or_empty
from classiflora.llm.expressions import (
    let,
    ngrams,
    extract_words,
    span,
    split_with_offsets,
)
from classiflora.llm.licence_passages import find_passages
from classiflora.operators.distribution import (
    checkpoint_measured,
    join_lookup_table,
    write_scratch_table,
)

_LINE_BREAK = r"\n"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END = r"[.!?|]\h+(?=\S)"
_COPYRIGHT_STATEMENT = (
    r"(?:copyright(?: \(c\)| ©)?|\(c\)|©) \d{4}[^\n]*?(?:[.!?|]\h|\n|\z)"
)
_ROUNDING_TOLERANCE = 1e-9
_MAX_PREFIX_BIGRAMS = 1 << 16


def scan_licences(
    docs: DataFrame, templates: DataFrame, min_dice: float = 0.8
) -> DataFrame:
    """Match documents against licence templates, given as rows of `licence` and `text`.

    Returns one row per document, with duplicate rows counted once: `doc_id`, `text_hash`, its `matches`
    (`start` and `end` in code points, `licence`, `dice`), their distinct `licences`, and the `licence`
    and `dice` of the best match. A segment matches only its most similar template, with ties broken by
    ascending licence name. Overlapping matches of one licence are deduplicated, keeping the most similar
    and then the longest. If nothing matches, the arrays are empty and `licence` and `dice` are null. This
    includes null texts, texts of fewer than two words, and scans with no templates.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    templates = templates.dropna(subset=["licence", "text"])
    entry_bytes = 8 * F.size("template") + F.octet_length("licence") + 96
    template_index, metrics = checkpoint_measured(
        _index_templates_by_band(templates, min_dice), size=F.sum(entry_bytes)
    )
    entry = F.struct("licence", "template", "fewest", "most")
    templates_by_band = template_index.groupBy("band").agg(
        F.collect_list(entry).alias("near")
    )

    may_contain_match = _build_match_prefilter(template_index)
    prefiltered = write_scratch_table(
        _prefilter_documents(docs, may_contain_match), "suspects"
    )
    texts = prefiltered.dropna(subset="text")
    segments = _extract_candidate_segments(texts, may_contain_match).unionByName(
        _extract_passage_segments(texts, templates, min_dice)
    )
    segments = segments.withColumn("band", _size_band(F.size("bigrams")))
    candidates = join_lookup_table(
        segments,
        templates_by_band,
        metrics["size"],
        ["band"],
        ["doc_id", "start"],
        "left",
    )
    matches = _deduplicate_overlapping_matches(
        candidates.select(
            *DOCUMENT_KEY, "start", "end", F.inline(_best_template(min_dice))
        )
    )
    by_document = matches.unionByName(
        prefiltered.select(*DOCUMENT_KEY), allowMissingColumns=True
    ).groupBy(*DOCUMENT_KEY)
    doc_matches = by_document.agg(F.sort_array(F.collect_set("match")).alias("matches"))
    licences = F.sort_array(F.array_distinct("matches.licence"))
    return doc_matches.select(
        "*",
        licences.alias("licences"),
        F.inline_outer(_select_best_match(F.col("matches"))),
    )


def _normalise_spelling(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _mentions_copyright(lowered: Column) -> Column:
    return (
        lowered.contains("copyright") | lowered.contains("(c)") | lowered.contains("©")
    )


def _normalise_text(text: Column) -> Column:
    def strip_copyright_statements(lowered: Column) -> Column:
        return F.when(
            _mentions_copyright(lowered),
            F.regexp_replace(lowered, _COPYRIGHT_STATEMENT, " "),
        ).otherwise(lowered)

    return let(_normalise_spelling(text), strip_copyright_statements)


def _bigrams(words: Column) -> Column:
    """Return the distinct bigrams of `words` as 64-bit hashes."""
    return F.array_distinct(ngrams(words, 2, F.xxhash64))


def _with_bigrams(piece: Column) -> Column:
    return piece.withField(
        "bigrams", _bigrams(extract_words(_normalise_text(piece["value"])))
    )


def _full_text_segment() -> Column:
    return _with_bigrams(
        span(F.lit(0), F.length(text_or_empty()), value=text_or_empty())
    )


def _bigrams_by_length(text: Column) -> Column:
    """Return a text's distinct bigram hashes, longest bigram first, since those are rarest in ordinary text."""

    def build_sort_key(first: Column, second: Column) -> Column:
        return F.struct(
            -F.length(first) - F.length(second), F.xxhash64(first, second).alias("hash")
        )

    return F.array_distinct(
        F.sort_array(ngrams(extract_words(_normalise_text(text)), 2, build_sort_key))[
            "hash"
        ]
    )


def _size_band(size: Column) -> Column:
    return F.floor(4 * F.log2(size))


def _index_templates_by_band(templates: DataFrame, min_dice: float) -> DataFrame:
    """Index each template under every size band in which a segment could reach `min_dice` with it.

    An intersection is no larger than the smaller set, so set sizes can differ by a factor of at most (2 - dice) / dice.
    """
    max_size_ratio = (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
    size = F.size("template")
    return (
        templates.select("licence", _bigrams_by_length(F.col("text")).alias("template"))
        .filter(size > 0)
        .withColumns(
            {
                "fewest": F.ceil(size / max_size_ratio),
                "most": F.floor(size * max_size_ratio),
            }
        )
        .withColumn(
            "band",
            F.explode(
                F.sequence(_size_band(F.col("fewest")), _size_band(F.col("most")))
            ),
        )
    )


def _build_match_prefilter(templates: DataFrame) -> Column:
    """Build a predicate on the `piece` column that is false only if no part of the segment can match.

    A match shares at least `fewest` bigrams with its template, so it must contain one of the template's first
    `size - fewest + 1`. If there are too many prefix bigrams to inline in the query plan, every segment passes.
    """
    prefix = F.slice(
        "template", 1, (F.size("template") - F.col("fewest") + 1).cast("int")
    )
    hashes = (
        templates.select(F.explode(prefix)).distinct().take(_MAX_PREFIX_BIGRAMS + 1)
    )
    if not 0 < len(hashes) <= _MAX_PREFIX_BIGRAMS:
        return F.lit(bool(hashes))
    hash_literals = ", ".join(f"{value}L" for (value,) in hashes)
    return F.expr(f"exists(piece.bigrams, bigram -> bigram IN ({hash_literals}))")


def _prefilter_documents(docs: DataFrame, may_contain_match: Column) -> DataFrame:
    """Return every document's key, with `text` set to null unless some part of it could match.

    Texts that mention copyright are kept: a notice may be inside a statement that the full-text bigrams exclude.
    """
    full_texts = docs.select(
        *document_key_columns(), F.explode(F.array(_full_text_segment())).alias("piece")
    )
    text = F.col("piece.value")
    return full_texts.select(
        *DOCUMENT_KEY,
        F.when(may_contain_match | _mentions_copyright(F.lower(text)), text).alias(
            "text"
        ),
    )


def _extract_passage_segments(
    texts: DataFrame, templates: DataFrame, min_dice: float
) -> DataFrame:
    """Return the spans and `bigrams` of segments whose boundaries are determined by a template's wording."""
    normalised_templates = templates.select(
        _normalise_text(F.col("text")).alias("text")
    )
    passages = find_passages(
        texts.dropDuplicates(list(DOCUMENT_KEY)),
        normalised_templates,
        min_dice,
        _normalise_spelling,
    )
    return passages.select(
        *DOCUMENT_KEY, "start", "end", _bigrams(F.col("words")).alias("bigrams")
    )


def _extract_candidate_segments(
    texts: DataFrame, may_contain_match: Column
) -> DataFrame:
    """Return the spans and `bigrams` of each full text and of its candidate paragraphs, lines and sentences."""

    def add_subsegments(
        df: DataFrame, should_split: Column, parts: Column
    ) -> DataFrame:
        expanded = F.array_prepend(
            F.when(should_split, F.transform(parts, _with_bigrams)).otherwise(
                F.array()
            ),
            segment,
        )
        return df.select(*DOCUMENT_KEY, F.explode(expanded).alias("piece"))

    segment = F.col("piece")
    full_texts = texts.select(*DOCUMENT_KEY, _full_text_segment().alias("piece"))
    paragraphs = F.filter(
        _split_segment(segment, _PARAGRAPH_BREAK),
        lambda part: part["value"].contains("\n"),
    )
    blocks = add_subsegments(
        full_texts,
        may_contain_match,
        F.concat(paragraphs, _split_segment(segment, _LINE_BREAK)),
    )
    segments = add_subsegments(
        blocks,
        ~segment["value"].contains("\n") & may_contain_match,
        _split_segment(segment, _SENTENCE_END),
    )
    return segments.select(*DOCUMENT_KEY, "piece.start", "piece.end", "piece.bigrams")


def _split_segment(piece: Column, separator: str) -> Column:
    """Split a segment into spans with offsets into the full text. Return an empty array if there is only one part."""

    def to_absolute_span(part: Column) -> Column:
        return span(
            piece["start"] + part["start"],
            piece["start"] + part["end"],
            value=part["value"],
        )

    def build_subsegments(parts: Column) -> Column:
        return F.when(
            F.size(parts) > 1, F.transform(parts, to_absolute_span)
        ).otherwise(F.array())

    return let(split_with_offsets(piece["value"], separator), build_subsegments)


def _deduplicate_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best `match` from each group of overlapping matches of the same licence."""
    start, end = F.col("start"), F.col("end")
    window = Window.partitionBy(*DOCUMENT_KEY, "licence").orderBy(
        "start", "end", "dice"
    )
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.distinct().withColumn("opens", start >= max_previous_end)
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        *DOCUMENT_KEY, "licence", "run"
    )
    best = F.max_by(
        F.struct("start", "end", "licence", "dice"),
        F.struct("dice", end - start, -start),
    )
    return runs.agg(best.alias("match")).select(*DOCUMENT_KEY, "match")


def _best_template(min_dice: float) -> Column:
    """Select a segment's most similar template from its size band (`near`), provided it reaches `min_dice`."""
    size = F.size("bigrams")

    def score_template(entry: Column) -> Column:
        dice = (
            2
            * F.size(F.array_intersect("bigrams", entry["template"]))
            / (size + F.size(entry["template"]))
        )
        return F.struct(entry["licence"].alias("licence"), dice.alias("dice"))

    within_bounds = F.filter(
        "near", lambda entry: size.between(entry["fewest"], entry["most"])
    )
    return _select_best_match(
        F.filter(
            F.transform(within_bounds, score_template),
            lambda match: match["dice"] >= min_dice,
        )
    )


def _select_best_match(matches: Column) -> Column:
    """Return an array holding the `licence` and `dice` of the best match, or an empty array if there is none."""
    ranked = F.transform(
        matches,
        lambda match: F.struct(
            (-match["dice"]).alias("rank"), match["licence"].alias("name")
        ),
    )
    best = F.slice(F.sort_array(ranked), 1, 1)
    return F.transform(
        best,
        lambda entry: F.struct(
            entry["name"].alias("licence"), (-entry["rank"]).alias("dice")
        ),
    )
