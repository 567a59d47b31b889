"""Detect and remove benchmark contamination in training documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each benchmark item is
split into sliding windows of `window_words` words; a shorter item forms a single window. A word in a
document is contaminated if it falls within an occurrence of any benchmark window.

Document windows are first checked against a broadcast Bloom filter. The few remaining candidates are then
compared with the benchmark word for word, so the result is exact. No Python worker is involved.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.functions.columns import quoted_column_names
from classiflora.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    checkpoint_and_broadcast_if_small,
    drop_documents,
    document_key_columns,
    text_or_empty,
)
from classiflora.llm.expressions import (
    single_bit_mask,
    indices,
    concat_replacing_spans,
    merge_spans,
    span,
)
from classiflora.operators.distribution import (
    checkpoint_measured,
    join_lookup_table,
    write_scratch_table,
)
from classiflora.session import broadcast_bytes

WINDOW_WORDS = 10

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SLOT_BYTES = 32


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Match each document's full text against a benchmark with `item_id` and `text` columns.

    Returns one row per distinct document: `doc_id`, `text_hash`, `n_words`, `item_ids` (sorted ids of the
    matching items), `hit_words` (spans of contaminated word positions) and `n_hit` (contaminated word
    count). Null and empty texts have no words in either input. An item with a null id still matches but
    is omitted from `item_ids`. An empty benchmark matches nothing.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    entry_bytes = F.octet_length("window") + 32 * (F.size("item_ids") + 2)
    windows, metrics = checkpoint_measured(
        _build_benchmark_windows(benchmark, window_words), size=F.sum(entry_bytes)
    )
    window_lengths = [
        row.length for row in windows.select("length").distinct().collect()
    ] or [window_words]

    candidates = write_scratch_table(
        _candidates(docs, _build_bloom_filter(windows), window_lengths), "candidates"
    )
    verified = join_lookup_table(
        candidates,
        windows.select("window", "item_ids"),
        metrics["size"],
        ["window"],
        ["doc_id", "start"],
        "left",
    )
    hit_span = F.when(
        F.col("item_ids").isNotNull(),
        span(F.col("start"), F.col("start") + F.col("length")),
    )
    findings = verified.groupBy(*DOCUMENT_KEY, "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        merge_spans(F.sort_array(F.collect_set(hit_span))).alias("hit_words"),
    )
    n_hit = F.aggregate(
        "hit_words",
        F.lit(0).cast("long"),
        lambda acc, hit: acc + hit["end"] - hit["start"],
    )
    return findings.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the uncontaminated rows unchanged, including those with null or empty text."""
    return drop_documents(
        docs, find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from `text`, keeping all rows and preserving nulls."""
    findings = find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    joined, finding = join_findings(
        docs,
        checkpoint_and_broadcast_if_small(findings.select(*DOCUMENT_KEY, "hit_words")),
    )
    hit_words = finding["hit_words"]
    leading_separators = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all("text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    cleaned_text = F.when(
        hit_words.isNotNull(),
        F.concat(leading_separators, concat_replacing_spans(words, hit_words, "")),
    ).otherwise(F.col("text"))
    return joined.withColumn("text", cleaned_text).select(*quoted_column_names(docs))


def _tokenize_words() -> Column:
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercase_text, F.lit(f"[^{_SEPARATORS}]+"), 0).alias(
        "words"
    )


def _slice_word_window() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark window with its `length`, its `hash` and the `item_ids` that contain it."""
    items = benchmark.select("item_id", _tokenize_words()).withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    )
    windows = items.filter("length > 0").withColumn(
        "start", F.explode(indices(F.size("words") - F.col("length") + 1))
    )
    return windows.groupBy(
        F.array_join(_slice_word_window(), " ").alias("window"), "length"
    ).agg(
        F.min(F.xxhash64(_slice_word_window())).alias("hash"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _with_slot_and_signature(df: DataFrame) -> DataFrame:
    num_slots = max(1, broadcast_bytes(df.sparkSession) // _SLOT_BYTES)
    first_bit, second_bit, third_bit = (
        single_bit_mask(F.shiftrightunsigned("hash", shift)) for shift in (46, 52, 58)
    )
    signature = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    return df.withColumns(
        {"slot": F.pmod("hash", F.lit(num_slots)), "signature": signature}
    )


def _build_bloom_filter(windows: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of window hashes that fits the broadcast limit regardless of benchmark size.

    Each hash sets three bits in its slot. Saturated slots cause more false positives, but never false negatives.
    """
    return (
        _with_slot_and_signature(windows)
        .groupBy("slot")
        .agg(F.bit_or("signature").alias("signatures"))
    )


def _candidates(
    docs: DataFrame, bloom_filter: DataFrame, window_lengths: list[int]
) -> DataFrame:
    """Return the windows that pass the Bloom filter, with placeholders so that every document has a row."""
    windows = (
        docs.select(*document_key_columns(), _tokenize_words())
        .withColumn("length", F.explode(F.lit(window_lengths)))
        .withColumn(
            "start", F.explode_outer(indices(F.size("words") - F.col("length") + 1))
        )
        .withColumn("hash", F.xxhash64(_slice_word_window()))
    )
    probed = _with_slot_and_signature(windows).join(
        F.broadcast(bloom_filter), "slot", "left"
    )
    might_match = F.col("start").isNotNull() & (
        F.col("signatures").bitwiseAND(F.col("signature")) == F.col("signature")
    )
    is_placeholder = (F.coalesce("start", F.lit(0)) == 0) & (
        F.col("length") == window_lengths[0]
    )
    return probed.filter(might_match | is_placeholder).select(
        *DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        "start",
        "length",
        F.when(might_match, F.array_join(_slice_word_window(), " ")).alias("window"),
    )
