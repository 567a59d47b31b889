"""Corpus-wide deduplication of repeated text by grouping text units on their digests.

The first pass groups all lines or paragraphs and a sparse sample of word windows. It finds every long repeated
passage, but not its exact boundaries. The second pass groups every window near those boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classiflora.functions.columns import quoted_column_names
from classiflora.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    document_key_columns,
    sanitize_utf8,
)
from classiflora.llm.expressions import span
from classiflora.llm.text_units import Unit, Units
from classiflora.session import ship_package

_UNIT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "digest": pa.binary(),
        "around": pa.int64(),
    }
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
# Sentinel for a unit whose occurrences have different context checksums.
_MIXED_CHECKSUM = -1


def find_repeats(docs: DataFrame, splitter: Units = Units()) -> DataFrame:
    """Return `doc_id`, `text_hash`, `start` and `end` for every occurrence of a unit after the first.

    Occurrences are ordered by `doc_id` (nulls last), then by position; repeats within a document also count.
    Duplicate rows are treated as one document, so they are not repeats of each other. Spans may overlap.
    """
    ship_package(docs.sparkSession)
    text = sanitize_utf8().alias("text")
    flagged = _flag_repeated_units(
        docs.select(*document_key_columns(), text),
        lambda doc_text: splitter.of(doc_text.as_py()),
    )
    if splitter.passage_words is not None:
        unit_flags = F.struct("start", "end", "is_repeat", "near_border")
        joined, finding = join_findings(
            docs,
            flagged.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(unit_flags).alias("verdicts")
            ),
            "inner",
        )
        candidate_docs = joined.select(
            *document_key_columns(), text, finding["verdicts"].alias("verdicts")
        )
        flagged = _flag_repeated_units(
            candidate_docs,
            lambda doc_text, flags: splitter.at_borders(
                doc_text.as_py(), *_fields(flags)
            ),
        )
    return flagged.filter("is_repeat").select(*DOCUMENT_KEY, "start", "end")


def remove_repeats(docs: DataFrame, splitter: Units = Units()) -> DataFrame:
    """Remove the `find_repeats` spans from `text`, and add `removed` with their offsets in the original text.

    A span that extends into a retained line removes either at least `min_chars` of it or none. No rows are
    dropped. Texts without repeats are unchanged, nulls stay null, and fully repeated texts become empty.
    Duplicate rows get identical results.
    """
    repeats = find_repeats(docs, splitter).groupBy(*DOCUMENT_KEY)
    spans_by_doc = repeats.agg(
        F.sort_array(F.collect_set(span(F.col("start"), F.col("end")))).alias("repeats")
    )
    # A roughly constant fraction of any corpus has repeats, so these findings are too large to broadcast.
    joined, finding = join_findings(docs, spans_by_doc)
    spans = finding["repeats"]

    @F.arrow_udf("text string, removed array<struct<start: int, end: int>>")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists)
        results = [
            (
                splitter.cut(text.as_py(), zip(*_fields(doc_spans)))
                if doc_spans.is_valid
                else (None, [])
            )
            for text, doc_spans in rows
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    result = remove_spans(F.when(spans.isNotNull(), sanitize_utf8()), spans)
    cleaned = joined.withColumns(
        {"text": F.coalesce(result["text"], "text"), "removed": result["removed"]}
    )
    return cleaned.select(*quoted_column_names(docs.drop("removed")), "removed")


def _flag_repeated_units(
    df: DataFrame, units_of: Callable[..., list[Unit]]
) -> DataFrame:
    """Extract units by applying `units_of` to each row's non-key columns, and flag duplicates by digest.

    Returns only units with at least one flag set. `is_repeat` means an identical unit occurs earlier.
    `near_border` marks a window that is a repeat, or whose occurrences have different surrounding words.
    """
    unit_schema = StructType.fromDDL("start int, end int, digest binary, around long")
    units = df.mapInArrow(
        partial(_extract_batch_units, units_of),
        StructType([*df.select(*DOCUMENT_KEY).schema, *unit_schema]),
    )

    # Digests are skewed: one unit may occur in a third of all documents. Only its first occurrence in each
    # batch needs ranking by digest; the rest are known duplicates and are salted by document.
    is_batch_duplicate = F.isnull("digest")
    salted = units.withColumn("salt", F.when(is_batch_duplicate, F.hash(*DOCUMENT_KEY)))
    ordered_window = Window.partitionBy("digest", "salt").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_checksum = F.min("around").over(unbounded_window)
    max_checksum = F.max("around").over(unbounded_window)
    is_repeat = is_batch_duplicate | (F.rank().over(ordered_window) > 1)
    near_border = F.isnotnull("around") & (
        is_repeat | (min_checksum == _MIXED_CHECKSUM) | (min_checksum != max_checksum)
    )
    flagged = salted.select(
        *DOCUMENT_KEY,
        "start",
        "end",
        is_repeat.alias("is_repeat"),
        near_border.alias("near_border"),
    )
    return flagged.filter("is_repeat OR near_border")


def _extract_batch_units(
    units_of: Callable[..., list[Unit]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each batch's units, keeping the digest only on a unit's first occurrence in the batch.

    That occurrence gets `_MIXED_CHECKSUM` if the unit's context checksums differ within the batch.
    """
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        doc_keys = list(zip(*sorted_batch.select(DOCUMENT_KEY).to_pydict().values()))
        unique_docs = sorted_batch.filter(
            [key != previous for key, previous in zip(doc_keys, [None, *doc_keys])]
        )
        units_per_doc = [
            pa.array(units_of(*row), _UNIT_TYPE)
            for row in zip(*unique_docs.drop_columns(DOCUMENT_KEY).columns)
        ]
        unit_doc_keys = unique_docs.select(DOCUMENT_KEY).take(
            np.repeat(np.arange(len(units_per_doc)), list(map(len, units_per_doc)))
        )
        start, end, digest, checksum = pa.concat_arrays(units_per_doc).flatten()

        indices = pa.array(np.arange(len(digest), dtype=np.int32))
        first_indices = pc.index_in(digest, digest)
        mixed_indices = first_indices.filter(
            pc.not_equal(checksum, checksum.take(first_indices))
        )
        checksum = pc.if_else(
            pc.is_in(indices, mixed_indices), _MIXED_CHECKSUM, checksum
        )
        digest = pc.if_else(pc.equal(first_indices, indices), digest, None)
        yield pa.record_batch(
            [*unit_doc_keys.columns, start, end, digest, checksum],
            [*DOCUMENT_KEY, *_UNIT_TYPE.names],
        )


def _fields(structs: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy(zero_copy_only=False) for field in structs.values.flatten()]
