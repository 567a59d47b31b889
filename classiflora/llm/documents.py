"""Document keys and helpers for joining findings back to their documents.

The join key is (`doc_id`, `text_hash`). Rows with the same id and text are therefore one document,
while rows with different text stay distinct even if their ids are equal or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.operators.distribution import broadcast_if_small, checkpoint_measured

DOCUMENT_KEY = ("doc_id", "text_hash")
_ROW_OVERHEAD_BYTES = 32


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python workers can decode the column."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, computed from `doc_id` and `text`."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def drop_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in `doc_keys`."""
    return join_findings(
        docs,
        checkpoint_and_broadcast_if_small(doc_keys.select(*DOCUMENT_KEY)),
        "left_anti",
    )[0]


def keep_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is in `doc_keys`."""
    return join_findings(
        docs,
        checkpoint_and_broadcast_if_small(doc_keys.select(*DOCUMENT_KEY)),
        "left_semi",
    )[0]


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join `findings` (one row per document) to `docs`. Return the result and its finding struct, null if unmatched."""
    finding_alias = "_finding"
    while finding_alias in map(str.lower, docs.columns):
        finding_alias += "_"
    finding = F.col(finding_alias)
    join_conditions = [
        key_col.eqNullSafe(finding[key_name])
        for key_name, key_col in zip(DOCUMENT_KEY, document_key_columns())
    ]
    return (
        docs.join(
            findings.select(F.struct("*").alias(finding_alias)), join_conditions, how
        ),
        finding,
    )


def checkpoint_and_broadcast_if_small(findings: DataFrame) -> DataFrame:
    """Checkpoint findings and add a broadcast hint if their estimated size fits, to avoid shuffling document text."""
    row_bytes = _ROW_OVERHEAD_BYTES + 2 * F.octet_length(F.to_json(F.struct("*")))
    checkpointed, metrics = checkpoint_measured(
        findings.withColumn("bytes", row_bytes), size=F.sum("bytes")
    )
    return broadcast_if_small(
        checkpointed.drop("bytes"), row_bytes=1, count=metrics["size"]
    )
