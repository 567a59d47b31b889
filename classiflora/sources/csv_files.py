"""Read uploaded CSV files, each with its own header.

Spark's CSV reader applies one file's header to a whole folder, so it silently swaps columns when
another file orders them differently. This module joins each line to its own file's header instead.
Files stay splittable because fields may be quoted but never span lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classiflora.functions.columns import (
    ColumnSteps,
    quoted_column_names,
    derive_columns,
    quoted,
)
from classiflora.functions.csv_fields import field_text, split_fields
from classiflora.operators.distribution import (
    checkpoint,
    checkpoint_counted,
    checkpoint_measured,
    join_lookup_table,
    repartition_if_small,
)
from classiflora.session import ship_package
from classiflora.sources.storage import Storage


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    partition_schema: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read every file under `folder`, returning `file`, the raw `line` and `columns` as strings.

    `partition_schema` declares the partition columns of `name=value` subfolders, such as
    "dataset_id bigint", and `where` is a filter on those columns used for partition pruning.
    """
    text_df = _scan_folder(spark, folder, "text", "value string", partition_schema)
    return parse_file_lines(
        with_line_metadata(text_df if where is None else text_df.filter(where)), columns
    )


def list_files(
    spark: SparkSession, folder: str, partition_schema: str | None = None
) -> DataFrame:
    """Return `file` and the partition columns for each non-empty file, without opening any files."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    files = _scan_folder(
        spark, folder, "binaryFile", binary_file_schema, partition_schema
    )
    return files.select(_file(), "*").drop(
        "path", "modificationTime", "length", "content"
    )


def with_line_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to a batch or streaming text scan, for `parse_file_lines` to find headers."""
    with_metadata = text_df.select(
        "*", _file(), F.col("_metadata.file_block_start").alias("_offset")
    )
    return with_metadata.withColumnRenamed("value", "line")


def parse_file_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse unfiltered, unshuffled `with_line_metadata` output, using each file's first line as its header.

    One pass over each file's first split extracts the header and any records in that split with the same hash.
    The full scan then needs no line positions, so it stays in the JVM.
    """
    ship_package(lines.sparkSession)
    in_first_split = F.col("_offset") == 0
    line_hash = F.xxhash64("line")
    flagged = (
        lines.filter(in_first_split)
        .withColumn("_is_header", _is_header())
        .filter(F.isnotnull("_is_header"))
    )
    header_matches, counts = checkpoint_measured(
        flagged, lines=F.count("*"), files=F.count_if("_is_header")
    )

    headers = header_matches.filter("_is_header").withColumn("_header_hash", line_hash)
    records = lines.withColumn("_unsure", in_first_split)
    if counts["lines"] > counts["files"]:
        colliding_records = header_matches.filter("NOT _is_header").drop("_is_header")
        records = records.unionByName(
            colliding_records.withColumn("_unsure", F.lit(False))
        )
    parsed = _parse_records(
        records, headers, counts["files"], ["file"], columns, "_header_hash"
    )
    already_extracted = F.col("_unsure") & line_hash.eqNullSafe(F.col("_header_hash"))
    return parsed.filter(~already_extracted).drop("_offset", "_unsure", "_header_hash")


def parse_numbered_lines(
    lines: DataFrame, file_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse a table of `line` and `line_no`, where `file_keys` identifies each file and line 1 is its header."""
    headers, num_files = checkpoint_counted(
        lines.filter(F.col("line_no") == 1).select(*file_keys, "line")
    )
    return _parse_records(
        repartition_if_small(lines.filter(F.col("line_no") > 1)),
        headers,
        num_files,
        file_keys,
        columns,
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Return `file`, a 1-based `line_no` and `line` from unfiltered, unshuffled `with_line_metadata` output.

    Each task numbers the rows within its file splits. Only the per-split row counts are shuffled, to
    compute each split's starting line number.
    """
    ship_package(lines.sparkSession)
    indexed = checkpoint(lines.withColumn("_place", _row_index_in_split()))
    split_counts = indexed.groupBy("file", "_offset").count()
    preceding_lines = F.sum("count").over(
        Window.partitionBy("file").orderBy("_offset")
    ) - F.col("count")
    split_starts, num_splits = checkpoint_counted(
        split_counts.select("file", "_offset", preceding_lines.alias("_before"))
    )
    joined = join_lookup_table(
        indexed, split_starts, 256 * num_splits, ["file", "_offset"], ["_place"]
    )
    return joined.select(
        "file", (F.col("_before") + F.col("_place") + 1).alias("line_no"), "line"
    )


def _scan_folder(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    partition_schema: str | None,
) -> DataFrame:
    if not partition_schema:
        return spark.read.load(folder, file_format, schema, recursiveFileLookup=True)
    if any("=" in name for name in Storage(spark, folder).names(folder)):
        return spark.read.load(folder, file_format, f"{schema}, {partition_schema}")
    # With no partition folders yet, Spark would look for the partition columns inside the files.
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(partition_schema)
    }
    return spark.read.load(folder, file_format, schema).withColumns(null_columns)


def _parse_records(
    records: DataFrame,
    headers: DataFrame,
    num_files: int,
    file_keys: Sequence[str],
    columns: Sequence[str],
    *passthrough: str,
) -> DataFrame:
    """Parse each non-empty line, adding its file's `passthrough` columns from the checkpointed `headers`.

    A field is null if it is empty, past the end of the line or missing from the header.
    """
    header_steps, record_steps = _parsing_steps(tuple(columns))
    layouts = derive_columns(headers, header_steps).select(
        *file_keys, *passthrough, "_positions"
    )
    layout_bytes = num_files * (256 + 4 * len(columns))
    joined = join_lookup_table(
        records.filter("line <> ''"),
        layouts,
        layout_bytes,
        file_keys,
        quoted_column_names(records),
        "left",
    )
    return derive_columns(joined, record_steps).select(
        *records.columns, *passthrough, *map(quoted, columns)
    )


@cache
def _parsing_steps(columns: tuple[str, ...]) -> tuple[ColumnSteps, ColumnSteps]:
    """Build the steps that derive `_positions` from a header, and the named fields from a line with `_positions`."""
    fields = split_fields(F.col("line"))
    positions = F.col("_positions")
    header_positions = F.array(
        *(F.array_position("_names", name) - 1 for name in columns)
    ).cast("array<int>")
    raw_fields = {
        f"_field_{index}": F.get("_fields", F.get(positions, index))
        for index in range(len(columns))
    }
    values = {
        name: field_text(F.col(source)) for name, source in zip(columns, raw_fields)
    }
    return (
        {"_names": F.transform(fields, field_text)},
        {"_positions": header_positions},
    ), ({"_fields": fields}, raw_fields, values)


def _file() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _is_header() -> Column:
    """Flag headers in a scan of each file's first split.

    The result is true for a file's first line, false for later lines with the same hash, and null otherwise.
    """

    @F.arrow_udf("boolean")
    def flag_headers(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        prev_file, prev_header_hash = None, 0
        for batch in batches:
            files, line_hashes = (column.to_numpy() for column in batch)
            is_file_start = np.concatenate(
                [files[:1] != prev_file, files[1:] != files[:-1]]
            )
            header_hashes = np.concatenate(
                [[prev_header_hash], line_hashes[is_file_start]]
            )[np.cumsum(is_file_start)]
            yield pa.array(is_file_start, mask=line_hashes != header_hashes)
            prev_file = files[-1]
            prev_header_hash = header_hashes[-1]

    return flag_headers.asNondeterministic()(F.xxhash64("file"), F.xxhash64("line"))


def _row_index_in_split() -> Column:
    """Return each line's 0-based index within the file split being scanned."""

    @F.arrow_udf("long")
    def index_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_split, next_index = None, 0
        for batch in batches:
            splits = batch.to_numpy()
            positions = np.arange(len(batch))
            is_split_start = np.concatenate(
                [splits[:1] != prev_split, splits[1:] != splits[:-1]]
            )
            row_indices = positions - np.maximum.accumulate(
                np.where(is_split_start, positions, -next_index)
            )
            yield pa.array(row_indices)
            prev_split = splits[-1]
            next_index = row_indices[-1] + 1

    return index_rows.asNondeterministic()(F.xxhash64("file", "_offset"))
