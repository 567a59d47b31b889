"""File and table sinks that fully overwrite their output, so retries are idempotent.

Existing output is left intact until all the new rows have been materialized.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classiflora.operators.distribution import checkpoint
from classiflora.sources.storage import Storage
from classiflora.sources.versions import VersionedFolder

# Spark's default timestamp formats only have millisecond precision.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _CSV_OPTIONS,
    "parquet": {},
}

FORMATS = tuple(_FORMAT_OPTIONS)


def write_records(df: DataFrame, dest: str, file_format: str = "json") -> None:
    """Write JSON Lines, CSV with a header, or Parquet, overwriting any existing output at `dest`."""
    options = _get_format_options(file_format)
    _prepare_overwrite(df, dest).write.options(**options).save(
        dest, format=file_format, mode="overwrite"
    )


def read_records(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "json"
) -> DataFrame:
    """Read the output of `write_records` losslessly. A CSV header must match the schema."""
    reader = spark.read.schema(schema).options(**_get_format_options(file_format))
    if file_format == "csv":
        # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
        # when nullValue is non-empty, so use a sentinel that matches no real value.
        reader = reader.options(nullValue=uuid.uuid4().hex, enforceSchema=False)
    return reader.load(path, format=file_format)


def write_and_read(df: DataFrame, dest: str, file_format: str = "json") -> DataFrame:
    """Write `df` and read it back to avoid recomputing it."""
    write_records(df, dest, file_format)
    return read_records(df.sparkSession, dest, df.schema, file_format)


def write_partitioned(df: DataFrame, dest: str, partition_column: str) -> DataFrame:
    """Write Parquet partitioned by `partition_column` in a single pass, and read it back."""
    writer = _prepare_overwrite(df, dest, f"{partition_column}=").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(dest, mode="overwrite", partitionBy=partition_column)
    return df.sparkSession.read.schema(df.schema).parquet(dest)


def replace_table(df: DataFrame, table_name: str, location: str) -> DataFrame:
    """Replace the contents of a catalog table with `df`, creating the table if it does not exist.

    Each load writes a new version under `location`, and the table is pointed at it once it is committed.
    A failed load therefore leaves the table unchanged, and `df` may read from the table itself.
    """
    spark = df.sparkSession
    versions = VersionedFolder(spark, location)
    version = versions.begin()
    version.write("rows", df)
    versions.commit(version)
    # Unlike the other sinks, the catalog resolves relative paths against the warehouse directory.
    folder = Storage(spark, location).absolute(version.folder("rows"))
    if (
        spark.catalog.tableExists(table_name)
        and spark.table(table_name).dtypes == df.dtypes
    ):
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {folder}",
            name=table_name,
            folder=folder,
        )
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER({name})", name=table_name)
        spark.catalog.createTable(table_name, folder, "parquet", df.schema)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def require_no_path_overlap(
    spark: SparkSession, input_paths: Iterable[str], dest: str
) -> None:
    """Raise `FileExistsError` if `dest` equals or contains one of the input paths."""
    dest_prefix = Storage(spark, dest).absolute(dest).rstrip("/") + "/"
    for path in input_paths:
        if f"{Storage(spark, path).absolute(path)}/".startswith(dest_prefix):
            raise FileExistsError(f"Writing to {dest} would replace the input {path}.")


def require_no_input_overwrite(df: DataFrame, dest: str) -> None:
    """Raise `FileExistsError` if `dest` contains any input files of `df`.

    `inputFiles()` omits files upstream of a cache or checkpoint, so a job that uses either must call
    this on its source DataFrame.
    """
    spark = df.sparkSession
    if Storage(spark, dest).exists(dest):
        require_no_path_overlap(
            spark, {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}, dest
        )


def _prepare_overwrite(df: DataFrame, dest: str, *extra_prefixes: str) -> DataFrame:
    """Check that `dest` is safe to overwrite and return `df`, checkpointed if `dest` already exists.

    Only Spark output that is not an input of `df` may be overwritten.
    """
    spark = df.sparkSession
    storage = Storage(spark, dest)
    if not storage.exists(dest):
        return df
    if not storage.exists(f"{dest}/_SUCCESS"):
        output_prefixes = ("part-", ".part-", "_temporary", *extra_prefixes)
        if unexpected_names := [
            name for name in storage.names(dest) if not name.startswith(output_prefixes)
        ]:
            raise FileExistsError(
                f"{dest} is not earlier output, as it holds {unexpected_names[0]!r}."
            )
    require_no_input_overwrite(df, dest)
    return checkpoint(df)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(f"file_format must be one of {FORMATS}, got {file_format!r}.")
    return _FORMAT_OPTIONS[file_format]
