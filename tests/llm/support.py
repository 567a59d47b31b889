"""Synthetic documents and helpers for the corpus operator tests."""

from __future__ import annotations

import random
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classiflora.llm.tables import SCHEMAS

# Column names that the operators use internally.
CLASHING_NAMES = "_finding text_hash words start length fingerprint salt count hash rank shard repeats a.b".split()


def prose(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def table(
    spark: SparkSession,
    rows: list[tuple],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Create a DataFrame from (id, text) tuples."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        id_column: pa.array(ids, pa.int64()),
        text_column: pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def assert_clashing_columns_unchanged(rows: list) -> None:
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )


def read_parquet_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(sql: str, data_dir) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(sql).fetchall()


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file in the local session."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ):
        for path in Path(local_dir.getPath()).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
