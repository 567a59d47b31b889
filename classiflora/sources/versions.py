"""Store Parquet tables as numbered, immutable versions.

    <path>/version-000001/<table>/...     data files
    <path>/version-000001/manifest.json   written last to commit the version

Versions without a manifest are ignored, so readers never see a partial write. Files are never modified
or deleted, and a version number reserved by an interrupted writer is not reused. Each path supports
only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classiflora.sources.storage import Storage

_VERSION_NAME = re.compile(r"version-(\d+)")
_MANIFEST = "manifest.json"
_PARTS_PER_LEVEL = 16


class NoCompleteVersion(LookupError):
    """The path has no committed version, or the requested version is missing or uncommitted."""


class BatchId(NamedTuple):
    """The streaming query id and batch number that identify a micro-batch."""

    stream: str
    number: int


@dataclass
class Version:
    """One version of a set of tables. `batches` maps each stream to its last committed batch number."""

    spark: SparkSession
    path: str
    number: int
    tables: dict[str, dict] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def folder(self, name: str) -> str:
        """Return the path of `name` within this version's folder."""
        return f"{self.path}/{_folder_name(self.number)}/{name}"

    def read(
        self,
        name: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        first_part: int = 0,
    ) -> DataFrame:
        """Read a table. If it has multiple parts, `merge` combines their rows."""
        table = self.tables[name]
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        rows = reader.parquet(
            *(f"{self.path}/{part}" for part in table["parts"][first_part:])
        )
        return merge(rows) if merge and len(table["parts"]) > 1 else rows

    def levels(self, name: str) -> dict[str, int]:
        """Map a table's parts, oldest first, to their level: the number of times they have been compacted."""
        table = self.tables[name]
        return dict(zip_longest(table["parts"], table.get("levels", ()), fillvalue=0))

    def write(
        self,
        name: str,
        rows: DataFrame,
        existing_parts: dict[str, int] | None = None,
        level: int = 0,
    ) -> None:
        """Write a table to this uncommitted version.

        `existing_parts` holds the parts to retain from earlier versions, as returned by `levels`.
        """
        rows.write.parquet(self.folder(name))
        parts = (existing_parts or {}) | {f"{_folder_name(self.number)}/{name}": level}
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "parts": list(parts),
            "levels": list(parts.values()),
        }


class VersionedFolder:
    """Create, commit and load the versions stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._storage = Storage(spark, path)
        matches = map(_VERSION_NAME.fullmatch, self._storage.names(path))
        self._highest_seen = max(
            (int(match[1]) for match in matches if match), default=0
        )

    def begin(self) -> Version:
        """Reserve the next version number. The caller writes the tables and then calls `commit`."""
        number = self._highest() + 1
        if not self._storage.claim(self._file(number, "_STARTED")):
            raise RuntimeError(
                f"Another writer is saving version {number} under {self._path}."
            )
        return Version(self._spark, self._path, number)

    def commit(self, version: Version) -> Version:
        manifest = {
            "tables": version.tables,
            "properties": version.properties,
            "batches": version.batches,
        }
        self._storage.write(
            self._file(version.number, _MANIFEST),
            json.dumps(manifest, indent=2).encode(),
        )
        return version

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(filter(None, map(self._find, range(self._highest(), 0, -1))), None)

    def load(self, number: int | None = None) -> Version:
        """Load the committed version with this number, or the latest by default."""
        version = self.current() if number is None else self._find(number)
        if version is None:
            version_label = "version" if number is None else f"version {number}"
            raise NoCompleteVersion(
                f"There is no complete {version_label} under {self._path}."
            )
        return version

    def append(
        self,
        name: str,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: BatchId,
        properties: dict | None = None,
    ) -> Version | None:
        """Append a micro-batch to the table as a new version; return None if the batch is already committed.

        Only the new rows are written, and `merge` combines the parts on read. When a level fills up, its
        parts are compacted into one part at the next level, so `merge` must accept its own output. Both
        the part count and the write amplification grow logarithmically with the number of batches.
        """
        current = self.current()
        if current and current.batches.get(batch_id.stream, -1) >= batch_id.number:
            return None
        parts = list(current.levels(name).items()) if current else []
        level = 0
        while [part_level for _, part_level in parts[-_PARTS_PER_LEVEL:]] == [
            level
        ] * _PARTS_PER_LEVEL:
            parts, level = parts[:-_PARTS_PER_LEVEL], level + 1
        if level:
            rows = current.read(name, first_part=len(parts)).unionByName(rows)
        version = self.begin()
        version.write(name, merge(rows), dict(parts), level)
        version.properties = properties or {}
        version.batches = (current.batches if current else {}) | {
            batch_id.stream: batch_id.number
        }
        return self.commit(version)

    def _highest(self) -> int:
        """Return the highest version number, whether committed or not.

        Numbers are contiguous, so a long-running stream can find new versions without listing them all.
        """
        while self._storage.exists(
            f"{self._path}/{_folder_name(self._highest_seen + 1)}"
        ):
            self._highest_seen += 1
        return self._highest_seen

    def _find(self, number: int) -> Version | None:
        manifest_path = self._file(number, _MANIFEST)
        if not self._storage.exists(manifest_path):
            return None
        return Version(
            self._spark,
            self._path,
            number,
            **json.loads(self._storage.read(manifest_path)),
        )

    def _file(self, number: int, name: str) -> str:
        return f"{self._path}/{_folder_name(number)}/{name}"


def _folder_name(number: int) -> str:
    return f"version-{number:06d}"
