"""Spark session setup, shared scratch space and the size thresholds operators use to choose a plan."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from classiflora.sources.storage import Storage

BROADCAST_BYTES = "spark.classiflora.broadcastBytes"
TASK_BYTES = "spark.classiflora.taskBytes"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("classiflora").config(
        map=_SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes; larger inputs are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def task_bytes(spark: SparkSession) -> int:
    """Return the size in bytes of the row blocks that a Python task holds in memory."""
    return int(spark.conf.get(TASK_BYTES, str(16 << 20)))


def scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="classiflora-")
            )
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in sorted(
                    set(package_dir.rglob("*.py")) - set(package_dir.rglob("*_sql.py"))
                ):
                    archive.write(module, module.relative_to(package_dir.parent))
            path = scratch_folder(spark, package_dir.name) + ".zip"
            Storage(spark, path).write(path, buffer.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
