"""Save and load versioned classifiers as Parquet tables with JSON metadata."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from classiflora.operators.neighbours.classifier import KNNModel, merge_copies
from classiflora.operators.svm.feature_map import RBFFeatureMap
from classiflora.operators.svm.model import KernelModel
from classiflora.sources.versions import BatchId, VersionedFolder

StorableModel = KNNModel | KernelModel | RBFFeatureMap

_MODEL_CLASSES = {
    model_class.kind: model_class
    for model_class in (KNNModel, KernelModel, RBFFeatureMap)
}


class SavedModel(NamedTuple):
    """A loaded model, with its version number and the notes it was saved with."""

    model: StorableModel
    version: int
    notes: dict


class ModelStore:
    """Versioned storage for one model. A version becomes current only once it is fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)
        self._last_loaded: SavedModel | None = None

    def save(self, model: StorableModel, **notes) -> int:
        """Save the model's tables, parameters, classes and feature order, and return the new version number."""
        version = self._folder.begin()
        for name, df in model.tables().items():
            version.write(name, df)
        version.properties = _build_metadata(model, notes)
        if isinstance(model, KNNModel):
            KNNModel.restore(version, model.parameters()).store_index(version)
        return self._folder.commit(version).number

    def add_examples(self, batch_model: KNNModel, batch_id: BatchId) -> None:
        """Commit a version that appends the examples in `batch_model` to the current keyless model.

        Only the new examples are written, and replaying a batch is a no-op.
        """
        metadata = _build_metadata(batch_model, {})
        current = self._folder.current()
        if not batch_model.keyless or (
            current and current.properties["parameters"] != metadata["parameters"]
        ):
            raise ValueError(
                "Examples can only be added to a keyless model with the same parameters."
            )
        self._folder.append(
            "examples", batch_model.examples, merge_copies, batch_id, metadata
        )

    def load(self, version: int | None = None) -> SavedModel:
        """Load a committed version, by default the latest. Raise `NoCompleteVersion` if it does not exist.

        Loading the same version again returns the cached object, so its search index is reused.
        """
        stored = self._folder.load(version)
        if self._last_loaded is None or self._last_loaded.version != stored.number:
            model = _MODEL_CLASSES[stored.properties["kind"]].restore(
                stored, stored.properties["parameters"]
            )
            self._last_loaded = SavedModel(
                model, stored.number, stored.properties["notes"]
            )
        return self._last_loaded

    def current_notes(self) -> dict | None:
        """Return the notes of the latest committed version, or None if there is no such version."""
        current = self._folder.current()
        return current.properties["notes"] if current else None

    def save_and_reload(self, model: StorableModel, **notes) -> StorableModel:
        """Save the model and load it back, so that downstream steps use the persisted version."""
        return self.load(self.save(model, **notes)).model


def _build_metadata(model: StorableModel, notes: dict) -> dict:
    return {"kind": model.kind, "parameters": model.parameters(), "notes": notes}
