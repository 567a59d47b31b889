from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from classiflora.operators.neighbours import stored_blocks
from classiflora.operators.neighbours.classifier import KNNClassifier
from classiflora.session import BROADCAST_BYTES, TASK_BYTES, changed_settings
from classiflora.sources import versions
from classiflora.sources.models import ModelStore
from classiflora.sources.versions import BatchId, NoCompleteVersion, VersionedFolder
from tests.support import (
    SPEC_2D,
    pairwise_squared_distances,
    brute_force_neighbours,
    make_examples_df,
    collect_sorted_rows,
)


def test_only_complete_versions_are_loaded(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    examples = make_examples_df(spark, [[0, 0], [1, 1], [1, 1]], [0, 1, 1])
    with pytest.raises(NoCompleteVersion):
        store.load()
    assert store.save(KNNClassifier(SPEC_2D, k=2).fit(examples), owner="north") == 1
    v1_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }

    with pytest.raises(Exception, match="lost input"):
        store.save(
            KNNClassifier(SPEC_2D).fit(
                examples.filter("assert_true(id < 2, 'lost input') IS NULL")
            )
        )
    model, version, metadata = store.load()
    assert (version, metadata, model.k, model.spec) == (
        1,
        {"owner": "north"},
        2,
        SPEC_2D,
    )
    assert collect_sorted_rows(model.examples) == collect_sorted_rows(
        examples, "id", "features", "label"
    )
    with pytest.raises(NoCompleteVersion, match="version 2"):
        store.load(2)

    assert store.save(KNNClassifier(SPEC_2D).fit(examples.filter("id = 0"))) == 3
    assert (
        store.load().model.examples.count(),
        store.load(1).model.examples.count(),
    ) == (1, 3)
    assert all(path.read_bytes() == content for path, content in v1_files.items())


def test_one_group_can_be_loaded(spark, tmp_path):
    examples = make_examples_df(spark, [[0, 0], [0, 0]], [1, 2], site=[10, 20])
    models = ModelStore(spark, str(tmp_path)).save_and_reload(
        KNNClassifier(SPEC_2D, by="site").fit(examples)
    )
    assert collect_sorted_rows(
        models.for_group(20).transform(examples.select("features")), "prediction"
    ) == [(2,), (2,)]


def test_append_is_idempotent_and_compacts_batches(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    folder = VersionedFolder(spark, str(tmp_path))
    batch_df = spark.range(1, 2, numPartitions=1)
    for batch_id in [*range(18), 17, 3]:
        folder.append("total", batch_df, sum_ids, BatchId("first stream", batch_id))
    version = folder.append("total", batch_df, sum_ids, BatchId("second stream", 0))
    assert collect_sorted_rows(version.read("total", sum_ids)) == [(19,)]
    assert len(version.tables["total"]["parts"]) == 3
    assert collect_sorted_rows(folder.load(5).read("total", sum_ids)) == [(5,)]


def test_compaction_merges_only_similarly_sized_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_PARTS_PER_LEVEL", 2)
    folder = VersionedFolder(spark, str(tmp_path))
    rows_written = []
    for batch_id in range(13):
        version = folder.append(
            "ids",
            spark.range(batch_id, batch_id + 1, 1, 1),
            lambda df: df,
            BatchId("ids", batch_id),
        )
        rows_written.append(len(pq.read_table(version.folder("ids"))))
    assert rows_written == [1, 1, 3, 1, 1, 3, 1, 1, 9, 1, 1, 3, 1]
    assert collect_sorted_rows(version.read("ids")) == [
        (batch_id,) for batch_id in range(13)
    ]


def test_small_query_batch_prunes_distant_blocks_of_large_model(
    spark, tmp_path, monkeypatch
):
    points = np.random.default_rng(1).random((4000, 2))
    queries = points[:3] + 0.001
    with changed_settings(spark, {BROADCAST_BYTES: "20000", TASK_BYTES: "10000"}):
        store = ModelStore(spark, str(tmp_path))
        store.save(
            KNNClassifier(SPEC_2D, k=2).fit(
                make_examples_df(spark, points, np.arange(4000) % 3)
            )
        )

        # Corrupt the example files and all distant blocks so that reading any of them fails the test.
        def is_distant_block(path) -> bool:
            block_points = (
                pq.ParquetFile(path)
                .read()["examples"][0]
                .values.field("features")
                .to_pylist()
            )
            return (
                pairwise_squared_distances(queries, np.array(block_points)).min() > 0.01
            )

        distant_paths = list(
            filter(is_distant_block, tmp_path.glob("*/index/blocks/*/*.parquet"))
        )
        assert len(distant_paths) > 10
        for path in [*distant_paths, *tmp_path.glob("*/examples/*.parquet")]:
            path.write_bytes(b"corrupt")
        monkeypatch.delattr(stored_blocks, "cogroup_salted")
        actual = collect_sorted_rows(
            store.load().model.transform(make_examples_df(spark, queries)),
            "id",
            "neighbours",
        )
    expected = brute_force_neighbours(queries, points, np.arange(4000), 2)
    assert [
        [neighbour[:2] for neighbour in neighbours] for _, neighbours in actual
    ] == expected
