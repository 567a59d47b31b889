"""Compare both neighbour search plans with brute force on edge-case inputs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classiflora.operators.arrays import from_matrix, to_list_array
from classiflora.operators.features import TooFewExamples
from classiflora.operators.neighbours import cells, stored_blocks
from classiflora.operators.neighbours.block import ExampleBlock
from classiflora.operators.neighbours.cells import partition_examples
from classiflora.operators.neighbours.index import build_index
from classiflora.operators.neighbours.scope import Scope
from classiflora.session import TASK_BYTES, changed_settings
from tests.support import brute_force_neighbours, make_examples_df


def collect_neighbour_pairs(index, queries_df):
    rows = index.search(queries_df).orderBy("position").collect()
    return [
        [(neighbour.distance, neighbour.id) for neighbour in row.neighbours]
        for row in rows
    ]


def make_edge_case_points(rng, count, width):
    """Generate coarse-grid points with many ties, about a third identical, plus distant and overflowing outliers."""
    points = np.round(rng.normal(5, 1, (count, width)), 1)
    points[rng.random(count) < 1 / 3] = 5.0
    points[:6] = np.array([60, -1, 0, 1e20, 1e200, -1.7e308])[:, None]
    return points


@pytest.mark.parametrize(("width", "k"), [(1, 3), (4, 1), (4, 15), (24, 5)])
def test_finds_exact_neighbours(spark, either_plan, width, k):
    rng = np.random.default_rng(width + k)
    points = make_edge_case_points(rng, 1500, width)
    queries = make_edge_case_points(rng, 500, width)
    ids = rng.permutation(1500) - 700
    index = build_index(make_examples_df(spark, points, id=ids), k)
    actual = collect_neighbour_pairs(
        index, make_examples_df(spark, queries, position=range(500))
    )
    assert actual == brute_force_neighbours(queries, points, ids, k)


@pytest.mark.parametrize(
    "scope",
    [
        Scope(same="site"),
        Scope(different="id"),
        Scope(different="site"),
        Scope(same="site", not_after="time"),
        Scope(same="site", different="time"),
    ],
    ids=[
        "own site",
        "others",
        "other sites",
        "own site so far",
        "own site at other times",
    ],
)
def test_scope_filters_candidates(spark, either_plan, scope):
    rng = np.random.default_rng(3)
    points = make_edge_case_points(rng, 1200, 3)
    columns = {
        "id": rng.permutation(1200),
        "site": np.where(rng.random(1200) < 0.6, 7, rng.integers(-100, 100, 1200)),
        "time": rng.integers(0, 300, 1200),
        "position": np.arange(1200),
    }
    candidate_mask = np.ones((1200, 1200), bool)
    for name, op in (
        (scope.same, np.equal),
        (scope.different, np.not_equal),
        (scope.not_after, np.greater_equal),
    ):
        if name:
            candidate_mask &= op.outer(columns[name], columns[name])
    candidate_mask[:, 1000:] = False
    df = make_examples_df(spark, points, **columns)
    actual = collect_neighbour_pairs(
        build_index(df.filter("position < 1000"), 2, scope), df
    )
    assert actual == brute_force_neighbours(
        points, points, columns["id"], 2, candidate_mask
    )


def test_duplicates_that_cannot_be_pruned_are_sharded(spark, large_data_plans):
    df = make_examples_df(
        spark,
        np.ones((1200, 2)),
        id=range(1200, 0, -1),
        time=range(1200),
        position=range(1200),
    )
    actual = collect_neighbour_pairs(build_index(df, 1, Scope(not_after="time")), df)
    assert actual == [[(0.0, 1200 - time)] for time in range(1200)]


def test_duplicate_points_are_pruned_to_k_rows(spark):
    examples_df = Scope().examples(make_examples_df(spark, np.ones((1000, 2))))
    assert sorted(row.id for row in Scope().contenders(examples_df, 3).collect()) == [
        0,
        1,
        2,
    ]


def test_blocks_stay_bounded_under_skew(spark):
    rng = np.random.default_rng(5)
    sites = np.where(rng.random(9000) < 1 / 3, 1, rng.integers(2, 500, 9000))
    examples_df = Scope(same="site").examples(
        make_examples_df(spark, make_edge_case_points(rng, 9000, 4), site=sites)
    )
    blocks_df, _ = partition_examples(examples_df, 9000, 4, block_rows=200)
    assert blocks_df.groupBy("_block").count().agg(F.max("count")).first()[0] <= 400


@pytest.mark.parametrize("count", [3000, 48_000])
def test_block_probes_do_not_grow_with_table_size_for_small_samples(
    spark, monkeypatch, count
):
    monkeypatch.setattr(cells, "_SAMPLE_BYTES", 1000)
    points = np.random.default_rng(2).random((count, 2))
    blocks_df, cell_map = partition_examples(
        Scope().examples(make_examples_df(spark, points)), count, 2, block_rows=200
    )
    assert blocks_df.groupBy("_block").count().agg(F.max("count")).first()[0] <= 400
    unrestricted_fields = {"group": 0, "skip_from": 1, "skip_to": 0, "reach": 1.0}
    queries = pa.array(
        [{"features": point, **unrestricted_fields} for point in points[:500].tolist()]
    )
    extra_probes = cell_map.further_blocks(
        queries, cell_map.home_blocks(queries), np.full(500, 1 / count)
    )
    assert sum(len(block_queries) for _, block_queries in extra_probes) < 250


def test_null_and_duplicate_queries_are_preserved(spark, either_plan):
    examples_df = make_examples_df(spark, [[0], [2]], site=[1, 1])
    rows = [([0.5], 1)] * 300 + [(None, 1), ([0.5], None), ([0.5], 2)]
    queries_df = spark.createDataFrame(rows, "features array<double>, site int")
    counts_df = (
        build_index(examples_df, 1, Scope(same="site"))
        .search(queries_df)
        .groupBy("neighbours.id")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect()), key=repr) == [
        (None, 2),
        ([0], 300),
        ([], 1),
    ]


def test_handles_empty_queries_or_examples(spark, either_plan):
    df = make_examples_df(spark, [[0], [2]])
    assert build_index(df, 1).search(df.filter("id < 0")).collect() == []
    assert [
        row.neighbours
        for row in build_index(df.filter("id < 0"), 1).search(df).collect()
    ] == [[], []]


def test_rejects_invalid_inputs(spark):
    df = make_examples_df(spark, [[0, 0], [2, 0]])
    with pytest.raises(TooFewExamples):
        build_index(df, 3, at_least=3)
    with pytest.raises(ValueError, match="finite numbers"):
        build_index(make_examples_df(spark, [[0, 0], [float("nan"), 0]]), 1)
    with pytest.raises(Exception, match="finite numbers"):
        build_index(df, 1).search(make_examples_df(spark, [[0, 0, 0]])).collect()
    with pytest.raises(TypeError, match="integer or a timestamp"):
        build_index(df.withColumn("site", F.lit("north")), 1, Scope(same="site"))


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.integers(1, 1500),
    width=st.integers(1, 12),
    k=st.integers(1, 20),
    scale=st.sampled_from([1e-170, 1e-9, 0.1, 1e9, 1e153]),
    offset=st.sampled_from([0.0, 5.0, 1e15, 1e120]),
)
def test_block_search_is_exact_at_any_scale(seed, count, width, k, scale, offset):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(-6, 6, (num_rows, width)) * scale
        + offset * rng.integers(0, 2, (num_rows, 1))
        for num_rows in (count, 20)
    )
    ids = rng.permutation(count)
    zeros = np.zeros(count, np.int64)
    examples = pa.table(
        {
            "id": ids,
            "label": zeros,
            "features": points.tolist(),
            "group": zeros,
            "mark": zeros,
        }
    )
    unrestricted_fields = {
        "group": 0,
        "skip_from": 1,
        "skip_to": 0,
        "radius": np.inf,
        "reach": 1.0,
    }
    query_structs = pa.array(
        [{"features": point, **unrestricted_fields} for point in queries.tolist()]
    )
    results = ExampleBlock(examples, width).search(query_structs, k).to_pylist()
    pairs = [
        [(neighbour["distance"], neighbour["id"]) for neighbour in row]
        for row in results
    ]
    assert pairs == brute_force_neighbours(queries, points, ids, k)


def test_block_search_peak_memory_grows_slowly_with_query_count():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(2000, 4))
    queries = rng.normal(size=(200_000, 4))

    def make_packed_table(name, features, **fields):
        columns = {
            field: np.full(len(features), value) for field, value in fields.items()
        }
        rows = pa.record_batch(
            {"features": from_matrix(features), **columns}
        ).to_struct_array()
        return pa.table({name: to_list_array(rows, [len(rows)])})

    block = make_packed_table(
        "examples", points, id=np.arange(2000), label=0, group=0, mark=0
    )
    peak_bytes = []
    for count in (25_000, 200_000):
        tiles = make_packed_table(
            "_tile",
            queries[:count],
            group=0,
            skip_from=1,
            skip_to=0,
            radius=np.inf,
            reach=1.0,
        )
        tracemalloc.start()
        _, results = stored_blocks._search_block(tiles, block, 4, 1)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 3 * peak_bytes[0]
    pairs = [
        [(neighbour["distance"], neighbour["id"]) for neighbour in row]
        for row in results[::1000].to_pylist()
    ]
    assert pairs == brute_force_neighbours(queries[::1000], points, np.arange(2000), 1)


def test_broadcast_queries_stay_within_task_memory_budget(spark, tmp_path, monkeypatch):
    points, queries = np.random.default_rng(6).normal(size=(2, 600, 4))
    payloads = []
    real_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or real_broadcast(value),
    )
    with changed_settings(spark, {TASK_BYTES: "16000"}):
        index = build_index(
            make_examples_df(spark, points), 1, folder=str(tmp_path / "index")
        )
        actual = collect_neighbour_pairs(
            index, make_examples_df(spark, queries, position=range(600))
        )
    assert all(
        value.nbytes <= 16000 for value in payloads if isinstance(value, pa.Table)
    )
    assert actual == brute_force_neighbours(queries, points, np.arange(600), 1)
