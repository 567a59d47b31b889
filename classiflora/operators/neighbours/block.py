"""Top-k search over one size-bounded block of examples, run inside a Spark task.

Matrix products are used only to select candidates. These are ranked by `squared_distances`, so
results and tie-breaking do not depend on how the rows were partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from classiflora.operators.arrays import (
    positions_by_value,
    squared_distances,
    tiles,
    to_list_array,
    to_matrix,
)
from classiflora.operators.neighbours.tree import Probes, SplitTree, compute_leaf_bounds

_LEAF_ROWS = 320
_EXTRA_CANDIDATES = 24
_MAX_PENDING_PAIRS = 1 << 22
_BATCH_VALUES = 1 << 21
_PARTS_PER_BATCH = 8


def read_examples(
    examples: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' feature matrix and (group, mark) keys."""
    keys = np.column_stack([examples["group"].to_numpy(), examples["mark"].to_numpy()])
    return to_matrix(examples["features"], width), keys


def read_queries(
    queries: pa.StructArray, width: int, tree: SplitTree
) -> tuple[np.ndarray, Probes]:
    """Return the queries' feature matrix and their `Probes` for searching `tree`."""
    points = to_matrix(queries.field("features"), width)
    scope_fields = (
        queries.field(name).to_numpy() for name in ("group", "skip_from", "skip_to")
    )
    return points, Probes(tree.rotate(points), *scope_fields)


class ExampleBlock:
    """A searchable block of examples, sorted by id so that distance ties can be broken by position."""

    def __init__(self, examples: pa.Table, width: int):
        ids = examples["id"].to_numpy()
        labels = examples["label"].to_numpy()
        columns = (ids, labels, *read_examples(examples, width))
        order = np.lexsort((labels, ids))
        self.ids, self.labels, self.points, self.keys = (
            column.take(order, 0) for column in columns
        )
        self.tree = SplitTree.grow(self.points, self.keys[:, 0], _LEAF_ROWS)
        coordinates = self.tree.rotate(self.points)
        leaf_ids = self.tree.place(coordinates, self.keys[:, 0])
        self.tree.set_bounds(compute_leaf_bounds(leaf_ids, coordinates, self.keys))
        factors = np.column_stack(
            [-2 * coordinates, np.einsum("ij,ij->i", coordinates, coordinates)]
        )
        self.leaves = {
            leaf: (rows, factors.take(rows, 0).T.copy())
            for leaf, rows in positions_by_value(leaf_ids)
        }

    def batch_rows(self, k: int) -> int:
        """Return a query batch size that amortises the fixed cost per leaf while bounding memory use."""
        return _BATCH_VALUES // (self.points.shape[1] + 2 * k + 4) + 1

    def search(self, queries: pa.StructArray, k: int) -> pa.ListArray:
        """Return each query's `k` nearest in-scope examples within its `radius`, nearest first.

        A `reach` below 1 prunes leaves beyond that fraction of the query's squared radius.
        """
        query_idx, example_idx, distances = _BatchSearch(self, queries, k).run()
        columns = {
            "distance": distances,
            "id": self.ids[example_idx],
            "label": self.labels[example_idx],
        }
        neighbours = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return to_list_array(neighbours, np.bincount(query_idx, minlength=len(queries)))

    def search_in_parts(self, queries: pa.StructArray, k: int) -> pa.ListArray:
        """Run `search` in chunks to bound working memory for any number of queries.

        Queries are sorted by home leaf first, so each chunk still amortises the fixed cost per leaf.
        """
        step = self.batch_rows(k) // _PARTS_PER_BATCH + 1
        width = self.points.shape[1]
        if len(queries) <= step:
            return self.search(queries, k)
        starts = range(0, len(queries), step)
        leaf_ids = (
            self.tree.homes(
                read_queries(queries.slice(start, step), width, self.tree)[1]
            )
            for start in starts
        )
        order = np.argsort(np.concatenate(list(leaf_ids)))
        results = pa.concat_arrays(
            [
                self.search(queries.take(order[start : start + step]), k)
                for start in starts
            ]
        )
        return results.take(np.argsort(order))


class _BatchSearch:
    """Search state for one batch of queries. Each query's radius shrinks as closer examples are found."""

    def __init__(self, block: ExampleBlock, queries: pa.StructArray, k: int):
        self._block, self._k = block, k
        self._points, self._probes = read_queries(
            queries, block.points.shape[1], block.tree
        )
        self._lifted = np.column_stack(
            [self._probes.coordinates, np.ones(len(queries))]
        )
        self._home = block.tree.homes(self._probes)
        self._home_gap = self._probes.padded(block.tree.gap(self._probes, self._home))
        self._reach = queries.field("reach").to_numpy()
        self._radius = queries.field("radius").to_numpy().copy()
        self._score_limit, self._leaf_limit = np.empty((2, len(queries)))

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, neighbour indices and distances, sorted by query and rank."""
        top_k = np.full((len(self._points), self._k), -1)
        for rows, example_idx, scores in self._scores(positions_by_value(self._home)):
            if len(example_idx) >= self._k:
                top_k[rows] = self._pick(
                    example_idx, self._hide_invisible(rows, example_idx, scores)
                )
        self._shrink(np.arange(len(top_k)), top_k)

        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        pending_count = 0
        for rows, example_idx, scores in self._scores(
            self._block.tree.within(self._probes, self._leaf_limit)
        ):
            candidates.append(self._candidates(rows, example_idx, scores))
            if (
                pending_count := pending_count + len(candidates[-1][0])
            ) > _MAX_PENDING_PAIRS:
                candidates = [self._rank(candidates)[:2]]
                pending_count = 0
        return self._rank(candidates)

    def _scores(
        self, queries_by_leaf: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[tuple]:
        """Yield tiles of approximate squared distances, minus each query's squared norm."""
        for leaf, rows in queries_by_leaf:
            if leaf in self._block.leaves:
                example_idx, factors = self._block.leaves[leaf]
                for tile in tiles(len(rows), len(example_idx)):
                    yield rows[tile], example_idx, self._lifted.take(
                        rows[tile], 0
                    ) @ factors

    def _candidates(
        self, rows: np.ndarray, example_idx: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's candidate (query, example) pairs, first shrinking the radius of queries with too many."""
        hits = scores <= self._score_limit[rows, None]
        over_limit = np.flatnonzero(
            hits.view(np.uint8).sum(axis=1, dtype=np.uint32)
            > 2 * self._k + _EXTRA_CANDIDATES
        )
        if len(over_limit):
            masked_scores = self._hide_invisible(
                rows[over_limit], example_idx, scores[over_limit]
            )
            self._shrink(rows[over_limit], self._pick(example_idx, masked_scores))
            hits[over_limit] = masked_scores <= np.minimum(
                self._score_limit[rows[over_limit], None], np.finfo(float).max
            )
        row, column = np.divmod(np.flatnonzero(hits), len(example_idx))
        return rows[row], example_idx[column]

    def _hide_invisible(
        self, rows: np.ndarray, example_idx: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        keys = np.asfortranarray(self._block.keys.take(example_idx, 0))
        if not self._probes.see_all(rows, keys.min(axis=0), keys.max(axis=0)):
            np.putmask(scores, ~self._probes.may_see(rows[:, None], keys, keys), np.inf)
        return scores

    def _pick(self, example_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        best = (
            scores.argmin(axis=1, keepdims=True)
            if self._k == 1
            else scores.argpartition(self._k - 1)
        )
        return example_idx[best[:, : self._k]]

    def _shrink(self, rows: np.ndarray, top_k: np.ndarray) -> None:
        """Limit each query's radius to the farthest of its `k` candidates, if all of them are in scope."""
        in_scope, distances = self._measure(rows.repeat(self._k), top_k.ravel())
        max_distance = (
            np.where(in_scope & (top_k.ravel() >= 0), distances, np.inf)
            .reshape(top_k.shape)
            .max(axis=1)
        )
        self._radius[rows] = np.minimum(self._radius[rows], max_distance)
        limit = self._probes.padded(self._radius[rows], rows)
        self._score_limit[rows] = limit - self._probes.squared_norms(rows)
        self._leaf_limit[rows] = np.maximum(
            limit * self._reach[rows], np.minimum(limit, self._home_gap[rows])
        )

    def _measure(
        self, query_idx: np.ndarray, example_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an in-scope mask and exact squared distances for (query, example) index pairs."""
        distances = np.empty(len(query_idx))
        keys = self._block.keys.take(example_idx, 0)
        for tile in tiles(len(query_idx), self._points.shape[1]):
            point_pairs = self._points.take(
                query_idx[tile], 0
            ), self._block.points.take(example_idx[tile], 0)
            distances[tile] = squared_distances(*point_pairs)
        return self._probes.may_see(query_idx, keys, keys), distances

    def _rank(self, pairs: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` in-scope pairs within its radius, sorted by query, distance and id."""
        size = len(self._block.points)
        query_idx, example_idx = np.divmod(
            np.sort(np.concatenate([q * size + e for q, e in pairs])), size
        )
        in_scope, distances = self._measure(query_idx, example_idx)
        valid = np.flatnonzero(in_scope & (distances <= self._radius[query_idx]))
        valid_query_idx = query_idx[valid]
        distance_rank = np.unique(distances[valid], return_inverse=True)[1]
        order = valid[
            np.argsort(valid_query_idx * len(valid) + distance_rank, kind="stable")
        ]
        order = np.delete(
            order,
            self._k
            + np.flatnonzero(valid_query_idx[self._k :] == valid_query_idx[: -self._k]),
        )
        return query_idx[order], example_idx[order], distances[order]
