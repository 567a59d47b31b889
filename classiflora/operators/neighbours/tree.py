"""Space-partitioning tree for nearest-neighbour search.

The same structure is used at two levels. When built from a sample, its leaves are the cells by which
Spark shuffles examples and queries. When built inside a task, its leaves are the tiles of one cell.
In both cases, a leaf is pruned only if its bounds prove that it contains no neighbour.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

SPLIT_AXES = 8
MIN_KEY = int(np.iinfo(np.int64).min)
MAX_KEY = int(np.iinfo(np.int64).max)

# Clipping never increases the distance between points, so bounds stay valid and their squares stay finite.
_MAX_COORDINATE = 1e100
_AXES_SAMPLE_ROWS = 4096
_GROUP_AXIS = -1
_NO_CHILDREN = 0


class Probes(NamedTuple):
    """Queries in tree coordinates. Each matches its own group, excluding marks in its skip range."""

    coordinates: np.ndarray
    group: np.ndarray
    skip_from: np.ndarray
    skip_to: np.ndarray

    def may_see(
        self, indices: np.ndarray, min_keys: np.ndarray, max_keys: np.ndarray
    ) -> np.ndarray:
        """Return, for each selected probe, whether any (group, mark) in the key range is in scope."""
        group = self.group[indices]
        any_mark_eligible = (min_keys[..., 1] < self.skip_from[indices]) | (
            max_keys[..., 1] > self.skip_to[indices]
        )
        return (
            (min_keys[..., 0] <= group)
            & (group <= max_keys[..., 0])
            & any_mark_eligible
        )

    def see_all(
        self, indices: np.ndarray, min_keys: np.ndarray, max_keys: np.ndarray
    ) -> bool:
        """Return whether every (group, mark) in the key range is in scope for all selected probes."""
        all_marks_eligible = (max_keys[1] < self.skip_from[indices]) | (
            min_keys[1] > self.skip_to[indices]
        )
        return (
            min_keys[0] == max_keys[0]
            and (all_marks_eligible & (self.group[indices] == min_keys[0])).all()
        )

    def squared_norms(self, indices: np.ndarray | slice) -> np.ndarray:
        coordinates = self.coordinates[indices]
        return np.einsum("ij,ij->i", coordinates, coordinates)

    def padded(
        self, squared_radius: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Pad squared radii by more than the rounding error of any sum in tree coordinates."""
        tolerance = 64 * self.coordinates.shape[1] * np.finfo(float).eps
        with np.errstate(over="ignore"):
            return (
                squared_radius
                + tolerance * (squared_radius + self.squared_norms(indices))
                + np.finfo(float).tiny
            )


class Bounds(NamedTuple):
    """Per-leaf statistics: example count, bounding box and (group, mark) range."""

    leaf: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    min_keys: np.ndarray
    max_keys: np.ndarray


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays, root first: the `left` child and the split's `axis` and `threshold` or `key`."""

    left: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    key: np.ndarray


class SplitTree:
    """A binary tree of median splits, first by group and then along the principal axes of the points.

    Small groups share a leaf, while a large group spans many. Children are stored after their
    parent, with the right child immediately after the left. A node is split spatially only once
    its group range has narrowed to a single group.
    """

    def __init__(
        self,
        centre: np.ndarray,
        axes: np.ndarray,
        nodes: Nodes,
        bounds: Bounds | None = None,
    ):
        self._centre = centre
        self._axes = axes
        self._nodes = nodes
        self._bounds = bounds
        self._left, self._axis, self._threshold, self._key = nodes
        self.node_count = len(nodes.left)

    @classmethod
    def grow(
        cls, points: np.ndarray, group: np.ndarray, max_leaf_size: int
    ) -> SplitTree:
        centre, axes = _principal_axes(points)
        return cls(
            centre,
            axes,
            build_nodes((_clip(points) - centre) @ axes, group, max_leaf_size),
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> SplitTree:
        nodes, bounds = (
            tuple_type(*(arrays[name] for name in tuple_type._fields))
            for tuple_type in (Nodes, Bounds)
        )
        return cls(arrays["centre"], arrays["axes"], nodes, bounds)

    def to_arrays(self) -> dict[str, np.ndarray]:
        return (
            {"centre": self._centre, "axes": self._axes}
            | self._nodes._asdict()
            | self._bounds._asdict()
        )

    def graft(self, subtrees: Mapping[int, Nodes]) -> SplitTree:
        """Return a new tree, without bounds, in which each given leaf is replaced by its subtree."""
        base_nodes = Nodes(*map(np.copy, self._nodes))
        appended_nodes = []
        node_count = self.node_count
        for leaf, subtree in subtrees.items():
            reindexed = subtree._replace(
                left=np.where(
                    subtree.left == _NO_CHILDREN,
                    _NO_CHILDREN,
                    subtree.left + node_count - 1,
                )
            )
            for base_values, subtree_values in zip(base_nodes, reindexed):
                base_values[leaf] = subtree_values[0]
            appended_nodes.append([values[1:] for values in reindexed])
            node_count += len(subtree.left) - 1
        return SplitTree(
            self._centre,
            self._axes,
            Nodes(*map(np.concatenate, zip(base_nodes, *appended_nodes))),
        )

    def leaf_sizes(self) -> np.ndarray:
        """Return the example count of each leaf, and 0 for internal nodes."""
        return self._bounds.size * (self._left == _NO_CHILDREN)

    def rotate(self, points: np.ndarray) -> np.ndarray:
        """Transform `points` to tree coordinates, preserving distances up to rounding error."""
        return (_clip(points) - self._centre) @ self._axes

    def place(
        self,
        coordinates: np.ndarray,
        group: np.ndarray,
        choose_child: Callable | None = None,
    ) -> np.ndarray:
        """Return each row's leaf. `choose_child(indices, left_children, goes_right)` can override the child taken."""
        node = np.zeros(len(group), np.int64)
        indices = np.arange(len(group))
        while len(indices := indices[self._left[node[indices]] != _NO_CHILDREN]):
            current_nodes = node[indices]
            axis = self._axis[current_nodes]
            left = self._left[current_nodes]
            above_threshold = (
                coordinates[indices, axis] > self._threshold[current_nodes]
            )
            goes_right = np.where(
                axis == _GROUP_AXIS,
                group[indices] >= self._key[current_nodes],
                above_threshold,
            )
            node[indices] = left + (
                choose_child(indices, left, goes_right) if choose_child else goes_right
            )
        return node

    def homes(self, probes: Probes) -> np.ndarray:
        """Return each probe's starting leaf: the one it falls in, unless that leaf is out of scope."""

        def choose_child(
            indices: np.ndarray, left: np.ndarray, goes_right: np.ndarray
        ) -> np.ndarray:
            left_in_scope = self._is_open(left, probes, indices)
            right_in_scope = self._is_open(left + 1, probes, indices)
            return np.where(left_in_scope == right_in_scope, goes_right, right_in_scope)

        return self.place(probes.coordinates, probes.group, choose_child)

    def gap(self, probes: Probes, leaf: np.ndarray) -> np.ndarray:
        """Return the squared distance from each probe to the bounding box of its `leaf`."""
        coordinates = probes.coordinates[:, :SPLIT_AXES]
        return np.square(
            coordinates
            - coordinates.clip(self._bounds.low[leaf], self._bounds.high[leaf])
        ).sum(axis=1)

    def within(
        self, probes: Probes, squared_radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the probes that may have a match there within `squared_radius`."""
        coordinates = np.ascontiguousarray(probes.coordinates[:, :SPLIT_AXES].T)
        low = self._bounds.low[:, :, None]
        high = self._bounds.high[:, :, None]
        stack = [(0, np.arange(len(squared_radius)))]
        while stack:
            node, indices = stack.pop()
            offsets = coordinates.take(indices, axis=1)
            offsets -= np.minimum(np.maximum(offsets, low[node]), high[node])
            indices = indices[
                np.einsum("ij,ij->j", offsets, offsets) <= squared_radius[indices]
            ]
            indices = indices[self._is_open(node, probes, indices)]
            if len(indices) and (left := int(self._left[node])) != _NO_CHILDREN:
                stack += [(left, indices), (left + 1, indices)]
            elif len(indices):
                yield node, indices

    def set_bounds(self, leaf_bounds: Bounds) -> None:
        """Store the observed leaf bounds and propagate them to every internal node."""
        self._bounds = Bounds(
            leaf=np.arange(self.node_count),
            size=self._fold_up(leaf_bounds.leaf, leaf_bounds.size, np.add, 0),
            low=self._fold_up(leaf_bounds.leaf, leaf_bounds.low, np.minimum, np.inf),
            high=self._fold_up(leaf_bounds.leaf, leaf_bounds.high, np.maximum, -np.inf),
            min_keys=self._fold_up(
                leaf_bounds.leaf, leaf_bounds.min_keys, np.minimum, MAX_KEY
            ),
            max_keys=self._fold_up(
                leaf_bounds.leaf, leaf_bounds.max_keys, np.maximum, MIN_KEY
            ),
        )

    def _fold_up(
        self, leaves: np.ndarray, values: np.ndarray, combine: np.ufunc, identity: float
    ) -> np.ndarray:
        """Aggregate leaf values bottom-up into one value per node, using `identity` for unlisted leaves."""
        aggregated = np.full(
            (self.node_count, *values.shape[1:]), identity, values.dtype
        )
        aggregated[leaves] = values
        for parent in np.flatnonzero(self._left != _NO_CHILDREN)[::-1]:
            aggregated[parent] = combine(
                aggregated[self._left[parent]], aggregated[self._left[parent] + 1]
            )
        return aggregated

    def _is_open(
        self, node: np.ndarray | int, probes: Probes, indices: np.ndarray
    ) -> np.ndarray:
        return probes.may_see(
            indices,
            self._bounds.min_keys.take(node, 0),
            self._bounds.max_keys.take(node, 0),
        )


def build_nodes(
    coordinates: np.ndarray, group: np.ndarray, max_leaf_size: int
) -> Nodes:
    """Split the rows until each leaf has at most `max_leaf_size` rows or contains only coincident points."""
    nodes = []
    queue = deque([(np.arange(len(group)), MIN_KEY, MAX_KEY)])
    while queue:
        indices, min_group, max_group = queue.popleft()
        left_child = len(nodes) + len(queue) + 1
        if len(indices) > max_leaf_size and min_group < max_group:
            split_key = max(
                int(np.sort(group[indices])[len(indices) // 2]), min_group + 1
            )
            goes_left = group[indices] < split_key
            nodes.append((left_child, _GROUP_AXIS, 0.0, split_key))
            queue += [
                (indices[goes_left], min_group, split_key - 1),
                (indices[~goes_left], split_key, max_group),
            ]
        elif len(indices) > max_leaf_size and (
            split := _median_split(coordinates, indices)
        ):
            goes_left = coordinates[indices, split[0]] <= split[1]
            nodes.append((left_child, *split, 0))
            queue += [
                (indices[goes_left], min_group, max_group),
                (indices[~goes_left], min_group, max_group),
            ]
        else:
            nodes.append((_NO_CHILDREN, 0, 0.0, 0))
    return Nodes(*map(np.array, zip(*nodes)))


def compute_leaf_bounds(
    leaf_ids: np.ndarray, coordinates: np.ndarray, keys: np.ndarray
) -> Bounds:
    """Compute the bounds of each leaf from the examples assigned to it."""
    order = np.argsort(leaf_ids)
    leaves, starts, sizes = np.unique(
        leaf_ids[order], return_index=True, return_counts=True
    )
    sorted_arrays = (coordinates[order, :SPLIT_AXES], keys[order])
    extrema = (
        ufunc.reduceat(values, starts)
        for values in sorted_arrays
        for ufunc in (np.minimum, np.maximum)
    )
    return Bounds(leaves, sizes, *extrema)


def _clip(points: np.ndarray) -> np.ndarray:
    return np.clip(points, -_MAX_COORDINATE, _MAX_COORDINATE)


def _principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the median and the principal axes, largest spread first, of a sample of `points`.

    The axes are fitted to the 90% of the sample closest to the median, which excludes outliers.
    """
    sample = _clip(points[:: len(points) // _AXES_SAMPLE_ROWS + 1])
    centre = np.median(sample, axis=0)
    offsets = sample - centre
    distances = np.abs(offsets).max(axis=1)
    inliers = offsets[distances <= np.quantile(distances, 0.9)]
    return centre, np.ascontiguousarray(np.linalg.eigh(inliers.T @ inliers)[1][:, ::-1])


def _median_split(
    coordinates: np.ndarray, indices: np.ndarray
) -> tuple[int, float] | None:
    """Return the axis with the largest spread and a threshold near its median, or None if the points coincide."""
    sample = np.sort(
        coordinates[indices[:: len(indices) // 64 + 1], :SPLIT_AXES], axis=0
    )
    trim_count = len(sample) // 8
    for axis in np.argsort(sample[trim_count] - sample[-1 - trim_count], kind="stable"):
        values = np.sort(coordinates[indices, axis])
        split_candidates = np.flatnonzero(
            np.diff(values) > 1e-12 * np.abs(values[1:]) + np.finfo(float).tiny
        )
        if len(split_candidates):
            split_index = split_candidates[
                np.abs(2 * split_candidates + 2 - len(indices)).argmin()
            ]
            return int(axis), float(values[split_index] + values[split_index + 1]) / 2
    return None
