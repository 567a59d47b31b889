"""Moving feature rows between Arrow and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def row_bytes(width: int, other_columns: int = 4) -> int:
    """The memory that a feature row takes together with its id, label and keys."""
    return 8 * (width + other_columns)


def ensure_single_chunk(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_matrix(features: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Feature rows as a matrix. Rows that skipped validation raise an error."""
    features = ensure_single_chunk(features)
    values = features.flatten().to_numpy(zero_copy_only=False)
    lengths = features.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != width).any() or not np.isfinite(values).all():
        raise ValueError(f"Every feature row must hold {width} finite numbers.")
    return values.reshape(len(features), width)


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def scatter(values: pa.Array, positions: np.ndarray, length: int) -> pa.Array:
    """An array of `length` entries that holds `values` at `positions`, and null elsewhere."""
    source = np.full(length, -1)
    source[positions] = np.arange(len(positions))
    return values.take(pa.array(source, mask=source < 0))


def restore_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    """Align results for the non-null `inputs` with all of them."""
    return (
        scatter(results, np.flatnonzero(inputs.is_valid()), len(inputs))
        if inputs.null_count
        else results
    )


def rebatch(batches: Iterable[pa.Array], rows: int) -> Iterator[pa.Array]:
    """Join consecutive batches until they hold `rows`, to spread fixed costs over more rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            yield pa.concat_arrays(held)
            held, count = [], 0
    if held:
        yield pa.concat_arrays(held)


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its positions, both in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def tiles(count: int, width: int) -> Iterator[slice]:
    """Slices of `count` rows such that a tile of `width` doubles per row stays in the CPU cache."""
    step = (1 << 16) // max(width, 1) + 1
    return (slice(start, start + step) for start in range(0, count, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add squared differences along the last axis, in feature order; other axes broadcast.

    The fixed order makes every distance, and so every tie, the same on any machine and in SQL.
    """
    total = np.zeros(np.broadcast_shapes(left.shape, right.shape)[:-1])
    difference = np.empty_like(total)
    with np.errstate(over="ignore"):
        for feature in range(left.shape[-1]):
            np.subtract(left[..., feature], right[..., feature], out=difference)
            total += np.square(difference, out=difference)
    return total
