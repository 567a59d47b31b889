"""Train one-vs-one SVMs for every group and hyperparameter setting in one sequence of Spark jobs.

1. Each class pair is fitted in a single task on at most about `pilot_rows` rows. For pairs within
   that limit the fit is final; for larger pairs it only selects landmarks and an initial solution.
2. Larger pairs then run Newton iterations over all their rows: each block yields partial sums,
   a tree aggregation combines them, and one small linear system per pair gives the next step.

The fits stay in a checkpointed DataFrame, so there is no limit on the number of fits or on group size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classiflora.functions.numbers import hash_to_uniform
from classiflora.operators.arrays import from_matrix, to_list_array, to_matrix
from classiflora.operators.distribution import (
    cached,
    checkpoint_measured,
    group_round_robin,
    join_lookup_table,
    task_count,
)
from classiflora.operators.features import TooFewExamples
from classiflora.operators.svm.newton import NewtonSums, signed_rows
from classiflora.operators.svm.pair_fit import (
    FitOptions,
    NotConverged,
    PairFit,
    Hyperparameters,
)
from classiflora.session import broadcast_bytes, ship_package, task_bytes
from classiflora.spec import DatasetSpec

_PAIR_KEY = ["group", "setting", "class_a", "class_b"]
_PAIR_SCHEMA = "group long, setting int, class_a int, class_b int"
_FIT_SCHEMA = (
    f"{_PAIR_SCHEMA}, state binary, steps int, gamma double, intercepts array<double>, "
    "weights array<array<double>>, vectors array<array<double>>"
)
_SUMS_SCHEMA = f"{_PAIR_SCHEMA}, part long, sums binary"
_FAN_IN = 32
_ROWS_PER_PILOT_TASK = 1 << 15
_ROWS_PER_PASS_TASK = 1 << 18
_ROWS_PER_SUM = 2048
_FITS_PER_BATCH = 16


def fit_pairs(
    examples: DataFrame,
    spec: DatasetSpec,
    param_grid: Sequence[Hyperparameters],
    options: FitOptions,
    allow_empty: bool = False,
    scale_gamma: bool = False,
) -> DataFrame:
    """Train on `group`, `id`, `features` and `label`; return one row per group, setting and class pair.

    Each row holds the machine's `gamma` and `vectors`, plus one entry per variant in `weights` and
    `intercepts`. A single-class group gets an empty machine that pairs the class with itself.
    If `scale_gamma` is set, gamma is divided by each group's `pooled_variance`.
    """
    if not all(0 < value < math.inf for params in param_grid for value in params):
        raise ValueError(
            f"The penalty and gamma must be finite and positive, got {param_grid}."
        )
    spark = examples.sparkSession
    width = len(spec.features)
    class_count = len(spec.classes)
    ship_package(spark)
    class_sizes = F.array(
        *(F.count_if(F.col("label") == code) for code in range(class_count))
    )
    divisor = (pooled_variance(width) if scale_gamma else F.lit(1.0)).alias("divisor")
    sizes_df, stats = checkpoint_measured(
        examples.groupBy("group").agg(
            class_sizes.alias("sizes"), F.count("*").alias("group_rows"), divisor
        ),
        groups=F.count("*"),
        rows=F.sum("group_rows"),
        sampled=F.sum(
            F.least(F.col("group_rows"), F.lit(options.pilot_rows * class_count // 2))
        ),
    )
    if not (stats["groups"] or allow_empty):
        raise TooFewExamples("There are no examples to train on.")
    joined_df = join_lookup_table(
        examples, sizes_df, (64 + 8 * class_count) * stats["groups"], ["group"], ["id"]
    )
    rows = joined_df.withColumn("fold", assign_fold(options))

    num_pilot_tasks = task_count(
        spark,
        stats["sampled"] * (class_count - 1) * len(param_grid) // _ROWS_PER_PILOT_TASK,
    )
    fits, open_bytes = _checkpoint_fits(
        _fit_in_tasks(rows, width, param_grid, options, num_pilot_tasks), options
    )
    if open_bytes:
        num_tasks = task_count(spark, stats["rows"] // _ROWS_PER_PASS_TASK)
        block_rows = (
            min(task_bytes(spark) // (64 * width), stats["rows"] // (4 * num_tasks)) + 1
        )
        with cached(
            _pack_blocks(rows, options.pilot_rows, block_rows, num_tasks)
        ) as blocks:
            fits = _refine_fits(fits, open_bytes, blocks, width, num_tasks, options)
    return fits.drop("state")


def pooled_variance(width: int) -> Column:
    """Return an aggregate for the variance of all values in `features`, or `1 / width` if they are all equal."""
    values = [F.col("features")[i] for i in range(width)]
    mean = sum(map(F.avg, values)) / width
    variance = (
        sum(F.var_pop(value) + (F.avg(value) - mean) ** 2 for value in values) / width
    )
    return F.when(
        F.min(F.array_min("features")) < F.max(F.array_max("features")), variance
    ).otherwise(1 / width)


def assign_fold(options: FitOptions) -> Column:
    """Assign each row to a calibration fold by hashing its `id`."""
    return F.floor(
        hash_to_uniform(options.seed, F.lit("fold"), "id") * options.folds
    ).cast("int")


def _fit_in_tasks(
    rows: DataFrame,
    width: int,
    param_grid: Sequence[Hyperparameters],
    options: FitOptions,
    num_tasks: int,
) -> DataFrame:
    def fit_pair(sample: pa.Table) -> pa.Table:
        param_index, class_a, class_b = (
            sample[name][0].as_py() for name in _PAIR_KEY[1:]
        )
        if class_a == class_b:
            return _serialise_fit(sample, None)
        params = param_grid[param_index]._replace(
            gamma=param_grid[param_index].gamma / sample["divisor"][0].as_py()
        )
        id_order = np.argsort(sample["id"].to_numpy())
        points = to_matrix(sample["features"], width)[id_order]
        label, fold, sample_weights = (
            sample[name].to_numpy()[id_order]
            for name in ("label", "fold", "stands_for")
        )
        signs = np.where(label == class_a, 1, -1)
        return _serialise_fit(
            sample, PairFit.start(points, signs, fold, sample_weights, params, options)
        )

    label = F.col("label")
    other_label = F.col("rival")
    other_size = F.col("rival_size")
    class_size = F.col("sizes")[label]
    # A rare class keeps all its rows; the other class gets the rest of the sample budget.
    sample_budget = F.greatest(
        options.pilot_rows - other_size, F.lit(options.pilot_rows / 2)
    )
    sampled_df = (
        rows.select("*", F.posexplode("sizes").alias("rival", "rival_size"))
        .filter(
            F.when(other_label == label, other_size == F.col("group_rows")).otherwise(
                other_size > 0
            )
        )
        .withColumn("stands_for", F.greatest(class_size / sample_budget, F.lit(1.0)))
        .filter(hash_to_uniform(options.seed, "id") * F.col("stands_for") < 1)
        .withColumns(
            {
                "class_a": F.least(label, other_label),
                "class_b": F.greatest(label, other_label),
            }
        )
        .withColumn("setting", F.explode(F.lit(list(range(len(param_grid))))))
        .select(*_PAIR_KEY, "id", "label", "features", "fold", "stands_for", "divisor")
    )
    slot = F.expr(
        f"bigint(hash(group)) + (class_b * (class_b - 1) div 2 + class_a) * {len(param_grid)} + setting"
    )
    return group_round_robin(sampled_df, num_tasks, slot, *_PAIR_KEY).applyInArrow(
        fit_pair, _FIT_SCHEMA
    )


def _pack_blocks(
    rows: DataFrame, pilot_rows: int, block_rows: int, num_tasks: int
) -> DataFrame:
    """Pack each class into blocks of about `block_rows` examples, for groups with a pair exceeding `pilot_rows`."""
    sizes_desc = F.sort_array("sizes", asc=False)
    block_id = F.pmod(
        F.xxhash64("id"), F.ceil(F.col("sizes")[F.col("label")] / block_rows)
    )
    assigned_df = rows.filter(sizes_desc[0] + sizes_desc[1] > pilot_rows).withColumn(
        "block", block_id
    )
    grouped = group_round_robin(
        assigned_df,
        num_tasks,
        F.hash("group", "label") + F.col("block"),
        "group",
        "label",
        "block",
    )
    packed_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct("id", "fold", "features"))).alias(
            "members"
        )
    )
    return packed_df.select(
        "group",
        "label",
        "block",
        "members.fold",
        F.flatten("members.features").alias("points"),
    )


def _refine_fits(
    fits: DataFrame,
    open_bytes: int,
    blocks: DataFrame,
    width: int,
    num_tasks: int,
    options: FitOptions,
) -> DataFrame:
    """Run Newton iterations until every fit converges. Converged fits are excluded from later iterations."""
    converged_fits = []
    while open_bytes:
        converged_fits.append(fits.filter("state IS NULL"))
        active_fits = fits.filter("state IS NOT NULL").select(*_PAIR_KEY, "state")
        sums = _sum_blocks(
            _join_blocks_to_fits(blocks, active_fits, open_bytes), width, num_tasks
        )
        fits, open_bytes = _checkpoint_fits(
            _apply_newton_step(active_fits, sums), options
        )
    return reduce(DataFrame.union, [*converged_fits, fits])


def _join_blocks_to_fits(
    blocks: DataFrame, fits: DataFrame, state_bytes: int
) -> DataFrame:
    """Join each block to the fits in its group whose class pair includes its label."""
    fits_by_class = fits.selectExpr("*", "explode(array(class_a, class_b)) AS label")
    if 2 * state_bytes <= broadcast_bytes(blocks.sparkSession):
        return blocks.join(F.broadcast(fits_by_class), ["group", "label"])
    # Replicate the state per block to avoid skew: no single task has to join an entire large group.
    fits_by_block = blocks.select("group", "label", "block").join(
        fits_by_class.hint("merge"), ["group", "label"]
    )
    return blocks.join(fits_by_block.hint("merge"), ["group", "label", "block"])


def _sum_blocks(joined_df: DataFrame, width: int, num_tasks: int) -> DataFrame:
    """Compute per-block sums for the next Newton step and tree-aggregate them to about `_FAN_IN` rows per pair."""
    max_buffer_bytes = 4 * task_bytes(joined_df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for row, sums in _sums_by_block(batches, width):
            keys = row.select([*_PAIR_KEY, "part"]).take([0])
            pair_key = tuple(column[0].as_py() for column in keys.columns)
            buffer[pair_key] = keys, (
                buffer[pair_key][1] + sums if pair_key in buffer else sums
            )
            if len(buffer) * sums.curvature.nbytes > max_buffer_bytes:
                yield _serialise_sums(*buffer.pop(next(iter(buffer))))
        yield from (_serialise_sums(keys, sums) for keys, sums in buffer.values())

    def merge_partial_sums(parts: pa.Table) -> pa.Table:
        return _serialise_sums(parts.select([*_PAIR_KEY, "part"])[:1], _total(parts))

    with_partition_id = joined_df.selectExpr(
        "*", "bigint(spark_partition_id()) AS part"
    )
    sums = with_partition_id.mapInArrow(sum_partition, _SUMS_SCHEMA)
    for _ in range(math.ceil(math.log(num_tasks, _FAN_IN)) - 1):
        next_level_df = sums.withColumn("part", F.floor(F.col("part") / _FAN_IN))
        sums = next_level_df.groupBy(*_PAIR_KEY, "part").applyInArrow(
            merge_partial_sums, _SUMS_SCHEMA
        )
    return sums


def _apply_newton_step(fits: DataFrame, sums: DataFrame) -> DataFrame:
    def update_fit(parts: pa.Table) -> pa.Table:
        fit = pickle.loads(parts["state"].drop_null()[0].as_buffer())
        fit.advance(_total(parts))
        return _serialise_fit(parts, fit)

    return (
        sums.unionByName(fits, allowMissingColumns=True)
        .groupBy(*_PAIR_KEY)
        .applyInArrow(update_fit, _FIT_SCHEMA)
    )


def _checkpoint_fits(fits: DataFrame, options: FitOptions) -> tuple[DataFrame, int]:
    """Checkpoint the fits and measure the state size of unconverged ones; raise if any of those hit `max_steps`."""
    exhausted_count = F.count_if(
        F.isnotnull("state") & (F.col("steps") >= options.max_steps)
    )
    checkpointed_df, stats = checkpoint_measured(
        fits, open_bytes=F.expr("sum(length(state))"), stuck=exhausted_count
    )
    if stats["stuck"]:
        raise NotConverged(
            f"{stats['stuck']} machines had not converged after {options.max_steps} steps."
        )
    return checkpointed_df, stats["open_bytes"]


def _serialise_fit(keys: pa.Table, fit: PairFit | None) -> pa.Table:
    intercepts, weights = fit.coefficients() if fit else (np.empty(0), np.empty((0, 0)))
    vectors = fit.landmarks.points if fit else np.empty((0, 0))
    arrays = {
        "intercepts": pa.array(intercepts),
        "weights": from_matrix(weights),
        "vectors": from_matrix(vectors),
    }
    columns = {name: keys[name][:1] for name in _PAIR_KEY}
    columns["state"] = pa.array(
        [pickle.dumps(fit) if fit and not fit.done else None], pa.binary()
    )
    columns["steps"] = pa.array([len(fit.path) - 1 if fit else 0], pa.int32())
    columns["gamma"] = pa.array([fit.landmarks.gamma if fit else 1.0], pa.float64())
    return pa.table(
        columns
        | {
            name: to_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
    )


def _sums_by_block(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, NewtonSums]]:
    """Yield each joined row with its sums. Rows for the same block are consecutive and are processed in batches."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for _, block_group in groupby(
        rows, lambda row: row.select(["group", "label", "block"]).to_pylist()
    ):
        while chunk := list(islice(block_group, _FITS_PER_BATCH)):
            yield from zip(chunk, _compute_block_sums(chunk, width))


def _compute_block_sums(rows: list[pa.RecordBatch], width: int) -> list[NewtonSums]:
    """Compute each fit's sums for a block. Fits differing only in penalty share landmarks, so reuse one mapping."""
    fits = [pickle.loads(row["state"][0].as_buffer()) for row in rows]
    fit_groups = {}
    totals = {}
    for i, (row, fit) in enumerate(zip(rows, fits)):
        sign, (basis, projection, gamma) = (
            1 if row["label"][0] == row["class_a"][0] else -1
        ), fit.landmarks
        fit_groups.setdefault(
            (sign, gamma, basis.tobytes(), projection.tobytes()), []
        ).append(i)
    points = rows[0]["points"].flatten().to_numpy().reshape(-1, width)
    fold = rows[0]["fold"].flatten().to_numpy()
    for chunk in (
        slice(start, start + _ROWS_PER_SUM)
        for start in range(0, len(fold), _ROWS_PER_SUM)
    ):
        for (sign, *_), fit_indices in fit_groups.items():
            mapped = signed_rows(
                fits[fit_indices[0]].landmarks.map(points[chunk]), sign
            )
            for i in fit_indices:
                sums = fits[i].sums(mapped, fold[chunk])
                totals[i] = totals[i] + sums if i in totals else sums
    return [totals[i] for i in range(len(rows))]


def _serialise_sums(
    keys: pa.Table | pa.RecordBatch, sums: NewtonSums
) -> pa.Table | pa.RecordBatch:
    return keys.append_column("sums", pa.array([pickle.dumps(sums)]))


def _total(parts: pa.Table) -> NewtonSums:
    return reduce(
        add,
        (
            pickle.loads(sums.as_buffer())
            for sums in parts.sort_by("part")["sums"].drop_null()
        ),
    )
