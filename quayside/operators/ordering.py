"""Distributed row numbers and running aggregates that avoid processing a whole group in one task.

A window sorts each of its partitions in a single task, which fails once a group holds a large part
of the table. This module first splits the sort order into range buckets of similar size. Windows run within
each bucket, and the totals of preceding buckets are added from a table with one row per bucket.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quayside.functions.lots import RANDOM_HASH_RANGE
from quayside.functions.ratios import integer_divide
from quayside.schema import SEED
from quayside.session import get_default_parallelism, get_shuffle_partitions

BUCKET_COLUMN = "slice_no"
ROWS_PER_BUCKET = 2_000_000
# Bounds the data that this module collects or broadcasts: at most one narrow row per bucket.
MAX_BUCKETS = 100_000
# Number of keys sampled to choose bucket boundaries: per bucket, and the overall cap.
_SAMPLES_PER_BUCKET = 200
_MAX_SAMPLES = 1_000_000


class RangeBuckets(NamedTuple):
    """Rows with a bucket ID (``slice_no``) that is below ``n_slices`` and non-decreasing in sort order."""

    rows: DataFrame
    n_slices: int

    def dealt_out(self) -> DataFrame:
        """Assign buckets to shuffle partitions round-robin, since hash partitioning would fill them unevenly."""
        spark = self.rows.sparkSession
        return self.rows.repartitionById(
            min(
                self.n_slices,
                max(get_shuffle_partitions(spark), get_default_parallelism(spark)),
            ),
            BUCKET_COLUMN,
        )


def _choose_bucket_count(rows: DataFrame, n_rows: int) -> int:
    """Choose enough buckets to keep each one small and use every core."""
    return min(
        max(get_default_parallelism(rows.sparkSession), n_rows // ROWS_PER_BUCKET, 2),
        MAX_BUCKETS,
    )


def _sample_range_bounds(keys_df: DataFrame) -> list[dict]:
    """Return the ascending lower bounds of all buckets but the first, evenly spaced in a random sample of keys."""
    n_rows = keys_df.count()
    n_buckets = _choose_bucket_count(keys_df, n_rows)
    n_samples = min(n_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES)
    sample = keys_df.sample(n_samples / max(n_rows, n_samples), SEED)
    sorted_keys = sample.agg(F.sort_array(F.collect_set(F.struct("*"))).alias("keys"))
    bounds_expr = f"filter(keys, (key, place) -> place > 0 AND place * {n_buckets}L % size(keys) < {n_buckets})"
    return json.loads(sorted_keys.select(F.to_json(F.expr(bounds_expr))).first()[0])


def slice_by_range(
    rows: DataFrame, keys: Sequence[str], sample_from: DataFrame | None = None
) -> RangeBuckets:
    """Assign rows to range buckets of similar size, ordered by ``keys``.

    Boundaries are sampled eagerly and embedded in the plan, so a retried task assigns every row to
    the same bucket. Sampling only affects load balance, never results. If ``rows`` comes from an
    aggregation, pass its input as ``sample_from`` to avoid recomputing the aggregation.
    """
    keys_df = (rows if sample_from is None else sample_from).select(*keys)
    bounds = _sample_range_bounds(keys_df)

    # Binary search with one projection per step, which, unlike a lambda, supports code generation.
    # Each step embeds only the boundaries that it can reach, so the plan holds every boundary once.
    search_df = rows.withColumns({"sort_key": F.struct(*keys), BUCKET_COLUMN: F.lit(0)})
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        step_bounds = F.from_json(
            F.lit(json.dumps(bounds[step - 1 :: 2 * step])), ArrayType(keys_df.schema)
        )
        upper_half = F.when(
            F.get(step_bounds, BUCKET_COLUMN) <= F.col("sort_key"), 1
        ).otherwise(0)
        search_df = search_df.withColumn(
            BUCKET_COLUMN, F.expr(f"2 * {BUCKET_COLUMN}") + upper_half
        )
    # The generator stops downstream filters from inlining the search expression, whose size would double per step.
    return RangeBuckets(
        search_df.select(
            *rows.columns, F.explode(F.array(BUCKET_COLUMN)).alias(BUCKET_COLUMN)
        ),
        len(bounds) + 1,
    )


def slice_by_lot(rows: DataFrame, keys: Sequence[str]) -> RangeBuckets:
    """Assign buckets like :func:`slice_by_range` when the first key is a random hash, so no sampling is needed."""
    n_buckets = _choose_bucket_count(rows, rows.count())
    return RangeBuckets(
        rows.withColumn(
            BUCKET_COLUMN,
            integer_divide(keys[0], RANDOM_HASH_RANGE // n_buckets + 1).cast("int"),
        ),
        n_buckets,
    )


class RunningAggregate(NamedTuple):
    """An aggregate over a column, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    by: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per group in ascending ``order``, up to and including the current row.

    ``order`` must be unique within a group. For ``sample_from`` see :func:`slice_by_range`.
    """
    buckets = slice_by_range(rows, [*by, *order], sample_from)
    join_key = F.struct(*by, BUCKET_COLUMN).alias("group_part")

    group_window = Window.partitionBy(*by).orderBy(BUCKET_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a bucket's first group can start in an earlier bucket, so this has at most one row per bucket.
    preceding_totals = (
        buckets.rows.groupBy(*by, BUCKET_COLUMN)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            join_key,
            F.lag(BUCKET_COLUMN).over(group_window).alias("previous_slice"),
            *(
                agg.aggregate(name).over(preceding_window).alias(f"earlier_{name}")
                for name, agg in aggregates.items()
            ),
        )
        .filter(F.col("previous_slice").isNotNull())
    )

    running_window = (
        Window.partitionBy(*by, BUCKET_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.dealt_out()
        .withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        .select("*", join_key)
        .join(F.broadcast(preceding_totals), "group_part", "left")
        .select(
            *rows.columns,
            *(
                agg.combine(F.col(f"earlier_{name}"), F.col(name)).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def _compute_bucket_offsets(buckets: RangeBuckets) -> list[int]:
    """Return the starting row offset of each bucket, followed by the total row count."""
    sizes = dict(buckets.rows.groupBy(BUCKET_COLUMN).count().collect())
    return [
        0,
        *accumulate(sizes.get(bucket_id, 0) for bucket_id in range(buckets.n_slices)),
    ]


def _assign_positions(
    buckets: RangeBuckets, offsets: list[int], order: Sequence[str], position_col: str
) -> DataFrame:
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), BUCKET_COLUMN
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(BUCKET_COLUMN).orderBy(*order)
    )
    return (
        buckets.dealt_out()
        .withColumn(position_col, offset + local_row_number - 1)
        .drop(BUCKET_COLUMN)
    )


def with_position(
    rows: DataFrame,
    order: Sequence[str],
    position_col: str,
    bucket_fn: Callable[[DataFrame, Sequence[str]], RangeBuckets] = slice_by_range,
) -> DataFrame:
    """Add a zero-based global row number in ascending ``order``, which must be unique."""
    buckets = bucket_fn(rows, order)
    return _assign_positions(
        buckets, _compute_bucket_offsets(buckets), order, position_col
    )


def distributed_limit(
    rows: DataFrame,
    order: Sequence[str],
    n_rows: int,
    bucket_fn: Callable[[DataFrame, Sequence[str]], RangeBuckets] = slice_by_range,
) -> DataFrame:
    """Return the first ``n_rows`` by ``order``. Unlike ``limit``, this does not move them to a single partition."""
    buckets = bucket_fn(rows, order)
    offsets = _compute_bucket_offsets(buckets)
    pruned_buckets = buckets._replace(
        rows=buckets.rows.filter(F.col(BUCKET_COLUMN) < bisect_left(offsets, n_rows))
    )
    return (
        _assign_positions(pruned_buckets, offsets, order, "row_position")
        .filter(F.col("row_position") < n_rows)
        .drop("row_position")
    )


def select_at_positions(
    rows: DataFrame, order: Sequence[str], position_col: str, positions: Iterable[int]
) -> DataFrame:
    """Return the rows at the given positions in the sort order. Only the buckets that contain them are sorted."""
    positions = list(positions)
    buckets = slice_by_range(rows, order)
    offsets = _compute_bucket_offsets(buckets)
    bucket_ids = (np.searchsorted(offsets, positions, side="right") - 1).tolist()
    pruned_buckets = buckets._replace(
        rows=buckets.rows.filter(F.col(BUCKET_COLUMN).isin(bucket_ids))
    )
    return _assign_positions(pruned_buckets, offsets, order, position_col).filter(
        F.col(position_col).isin(positions)
    )
