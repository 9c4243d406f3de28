"""Shard a table along a Hilbert curve to enable data skipping for filters on any of several columns.

All row processing runs as Spark expressions. Python only builds the small lookup tables they use.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quayside.operators.ordering import (
    running_sum,
    with_position,
    with_running_aggregates,
)
from quayside.sources.tables import write_table
from quayside.workspace import scratch_space

MAX_DIMENSIONS = 5
MAX_BITS = 12


def _build_transition_table(n_dims: int) -> np.ndarray:
    """Build the curve's state transition table, following Hamilton's "Compact Hilbert Indices" (2006).

    A state encodes the curve's entry corner and exit axis for a cube. The element at index
    ``state << n_dims | corner`` holds ``next_state << n_dims | rank``, where ``rank`` is the zero-based
    position of that corner's subcube in traversal order.
    """
    size = 1 << n_dims

    def gray_code(value: int) -> int:
        return value ^ (value >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (n_dims - shift)) % size

    table = np.zeros((n_dims, size, size), np.int32)
    for axis, entry, rank in np.ndindex(table.shape):
        subcube_entry = gray_code((rank - 1) & ~1) if rank else 0
        odd_rank = (rank - 1) | 1
        subcube_axis = (odd_rank ^ (odd_rank + 1)).bit_length() - 1 if rank else 0
        next_state = (axis + subcube_axis + 1) % n_dims * size + (
            entry ^ rotate_left(subcube_entry, axis + 1)
        )
        table[axis, entry, entry ^ rotate_left(gray_code(rank), axis + 1)] = (
            next_state * size + rank
        )
    return table.ravel()


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates range from 0 to ``2**bits - 1``."""
    size = 1 << len(coords)
    table = F.from_json(
        F.lit(str(_build_transition_table(len(coords)).tolist())), "array<int>"
    )

    def apply_transition(acc: Column, bit: Column) -> Column:
        corner = reduce(
            add,
            (F.getbit(coord, bit) * (1 << axis) for axis, coord in enumerate(coords)),
        )
        transition = table[acc["state"] + corner]
        return F.struct(
            (transition - transition % size).alias("state"),
            (acc["index"] * size + transition % size).alias("index"),
        )

    initial = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
    )["index"]


def _quantise(points: DataFrame, n_rows: int, bits: int) -> list[Column]:
    """Return one expression per column that maps a value to its exact mid-rank, scaled to ``bits`` bits.

    Ranks work for any orderable type and fill the grid evenly regardless of skew. At most
    ``2**bits`` cut points per column are embedded in the query plan.
    """
    names = points.columns
    value_counts = points.groupingSets([[name] for name in names], *names).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("n")
    )
    with scratch_space(points.sparkSession) as scratch:
        value_counts = scratch.store(value_counts, "tallies")
        ranked = with_running_aggregates(
            value_counts, {"rank": running_sum("n")}, by=["dimension"], order=names
        )
        cell = F.expr(f"(2 * rank - n) * {1 << bits} div {2 * max(n_rows, 1)}").alias(
            "cell"
        )
        cuts = ranked.groupBy("dimension", cell).agg(
            *(F.min(name).alias(name) for name in names)
        )
        cuts_json = cuts.agg(
            F.to_json(F.sort_array(F.collect_list(F.struct("*"))))
        ).first()[0]
    all_cuts = F.from_json(F.lit(cuts_json), ArrayType(cuts.schema))
    steps = F.lit([1 << bit for bit in reversed(range(bits))])

    def find_cell(axis: int, name: str) -> Column:
        # A grouping id has one bit set per excluded column, with the first column as the most significant bit.
        grouping_id = (1 << len(names)) - 1 - (1 << (len(names) - 1 - axis))
        start_index = (
            F.array_position(all_cuts["dimension"], F.lit(grouping_id).cast("bigint"))
            - 1
        ).cast("int")

        def binary_search_step(low: Column, step: Column) -> Column:
            cut = F.get(all_cuts, low + step)
            return F.when(
                (cut["dimension"] == grouping_id) & (cut[name] <= F.col(name)),
                low + step,
            ).otherwise(low)

        return F.get(all_cuts, F.aggregate(steps, start_index, binary_search_step))[
            "cell"
        ]

    return [find_cell(axis, name) for axis, name in enumerate(names)]


def shard_by_curve(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    key: Sequence[str],
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the contiguous, zero-based position within the shard).

    Shards are contiguous curve ranges whose row counts differ by at most one. Ties within a cell are broken
    by ``key``, so a skewed cell is spread across tasks and shards. Nulls sort first, and duplicate rows
    each get their own slot. Existing columns with any of the three output names are replaced.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS
        and 1 <= bits <= MAX_BITS
        and n_shards >= 1
    ):
        raise ValueError(
            f"give 1 to {MAX_DIMENSIONS} dimensions, 1 to {MAX_BITS} bits and at least one shard"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points = df.select(F.struct("*"), F.struct(*key), *dimensions).toDF(
        "row", "tie", *axes
    )
    n_rows = df.count()
    cells = points.withColumns(
        dict(zip(axes, _quantise(points.select(axes), n_rows, bits)))
    )
    # The generator stops Spark from inlining the cell lookup into every step of the Hilbert index computation.
    cells = cells.select("row", "tie", F.inline(F.array(F.struct(*axes))))
    indexed = cells.select(
        "row",
        "tie",
        hilbert_index([F.col(axis) for axis in axes], bits).alias("curve_index"),
    )

    shard_expr = f"position * {n_shards} div {max(n_rows, 1)}"
    slot_expr = (
        f"position - (({shard_expr}) * {n_rows} + {n_shards - 1}) div {n_shards}"
    )
    output_row = (
        F.col("row")
        .withField("curve_index", F.col("curve_index"))
        .withField("shard", F.expr(shard_expr).cast("int"))
        .withField("slot", F.expr(slot_expr))
    )
    return (
        with_position(indexed, ["curve_index", "tie"], "position")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def build_zone_map(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the minimum (``low``) and maximum (``high``) of every dimension per shard."""
    bounds = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(*bounds)


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write rows in curve order, partitioned by shard, plus the zone map. Multiple tasks can write to one shard."""
    written = write_table(
        sharded.sortWithinPartitions("shard", "slot"),
        f"{path}/rows",
        partition_by=["shard"],
    )
    write_table(build_zone_map(written, dimensions), f"{path}/zones")
    write_table(sharded.limit(0), f"{path}/columns")


def read_ranges(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within the given inclusive dimension ranges, using the zone map to prune shards."""
    overlaps = (
        (F.col(name)["high"] >= low) & (F.col(name)["low"] <= high)
        for name, (low, high) in ranges.items()
    )
    zones = spark.read.parquet(f"{path}/zones").filter(
        reduce(and_, overlaps, F.lit(True))
    )
    shard_filter = F.col("shard").isin(
        [zone.shard for zone in zones.select("shard").collect()]
    )
    df = spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(
        f"{path}/rows"
    )
    return df.filter(
        reduce(
            and_,
            (F.col(name).between(*bounds) for name, bounds in ranges.items()),
            shard_filter,
        )
    )
