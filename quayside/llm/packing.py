"""Pack token pieces into training sequences using a plan fitted to their length histogram."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.pack_plan import MAX_PATTERN_PIECES, SequenceLayout, plan_sequences
from quayside.llm.ragged import sizes_to_offsets
from quayside.operators.ordering import with_position

_SLOT_COLUMNS = (
    "length",
    "first_position",
    "end_position",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _generate_slots(
    layouts: list[SequenceLayout], histogram: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each distinct length in each layout, with its range of the length-sorted pieces."""
    next_position = sizes_to_offsets(histogram).tolist()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in Counter(layout.lengths).items():
            first_position = next_position[length]
            next_position[length] += per_sequence * layout.repeats
            yield length, first_position, next_position[
                length
            ], per_sequence, sequence_id, offset
            offset += length * per_sequence
        sequence_id += layout.repeats


def pack_pieces(
    pieces: DataFrame, capacity: int, max_pattern_pieces: int = MAX_PATTERN_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``pieces`` must be a materialized table with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.
    Every row is assigned once, including duplicates and null ids, and equal lengths are assigned in id order.
    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are overwritten.

    Only the histogram is collected and only the plan is broadcast; the capacity bounds the size of both.
    Pieces are numbered in ranges of the sort order, so a very common length does not cause task skew.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots = np.array(
        list(_generate_slots(plan_sequences(histogram, max_pattern_pieces), histogram)),
        np.int64,
    )
    columns = dict(zip(_SLOT_COLUMNS, slots.reshape(-1, len(_SLOT_COLUMNS)).T))
    plan = pieces.sparkSession.createDataFrame(pa.table(columns))

    sort_columns = ["length", "doc_id", "piece"]
    numbered_pieces = with_position(
        pieces.select(F.struct("*").alias("row"), *sort_columns),
        sort_columns,
        "position",
    )
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (position - first_position) div per_sequence"),
        )
        .withField(
            "offset",
            F.expr(
                "first_offset + (position - first_position) % per_sequence * length"
            ),
        )
    )
    return (
        numbered_pieces.join(F.broadcast(plan), "length")
        .filter("first_position <= position AND position < end_position")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``offsets`` where attention must reset."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )
