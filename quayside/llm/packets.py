"""Batch small numeric rows into array-valued packets to reduce shuffle overhead.

A corpus has nearly as many bigrams as words. Shuffled as individual rows, each would cost several times its
own size and far more time than processing it. Rows with the same ``address`` (the shuffle key) are therefore
packed into one Spark row with an array per column, as Spark's own matrix factorisation does with its ratings.
Arrays that Spark does not need to read (``sealed`` columns) are serialized to bytes, which Spark copies in bulk.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.ragged import to_list_array, find_run_offsets

Columns = dict[str, np.ndarray]

_MAX_PACKET_ROWS = 1 << 14
_MAX_PLAIN_NUMBER = 1 << 56


def pack_columns(addresses: np.ndarray | int, **columns: np.ndarray) -> pa.Table:
    """Batch rows into packets, each for one address from 0 to 2**31. Packets may arrive in any order."""
    n_rows = len(next(iter(columns.values())))
    row_addresses, order = np.broadcast_to(
        np.asarray(addresses, np.int64), n_rows
    ), slice(None)
    if np.ndim(addresses):
        sort_keys = np.sort(row_addresses << 32 | np.arange(n_rows))
        row_addresses, order = sort_keys >> 32, sort_keys & 0xFFFFFFFF
    offsets = np.union1d(
        find_run_offsets(row_addresses), np.arange(0, n_rows, _MAX_PACKET_ROWS)
    )
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.table({"address": row_addresses[offsets[:-1]], **list_columns})


def _serialize_array(values: np.ndarray) -> bytes:
    """Serialize an array as a header (original dtype, storage dtype, layout) followed by the value bytes.

    Hashes stay contiguous because they repeat as whole values. Other numbers compress best byte-shuffled.
    """
    min_value = values.min().item()
    max_value = values.max().item()
    downcast = (
        values.astype(np.min_scalar_type(max_value))
        if values.dtype.kind == "i" and min_value >= 0
        else values
    )
    layout = "C" if max(max_value, -min_value) > _MAX_PLAIN_NUMBER else "F"
    byte_matrix = downcast.view(np.uint8).reshape(-1, downcast.itemsize)
    return (
        values.dtype.char + downcast.dtype.char + layout
    ).encode() + byte_matrix.ravel(layout).data


def _deserialize_array(sealed: bytes) -> np.ndarray:
    original_dtype, storage_dtype, layout = sealed[:3].decode()
    byte_matrix = np.frombuffer(sealed, np.uint8, offset=3).reshape(
        -1, np.dtype(storage_dtype).itemsize, order=layout
    )
    return byte_matrix.flatten().view(storage_dtype).astype(original_dtype, copy=False)


def serialize_packets(packets: pa.Table, schema: pa.Schema) -> pa.Table:
    """Serialize the array columns that the schema declares as binary."""
    for index, name in enumerate(packets.column_names):
        if schema.field(name).type == pa.binary():
            serialized = pa.array(
                [_serialize_array(values) for values in packets[name].to_numpy()],
                pa.binary(),
            )
            packets = packets.set_column(index, name, serialized)
    return packets


def unpack_columns(packets: pa.Table | pa.RecordBatch, names: Iterable[str]) -> Columns:
    """Concatenate each named column across all packets, skipping packets where it is null."""

    def flatten_column(arrays: pa.Array) -> np.ndarray:
        if pa.types.is_list(arrays.type):
            return pc.list_flatten(arrays).to_numpy()
        chunks = [
            _deserialize_array(serialized)
            for serialized in arrays.drop_null().to_pylist()
        ]
        return np.concatenate(chunks) if chunks else np.zeros(0, np.int64)

    return {name: flatten_column(packets[name]) for name in names}


def packet_schema(*sealed: str, **open_types: str) -> pa.Schema:
    """Build a packet schema with binary ``sealed`` columns and Spark-readable arrays of the given Arrow types."""
    list_types = {
        name: pa.list_(pa.type_for_alias(type_alias))
        for name, type_alias in open_types.items()
    }
    return pa.schema(
        {"address": pa.int64(), **dict.fromkeys(sealed, pa.binary()), **list_types}
    )


def select_packets(packets: DataFrame, *names: str) -> DataFrame:
    """Select the packets that have the named columns from a table of mixed packet types."""
    return packets.where(F.col(names[0]).isNotNull()).select("address", *names)


def apply_by_address(
    handler: Callable[..., Sequence[pa.Table]], schema: pa.Schema, *tables: DataFrame
) -> DataFrame:
    """Call ``handler`` once per address, passing the address and each table's unpacked columns for it.

    The handler returns new packets, either of one type or of several types with different columns.
    """
    columns_by_table = [table.drop("address").columns for table in tables]
    tagged_tables = (
        table.withColumn("sender", F.lit(index)) for index, table in enumerate(tables)
    )

    def process_group(group: pa.Table) -> pa.Table:
        inputs = [
            unpack_columns(group.filter(pc.equal(group["sender"], index)), names)
            for index, names in enumerate(columns_by_table)
        ]
        outputs = handler(group["address"][0].as_py(), *inputs)
        return pa.concat_tables(
            [serialize_packets(packets, schema) for packets in outputs],
            promote_options="default",
        )

    packets = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
    )
    return packets.groupBy("address").applyInArrow(
        process_group, from_arrow_schema(schema)
    )
