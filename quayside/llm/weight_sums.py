"""Sum the weights of each document's words or bigrams, using a lookup table of any size.

The most frequent keys are broadcast and looked up map-side, which also keeps the table's hot keys out of
the shuffle. Every other occurrence is packed into one integer and shuffled to the bucket that holds its
key. Each bucket emits a partial sum per document. The texts themselves are never shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from quayside.llm.packets import Columns, pack_columns, unpack_columns
from quayside.llm.ragged import search_sorted, find_run_offsets
from quayside.llm.text import ROW_BYTES, iter_text_blocks
from quayside.session import get_shuffle_partitions

MAX_BROADCAST_KEYS = 1 << 20
BUCKET_KEYS = 1 << 20

# An occurrence is encoded as its key with the low bits replaced by its row index within the block. The
# bucket is derived from the full key, so the remaining bits distinguish keys within a bucket.
_ROW_BITS = 16
_ROW_INDEX_MASK = (1 << _ROW_BITS) - 1
_BLOCK_BYTES = ROW_BYTES << (_ROW_BITS - 1)

# Row types in the first shuffle, in the order a bucket reads them.
_ENTRIES, _OCCURRENCES, _SUMS, _DOCUMENTS = range(4)


class KeyOccurrences(NamedTuple):
    """The sorted keys of a block of texts, plus the key index and text row index of each occurrence."""

    keys: np.ndarray
    places: np.ndarray | slice
    rows: np.ndarray


KeyExtractor = Callable[[pa.Array], KeyOccurrences]


class _WeightLookup:
    """The executor-side steps of a distributed weight lookup."""

    def __init__(self, weights: dict[str, pa.DataType], n_buckets: int):
        self.weights, self.n_buckets = weights, n_buckets
        scalar_fields = dict.fromkeys(
            ("address", "kind", "block", "place", "doc_id", "text_hash", "n_keys"),
            pa.int64(),
        )
        list_fields = {
            name: pa.list_(dtype)
            for name, dtype in {"key": pa.int64(), "row": pa.int16(), **weights}.items()
        }
        self.schema = pa.schema(scalar_fields | list_fields)

    def _message(self, payload: pa.Table, **constants: int) -> list[pa.RecordBatch]:
        for name, value in constants.items():
            payload = payload.append_column(
                name, pa.array(np.full(len(payload), value))
            )
        nulls = {
            field.name: pa.nulls(len(payload), field.type) for field in self.schema
        }
        return (
            pa.table(nulls | dict(zip(payload.column_names, payload.columns)))
            .cast(self.schema)
            .to_batches()
        )

    def send_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in ("key", *self.weights)}
            yield from self._message(
                pack_columns(columns["key"] % self.n_buckets, **columns), kind=_ENTRIES
            )

    def send_occurrences(
        self,
        texts: pa.RecordBatch,
        block_id: int,
        extract_keys: KeyExtractor,
        frequent: Columns,
    ) -> Iterator:
        keys, key_indices, rows = extract_keys(texts["text"])
        doc_indices = np.arange(len(texts))
        n_keys = np.bincount(rows, minlength=len(texts))
        entry_indices, is_frequent = search_sorted(frequent["key"], keys)
        is_rare = ~is_frequent[key_indices]
        rare_keys = keys[key_indices][is_rare]
        occurrences = pack_columns(
            rare_keys % self.n_buckets, key=rare_keys & ~_ROW_INDEX_MASK | rows[is_rare]
        )
        yield from self._message(occurrences, kind=_OCCURRENCES, block=block_id)

        bucket_id = hash((block_id,)) % self.n_buckets
        sums, weights = {}, np.zeros(len(keys))
        for name in self.weights:
            weights[is_frequent] = frequent[name][entry_indices[is_frequent]]
            sums[name] = np.bincount(rows, weights[key_indices], len(texts))
        yield from self._message(
            pack_columns(bucket_id, row=doc_indices, **sums), kind=_SUMS, block=block_id
        )
        documents = {
            "place": doc_indices,
            "doc_id": texts["doc_id"],
            "text_hash": texts["text_hash"],
            "n_keys": n_keys,
        }
        bucketed_docs = pa.table(
            {"address": (bucket_id + doc_indices) % self.n_buckets, **documents}
        )
        yield from self._message(bucketed_docs, kind=_DOCUMENTS, block=block_id)

    def _answer(
        self, entries: Columns, packets: pa.RecordBatch
    ) -> list[pa.RecordBatch]:
        occurrences = packets["key"].flatten().to_numpy()
        packet_indices = np.repeat(
            np.arange(len(packets)), pc.list_value_length(packets["key"]).to_numpy()
        )
        entry_indices, is_matched = search_sorted(
            entries["key"], occurrences & ~_ROW_INDEX_MASK
        )
        group_keys, group_indices = np.unique(
            (packet_indices << _ROW_BITS | occurrences & _ROW_INDEX_MASK)[is_matched],
            return_inverse=True,
        )
        sums = {
            name: np.bincount(group_indices, entries[name][entry_indices[is_matched]])
            for name in self.weights
        }
        partial_sums = pack_columns(
            group_keys >> _ROW_BITS, row=group_keys & _ROW_INDEX_MASK, **sums
        )
        return self._message(
            partial_sums.append_column(
                "block", packets["block"].take(partial_sums["address"])
            ),
            kind=_SUMS,
        )

    def look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer the lookup entries of one bucket at a time and join its streamed occurrences against them."""
        current_bucket = None
        entry_batches = []
        entries = None
        for batch in batches:
            bucket_ids = batch["address"].to_numpy()
            kinds = batch["kind"].to_numpy()
            for start, stop in pairwise(find_run_offsets(4 * bucket_ids + kinds)):
                packets = batch.slice(start, stop - start)
                if bucket_ids[start] != current_bucket:
                    current_bucket = bucket_ids[start]
                    entry_batches = []
                    entries = None
                if kinds[start] == _ENTRIES:
                    entry_batches.append(packets)
                elif kinds[start] != _OCCURRENCES:
                    yield packets
                elif entry_batches:
                    if entries is None:
                        entries = _sort_entries(
                            unpack_columns(
                                pa.Table.from_batches(entry_batches),
                                ("key", *self.weights),
                            )
                        )
                        entries["key"] &= ~_ROW_INDEX_MASK
                    yield from self._answer(entries, packets)

    def add_up(self, block: pa.Table) -> pa.Table:
        documents = block.filter(pc.equal(block["kind"], _DOCUMENTS)).sort_by("place")
        partial_sums = unpack_columns(block, ("row", *self.weights))
        sums = {
            name: np.bincount(partial_sums["row"], partial_sums[name], len(documents))
            for name in self.weights
        }
        return pa.table(
            {name: documents[name] for name in ("doc_id", "text_hash", "n_keys")} | sums
        )


def _sort_entries(entries: Columns) -> Columns:
    order = np.argsort(entries["key"])
    return {name: values[order] for name, values in entries.items()}


def _split_by_frequency(
    table: DataFrame, max_frequent: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return up to ``max_frequent`` of the most frequent entries, the remaining entries, and the number remaining."""
    frequency_bin = F.floor(4 * F.log2("count"))
    histogram = sorted(
        table.groupBy(frequency_bin).agg(F.count("*")).collect(), reverse=True
    )
    cum_sizes = np.cumsum([size for _, size in histogram])
    rare_bins = histogram[np.searchsorted(cum_sizes, max_frequent, side="right") :]
    is_rare = frequency_bin <= (rare_bins[0][0] if rare_bins else -1)
    return (
        table.where(~is_rare).drop("count"),
        table.where(is_rare).drop("count"),
        sum(size for _, size in rare_bins),
    )


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    weight_table: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    bucket_keys: int = BUCKET_KEYS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_keys`` and the sum of each weight over its keys.

    ``extract_keys`` returns the occurrences of 64-bit hashed keys in a block of texts.
    ``weight_table`` must be materialized and have a unique ``key``, its ``count`` and any floating-point weight
    columns. Partial sums are shuffled at the precision of those columns. Keys missing from the table contribute zero.
    """
    spark = docs.sparkSession
    frequent, rare, n_rare = _split_by_frequency(weight_table, max_broadcast_keys)
    collected = frequent.toArrow()
    frequent_broadcast = spark.sparkContext.broadcast(
        _sort_entries(
            {name: collected[name].to_numpy() for name in collected.column_names}
        )
    )
    weights = {
        field.name: to_arrow_type(field.dataType) for field in rare.drop("key").schema
    }
    lookup = _WeightLookup(
        weights, max(n_rare // bucket_keys + 1, get_shuffle_partitions(spark))
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, texts in enumerate(
            iter_text_blocks(batches, _BLOCK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield from lookup.send_occurrences(
                texts, block_id, extract_keys, frequent_broadcast.value
            )

    # Sort so that a retried task produces the same blocks regardless of input row order.
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    texts, schema = texts.sortWithinPartitions(
        "doc_id", "text_hash"
    ), from_arrow_schema(lookup.schema)
    messages = texts.mapInArrow(emit_occurrences, schema).union(
        rare.mapInArrow(lookup.send_entries, schema)
    )
    bucketed = messages.repartitionById(lookup.n_buckets, F.col("address").cast("int"))
    partial_results = bucketed.sortWithinPartitions("address", "kind").mapInArrow(
        lookup.look_up, schema
    )
    result_schema = ", ".join(
        [
            "doc_id bigint, text_hash bigint, n_keys bigint",
            *(f"{name} double" for name in weights),
        ]
    )
    return partial_results.groupBy("block").applyInArrow(
        lambda block: lookup.add_up(block), result_schema
    )
