"""Detect benchmark text in training documents using suffix arrays, and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches it for
every suffix of every benchmark item. Matching compares words rather than hashes, and documents are never shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from quayside.llm.suffix_array import NO_WORD, build_suffix_array, find_maximal_matches
from quayside.llm.text import (
    BLOCK_BYTES,
    ROW_BYTES,
    TokenizedTexts,
    map_text_blocks,
    split_words,
)
from quayside.workspace import materialize, scratch_space

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH_SCHEMA = (
    "struct<start: bigint, length: bigint, item_id: string, item_start: bigint>"
)
_SEARCH_RESULT_SCHEMA = f"struct<n_words: bigint, matches: array<{_MATCH_SCHEMA}>>"


class SearchConfig(NamedTuple):
    """Contamination search settings. A match requires at least ``window`` words, or all words of a shorter item.

    Each suffix array covers about ``shard_bytes`` of text. The benchmark is split by size and broadcast
    in blocks of about ``benchmark_block_bytes``, with one pass over the documents per block.
    """

    window: int = WINDOW_WORDS
    shard_bytes: int = BLOCK_BYTES
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES


def _search_shard(
    texts: pa.Array, item_ids: pa.Array, items: TokenizedTexts, window: int
) -> pa.Array:
    words = split_words(texts, fold_case=True, separators=_SEPARATORS)
    # End each document with a unique sentinel so that matches and suffix ties cannot cross document boundaries.
    text = np.insert(
        words.ids, words.bounds[1:], len(words.vocabulary) + np.arange(len(texts))
    )
    text_offsets = sizes_to_offsets(np.diff(words.bounds) + 1)

    shard_word_ids = (
        pc.index_in(items.vocabulary, words.vocabulary).fill_null(NO_WORD).to_numpy()
    )
    query = np.insert(shard_word_ids[items.ids], items.bounds[1:], NO_WORD)
    item_offsets = sizes_to_offsets(np.diff(items.bounds) + 1)
    item_indices = offsets_to_parent_indices(item_offsets)
    hits = find_maximal_matches(
        text,
        build_suffix_array(text),
        query,
        np.diff(items.bounds).clip(max=window)[item_indices],
    )

    starts, query_starts, lengths = np.stack(hits)[:, np.argsort(hits.text_starts)]
    match_offsets = np.searchsorted(starts, text_offsets)
    fields = {
        "start": starts - text_offsets[offsets_to_parent_indices(match_offsets)],
        "length": lengths,
        "item_id": item_ids.take(item_indices[query_starts]),
        "item_start": query_starts - item_offsets[item_indices[query_starts]],
    }
    matches = to_list_array(pa.record_batch(fields).to_struct_array(), match_offsets)
    return pa.record_batch(
        {"n_words": np.diff(words.bounds), "matches": matches}
    ).to_struct_array()


def _search_block(items: DataFrame, text: Column, config: SearchConfig) -> Column:
    block = items.toArrow()
    words = split_words(
        block["text"].combine_chunks(), fold_case=True, separators=_SEPARATORS
    )
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        (block["item_id"].combine_chunks(), *words)
    )

    def search_shard(texts: pa.Array) -> pa.Array:
        item_ids, *item_words = broadcast_items.value
        return _search_shard(
            texts, item_ids, TokenizedTexts(*item_words), config.window
        )

    return map_text_blocks(
        search_shard, _SEARCH_RESULT_SCHEMA, text, config.shard_bytes
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``n_words`` and ``matches``."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    items = items.filter("text IS NOT NULL").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = n_bytes // config.benchmark_block_bytes + 1

    def add_block_matches(df: DataFrame, block_id: int) -> DataFrame:
        block = items.filter(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_id)
        results = df.withColumn(
            "found", _search_block(block, F.col("row.text"), config)
        )
        return results.select(
            "row",
            "found.n_words",
            F.concat("matches", "found.matches").alias("matches"),
        )

    df = add_block_matches(
        docs.select(F.struct("*").alias("row"), F.array().alias("matches")), 0
    )
    if n_blocks == 1:
        return df
    # Materialise between passes so that each task holds only one benchmark block at a time.
    with scratch_space(docs.sparkSession) as scratch:
        checkpoints = []
        for block_id in range(1, n_blocks):
            checkpoints, previous_checkpoints = [
                scratch.store(df, "benchmark-matches")
            ], checkpoints
            scratch.release(*previous_checkpoints)
            df = add_block_matches(checkpoints[0], block_id)
        return materialize(df, "benchmark-matches")


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def merge_interval(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["start"] + match["length"])
        covered = acc["covered"] + max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(max_end.alias("reach"), covered.alias("covered"))

    return F.aggregate(
        matches, F.expr("named_struct('reach', 0L, 'covered', 0L)"), merge_interval
    )["covered"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (the matched word count) and ``matches`` for every row of ``docs``.

    A match is a maximal exact sequence of an item's words, ignoring ASCII case and punctuation. Its fields are
    ``start`` in the document, ``length``, ``item_id`` (as a string, empty if null) and ``item_start``. Positions
    and lengths are in words. Texts and items without words never match, and benchmark items are deduplicated.
    """
    results = _with_matches(
        docs.select("doc_id", "text"), benchmark, config
    ).withColumn("matches", F.sort_array("matches"))
    return results.select(
        "row.doc_id",
        "n_words",
        _count_matched_words(F.col("matches")).alias("n_hit"),
        "matches",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    return (
        _with_matches(docs, benchmark, config)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )
