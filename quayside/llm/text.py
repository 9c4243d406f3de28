"""Executor-side text helpers: batch texts into size-bounded blocks and encode their words as integer arrays."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.ragged import sizes_to_offsets, find_run_offsets

BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, which also caps the number of rows in a block.
ROW_BYTES = 256

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
# The odd 64-bit multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with about ``block_bytes`` of ``text``, without splitting any text.

    Block boundaries depend only on the rows and their order, not on the input batching.
    """

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + sizes_to_offsets(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
            )
            block_ids = offsets[:-1] // block_bytes
            total_bytes = offsets[-1]
            for start, stop in pairwise(find_run_offsets(block_ids)):
                yield block_ids[start], batch.slice(start, stop - start)

    for _, slices in groupby(iter_block_slices(), key=itemgetter(0)):
        yield from pa.Table.from_batches(
            [rows for _, rows in slices]
        ).combine_chunks().to_batches()


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one block at a time."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(
            (pa.record_batch({"text": texts}) for texts in batches), block_bytes
        ):
            yield func(block["text"])

    return F.arrow_udf(apply_to_blocks, result_type)(text)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ids into a vocabulary of byte strings, plus the word offsets of each text."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as Python byte strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64
        ).view(np.int64)


def split_words(
    texts: pa.Array, *, fold_case: bool, separators: bytes = b""
) -> TokenizedTexts:
    """Split texts on ASCII whitespace and any extra ASCII ``separators``. ``fold_case`` lowercases A-Z only."""
    data, byte_offsets = utf8_bytes(texts)
    translation = bytes.maketrans(
        separators + _UPPER, b" " * len(separators) + (_LOWER if fold_case else _UPPER)
    )
    buffers = pa.py_buffer(byte_offsets), pa.py_buffer(
        data.tobytes().translate(translation)
    )
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_empty = ids == pc.index(encoded.dictionary, b"").as_py()
    token_offsets = tokens.offsets.to_numpy()
    word_offsets = token_offsets - np.searchsorted(
        np.flatnonzero(is_empty), token_offsets
    )
    return TokenizedTexts(
        ids[~is_empty].astype(np.int64), encoded.dictionary, word_offsets
    )


def chain_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine prefix hashes (``earlier``) with last-word hashes (``later``) into n-gram hashes."""
    mixed = earlier.view(np.uint64) * _MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(29))) + later.view(np.uint64)).view(np.int64)
