"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from quayside.llm.ragged import sizes_to_offsets, expand_ranges
from quayside.llm.text import split_words, iter_text_blocks, utf8_bytes

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Per-task cache limit. Stems first seen after the cache is full are re-encoded in each block.
_MAX_CACHED_STEMS = 400_000
_BLOCK_BYTES = 8 << 20
# Limits memory use: the tokenizer holds several hundred bytes per token until its results are read.
_TEXTS_PER_CALL = 256
# A short run of Latin-1 letters. These are unchanged by normalisation, and each has a single lowercase form.
_STEM = "^[A-Za-zÀ-ÖØ-öø-ÿ]{1,40}$"
# Sample text used to check that a tokenizer can be applied word by word.
_PROBE_TEXT = "The  QUAYSIDE, it's\n12 tons... Ärger?!"


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _strip_prefix_bytes(texts: pa.Array, n_bytes: np.ndarray) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    _, byte_indices = expand_ranges(offsets[:-1] + n_bytes, offsets[1:])
    return _to_binary_array(data[byte_indices], np.diff(offsets) - n_bytes)


class _Encoder:
    """Per-task encoder that converts a block of texts into token id bytes and per-text byte offsets."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the library's thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a binary value."""
        raw = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        ids = array("I")
        sizes = []
        for start in range(0, len(raw), _TEXTS_PER_CALL):
            decoded = [
                text.decode(errors="replace")
                for text in raw[start : start + _TEXTS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                sizes.append(len(encoding))
        return _to_binary_array(np.array(ids, ID_TYPE), np.array(sizes))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return utf8_bytes(self._encode(texts))


class _WordEncoder(_Encoder):
    """Produces the same ids as ``_Encoder`` but encodes each distinct word only once.

    Most words are an alphabetic stem plus optional punctuation. Lowercased stems need no normalisation or
    splitting, so they are joined into long strings and passed straight to the tokenizer's model. End-of-word
    tokens then delimit the ids of each stem.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = self._tokenizer.model
        word_suffix = getattr(model, "end_of_word_suffix", None)
        if not word_suffix:
            raise ValueError(
                "a tokenizer without word ends cannot be applied word by word"
            )
        self._model_only = Tokenizer(model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._model_only.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        self._last_ids = np.array(
            [
                token_id
                for token, token_id in self._model_only.get_vocab().items()
                if token.endswith(word_suffix)
            ]
        )
        self._known_stems = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        if not np.array_equal(
            self(pa.array([_PROBE_TEXT]))[0],
            super().__call__(pa.array([_PROBE_TEXT]))[0],
        ):
            raise ValueError(
                "this tokenizer gives other ids when it is applied word by word"
            )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        stem_strings = stems.to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        for start in range(0, len(stem_strings), _TEXTS_PER_CALL):
            joined = " ".join(stem_strings[start : start + _TEXTS_PER_CALL])
            ids.fromlist(self._model_only.encode_batch_fast([joined])[0].ids)
        ids = np.array(ids, ID_TYPE)
        return _to_binary_array(
            ids, np.diff(np.flatnonzero(np.isin(ids, self._last_ids)), prepend=-1)
        )

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        # Dictionary indices follow first occurrence, so cached stems keep their indices and common stems come early.
        merged = pa.concat_arrays([self._known_stems, stems]).dictionary_encode()
        n_cached = len(self._known_stems)
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_stems(merged.dictionary[n_cached:])]
        )
        self._known_stems, self._known_ids = (
            merged.dictionary[:_MAX_CACHED_STEMS],
            ids[:_MAX_CACHED_STEMS],
        )
        return ids.take(merged.indices[n_cached:])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, fold_case=False)
        vocabulary = words.vocabulary.view(pa.large_string())
        trimmed = pc.ascii_rtrim(vocabulary, string.punctuation)
        stems = pc.if_else(pc.match_substring_regex(trimmed, _STEM), trimmed, None)
        suffixes = _strip_prefix_bytes(
            vocabulary, pc.binary_length(stems).fill_null(0).to_numpy()
        ).dictionary_encode()
        parts = self._stem_ids(pc.utf8_lower(stems)), self._encode(
            suffixes.dictionary
        ).take(suffixes.indices)
        ids = pc.binary_join_element_wise(
            *parts, pa.scalar(b"", pa.large_binary()), null_handling="replace"
        )
        data, word_offsets = utf8_bytes(ids.take(words.ids))
        return data, word_offsets[words.bounds]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // max_length)
    )
    starts = piece_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    piece_token_ids = _to_binary_array(ids, lengths).cast(pa.binary())
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": lengths,
        "ids": piece_token_ids,
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row's text, append ``eos_id``, and split the ids into pieces of ``max_length`` plus a remainder.

    Each output row has the ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``
    and its ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``eos_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and only needs to be readable from the driver. Set
    ``by_word`` if the tokenizer lowercases, drops whitespace, splits letters from punctuation and uses an
    end-of-word suffix: each distinct word is then encoded once, which produces the same ids much faster.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or (_WordEncoder if by_word else _Encoder)(
                tokenizer_broadcast.value
            )
            data, byte_offsets = encoder(block["text"])
            token_offsets = byte_offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), token_offsets[1:], eos_id)
            yield _split_into_pieces(
                block["doc_id"], ids, np.diff(token_offsets) + 1, max_length
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )
