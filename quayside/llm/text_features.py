"""Document-level features that separate prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quayside.llm.ragged import offsets_to_parent_indices, sorted_distinct
from quayside.llm.text import chain_hashes, map_text_blocks, split_words, utf8_bytes
from quayside.models.arrays import matrix_to_list_array

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_WORD_FEATURES = (
    "n_words",
    "word_length",
    "word_length_variance",
    "short_words",
    "distinct_words",
    "top_word",
    "distinct_word_pairs",
    "distinct_word_triples",
)
FEATURES = (*_BYTE_KINDS, *_WORD_FEATURES, "distinct_lines")

_SHORT_WORD_BYTES = 3


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    counts = np.stack(
        [
            np.bincount(text, minlength=256).astype(np.int32)
            for text in np.split(data, offsets[1:-1])
        ]
    )
    class_counts = np.column_stack(
        [
            counts[:, list(class_bytes)].sum(axis=1)
            for class_bytes in _BYTE_KINDS.values()
        ]
    )
    return class_counts / np.diff(offsets).clip(min=1)[:, None]


def _distinct_ratio(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the ratio of distinct to total values for each text, or 1 if the text has no values."""
    index_bits = n_texts.bit_length()
    distinct_value_rows = sorted_distinct(values << index_bits | text_indices) & (
        (1 << index_bits) - 1
    )
    distinct, total = (
        np.bincount(rows, minlength=n_texts).clip(min=1)
        for rows in (distinct_value_rows, text_indices)
    )
    return distinct / total


def _word_statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts, fold_case=True)
    n_texts = len(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    n_words = np.diff(words.bounds)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts) / n_words.clip(min=1)

    text_word_keys, counts = np.unique(
        text_indices << 32 | words.ids, return_counts=True
    )
    top_count = np.zeros(n_texts, np.int64)
    np.maximum.at(top_count, text_word_keys >> 32, counts)

    unigrams = words.hashes()[words.ids]
    bigrams = chain_hashes(unigrams[:-1], unigrams[1:])
    trigrams = chain_hashes(bigrams[:-1], unigrams[2:])
    is_valid_bigram = text_indices[:-1] == text_indices[1:]
    is_valid_trigram = text_indices[:-2] == text_indices[2:]
    return np.column_stack(
        [
            n_words,
            mean_per_text(lengths),
            mean_per_text(lengths**2) - mean_per_text(lengths) ** 2,
            mean_per_text(lengths <= _SHORT_WORD_BYTES),
            np.bincount(text_word_keys >> 32, minlength=n_texts) / n_words.clip(min=1),
            top_count / n_words.clip(min=1),
            _distinct_ratio(
                bigrams[is_valid_bigram], text_indices[1:][is_valid_bigram], n_texts
            ),
            _distinct_ratio(
                trigrams[is_valid_trigram], text_indices[2:][is_valid_trigram], n_texts
            ),
        ]
    )


def _distinct_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    ids = lines.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    return _distinct_ratio(
        ids, offsets_to_parent_indices(lines.offsets.to_numpy()), len(texts)
    )


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. All values are finite."""
    return np.column_stack(
        [
            _byte_class_ratios(texts),
            _word_statistics(texts),
            _distinct_line_ratio(texts),
        ]
    )


def text_features(text: Column | str) -> Column:
    """Return an array column with the ``FEATURES`` of each text."""
    return map_text_blocks(
        lambda texts: matrix_to_list_array(
            build_feature_matrix(texts).astype(np.float32)
        ),
        "array<float>",
        text,
    )
