"""Tests for tokenizing documents into chunks and packing the chunks into sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.pack_plan import (
    enumerate_patterns,
    fit_patterns,
    non_negative_least_squares,
    plan_sequences,
)
from quayside.llm.packing import assemble_sequences, pack_pieces
from quayside.llm.tokenizing import _Encoder, _WordEncoder, tokenize_documents
from quayside.workspace import materialize
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import to_records


def compute_expected_chunks(rows, tokenizer_path: str, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_contiguous_sequences(packed_rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_every_pattern_is_enumerated_once():
    candidates = (
        combination
        for n in (1, 2, 3)
        for combination in combinations_with_replacement(range(12, 0, -1), n)
    )
    assert sorted(enumerate_patterns(12, 3, 12)) == sorted(
        pattern for pattern in candidates if sum(pattern) == 12
    )


@pytest.mark.parametrize("shape", [(30, 10), (10, 200)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(0)
    matrix = rng.random(shape)
    target = rng.normal(1, 1, shape[0])
    weights = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ weights) @ matrix
    assert weights.min() == 0 < weights.max()
    assert (
        negative_gradient.max() < 1e-7
        and np.abs(negative_gradient[weights > 0]).max() < 1e-7
    )


@settings(database=None, deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40))
def test_plan_places_every_chunk_exactly_once(counts):
    placed_counts = Counter()
    for layout in plan_sequences(np.array([0, *counts])):
        assert layout.repeats > 0 and 0 <= layout.room == len(counts) - sum(
            layout.lengths
        )
        for length in layout.lengths:
            placed_counts[length] += layout.repeats
    assert [placed_counts[length + 1] for length in range(len(counts))] == counts


def test_plan_finds_optimal_packing_on_greedy_worst_case():
    # The classic worst case for first-fit decreasing, which uses 11 sequences for every 9 in the optimal packing.
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(layout.repeats for layout in plan_sequences(histogram)) == 900


def test_patterns_pack_most_tokens_of_realistic_histogram_with_little_padding():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 300_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049)
    assert fit_patterns(histogram)[1] @ np.arange(2049) < 0.1 * lengths.sum()
    assert (
        sum(layout.repeats for layout in plan_sequences(histogram))
        < 1.002 * lengths.sum() / 2048
    )


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    tokenizer_json = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json").to_str()
    return _WordEncoder(tokenizer_json), _Encoder(tokenizer_json)


FRAGMENTS = [
    *map(chr, range(256)),
    *" " * 60,
    *"İΣẞ\u0301\u0338\u3000中",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word" * 10,
]
MIXED_TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join).map(str.encode)
)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(MIXED_TEXTS | st.binary(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    per_word, full_text = (
        [part.tolist() for part in encode(pa.array(texts, pa.binary()))]
        for encode in encoders
    )
    assert per_word == full_text


def test_word_encoder_rejects_tokenizer_with_cross_word_merges(tokenizer_dir):
    with pytest.raises(ValueError, match="word by word"):
        _WordEncoder(Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").to_str())


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packing(
    spark, odd_rows, tokenizer_dir, name, by_word
):
    path = f"{tokenizer_dir}/{name}"
    docs_df = with_conflicting_columns(make_documents_df(spark, odd_rows))
    chunks_df = materialize(
        tokenize_documents(docs_df, path, 64, 0, by_word=by_word), "pieces"
    )
    expected = compute_expected_chunks(odd_rows, path, 64)
    assert Counter(tuple(row.values()) for row in to_records(chunks_df)) == Counter(
        expected
    )

    packed_df = pack_pieces(with_conflicting_columns(chunks_df), 64)
    count_contiguous_sequences(to_records(packed_df), 64)
    unpacked = [
        (doc_id, token_ids.tobytes())
        for row in to_records(assemble_sequences(packed_df))
        for doc_id, token_ids in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:]),
        )
    ]
    assert Counter(unpacked) == Counter(
        (doc_id, token_bytes) for doc_id, *_, token_bytes in expected
    )


def test_sample_documents_pack_near_optimally(
    spark, data_dir, sample_documents, tokenizer_dir
):
    packed_rows = to_records(queries.packed_sequences(spark, data_dir))
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    expected = compute_expected_chunks(rows, f"{tokenizer_dir}/word_bpe_49k.json", 2048)
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert (
        count_contiguous_sequences(packed_rows, 2048)
        <= 1.01 * sum(row["length"] for row in packed_rows) / 2048
    )


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark, tokenizer_dir):
    assert (
        queries.packing_manifest(make_documents_df(spark, []), tokenizer_dir).collect()
        == []
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )
