"""Tests for suffix array construction and benchmark decontamination."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries, queries_sql
from quayside.llm.decontamination import (
    SearchConfig,
    find_contamination,
    remove_contaminated,
)
from quayside.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    make_documents_df,
    lowercase_ascii,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, to_records

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def compute_expected_matches(
    doc_words: list[str], items: dict[str, list[str]], window: int
) -> list[tuple]:
    matches = []
    for item_id, item_words in items.items():
        for doc_start, item_start in np.ndindex(len(doc_words), len(item_words)):
            word_pairs = zip(
                [*doc_words[doc_start:], "text end"],
                [*item_words[item_start:], "item end"],
            )
            length = next(
                i
                for i, (doc_word, item_word) in enumerate(word_pairs)
                if doc_word != item_word
            )
            extends_left = (
                doc_start
                and item_start
                and doc_words[doc_start - 1] == item_words[item_start - 1]
            )
            if length >= min(window, len(item_words)) and not extends_left:
                matches.append((doc_start, length, item_id, item_start))
    return sorted(matches)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2**20, 2**40]), max_size=200))
def test_suffix_array_sorts_all_suffixes(tokens):
    assert build_suffix_array(np.array(tokens, np.int64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(window=5),
        SearchConfig(window=5, shard_bytes=900, benchmark_block_bytes=1200),
    ],
)
def test_finds_maximal_matches_regardless_of_shard_and_block_size(spark, search):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "bé", "7"]) + rng.choice([" ", "-", ".\n"])
            for _ in range(n_words)
        )

    rows = [(n, generate_text(rng.randint(0, 60))) for n in range(40)]
    items = [(n, generate_text(3 * n)) for n in range(8)]
    results = find_contamination(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        search,
    ).collect()
    assert len(results) == len(rows)
    for doc_id, n_words, n_hit, matches in results:
        expected = compute_expected_matches(
            words(rows[doc_id][1]),
            {str(n): words(item) for n, item in items},
            search.window,
        )
        assert list(map(tuple, matches)) == expected
        assert n_words == len(words(rows[doc_id][1]))
        assert n_hit == len(
            {
                start + offset
                for start, length, *_ in expected
                for offset in range(length)
            }
        )


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_rows):
    doc_suffix = " ".join(generate_prose(0, 40_000).split()[-12:])
    items = [
        (1, doc_suffix.upper()),
        (1, doc_suffix.upper()),
        (2, "echo " * 11),
        (None, "two, three"),
        (3, None),
        (4, " .,"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, odd_rows))
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    results = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df)
    ).collect()
    assert Counter((row.doc_id, row.n_words) for row in results) == Counter(
        (n, len(words(t))) for n, t in odd_rows
    )
    assert {
        row.doc_id: (row.n_hit, row.matches[0].item_id) for row in results if row.n_hit
    } == {
        4: (2, ""),
        10: (20_000, "2"),
        11: (12, "1"),
    }
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert_same_rows(
        clean_df,
        [row for row in to_records(docs_df) if row["doc_id"] not in (4, 10, 11)],
    )
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_inputs(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert find_contamination(
        make_documents_df(spark, [(1, "a b")]), empty_benchmark_df
    ).collect() == [(1, 2, 0, [])]
    assert (
        find_contamination(
            make_documents_df(spark, []),
            spark.createDataFrame([(1, "a")], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_sample_report_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = to_records(
            connection.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
