"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import near_duplicates, queries
from quayside.llm.bottom_k import SetComparer, SimilarityConfig, find_spanning_edges
from quayside.llm.components import connected_components
from quayside.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from quayside.workspace import scratch_space
from tests.llm.corpus import (
    make_documents_df,
    lowercase_ascii,
    plain_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records


def compute_shingles(text: str | None) -> set[tuple]:
    words = plain_words(lowercase_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_expected_components(rows, threshold_pct: int) -> list[dict]:
    shingles = {doc_id: compute_shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_ids[doc_id],
        }
        for doc_id in shingles
    ]


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, choices: int = 10**9
) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


def test_jaccard_estimate_equals_shared_fraction_of_union_sketch():
    rng = np.random.default_rng(0)
    sets = [
        np.sort(rng.choice(60, size, replace=False)) for size in (30, 1, 5, 16, 17, 55)
    ]
    comparer = SetComparer(sets, SimilarityConfig(sketch_size=16))
    for i, left in enumerate(sets):
        expected = [
            np.isin(np.union1d(left, right)[:16], np.intersect1d(left, right)).mean()
            for right in sets
        ]
        assert comparer.estimates(i, np.arange(len(sets))) == pytest.approx(expected)


def test_near_duplicate_group_yields_only_spanning_tree_edges():
    sets = [np.append(np.arange(100), 1000 + i) for i in range(300)]
    assert (
        len(
            list(
                find_spanning_edges(
                    sets, np.arange(300), np.arange(300), SimilarityConfig(), 0.5
                )
            )
        )
        == 299
    )


def test_long_shuffled_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(0).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (2000, 2000),
    ]
    with scratch_space(spark) as scratch:
        component_ids = dict(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), scratch
            ).collect()
        )
    assert component_ids == dict.fromkeys(range(-49, 150), -50) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


@pytest.mark.parametrize("block_documents", [400, 12])
def test_groups_match_brute_force_for_clusters_chains_and_boilerplate(
    spark, block_documents
):
    rng = random.Random(1)
    chain = [generate_prose(1, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    boundary_words = [f"w{n}" for n in range(404)]
    texts = [
        *[generate_prose(2)] * 60,
        *(
            apply_random_edits(
                generate_prose(3, 110), rng.randint(1, 3), rng, choices=2
            )
            for _ in range(120)
        ),
        *(
            apply_random_edits(generate_prose(4, 900), rng.randint(5, 10), rng)
            for _ in range(30)
        ),
        *(
            f"{generate_prose(5, 100)} {generate_prose(100 + n, rng.randint(3, 40))}"
            for n in range(60)
        ),
        *chain,
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:344], boundary_words[61:])
        ),
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(percent=85), block_documents
    )
    expected = compute_expected_components(rows, 85)
    assert (
        expected[-3]["component_id"]
        == expected[-2]["component_id"]
        != expected[-1]["component_id"]
    )
    assert_same_rows(groups_df.drop("n_rows"), expected)


def test_shared_boilerplate_alone_produces_empty_inverted_index(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_prose(0, 100)} {generate_prose(n, 200)}")
            for n in range(1, 200)
        ],
    )
    sketches_df = near_duplicates._compute_sketches(docs_df, SimilarityConfig())
    assert near_duplicates._build_inverted_index(
        sketches_df, SimilarityConfig()
    ).isEmpty()


@pytest.fixture
def n_tiled(monkeypatch):
    """Record the number of document-to-tile assignments in each comparison round."""
    counts = []
    original_verify = near_duplicates._verified_links

    def count_and_verify(docs, tiles, similarity):
        counts.append(tiles.count())
        return original_verify(docs, tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    return counts


def test_avoids_all_pairs_comparison_for_documents_sharing_only_a_template(
    spark, n_tiled
):
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_prose(0, 360)} {generate_prose(n, 60)}")
            for n in range(1, 301)
        ],
    )
    assert (
        group_near_duplicates(docs_df, block_documents=10)
        .filter("doc_id != component_id")
        .isEmpty()
    )
    assert len(n_tiled) == 1 and 300 < n_tiled[0] < 3000


def two_versions_with_strays() -> list[str]:
    rng = random.Random(2)
    versions = [f"{generate_prose(0, 240)} {generate_prose(n, 60)}" for n in (1, 2)]
    return [
        apply_random_edits(version, n_edits, rng)
        for version in versions
        for n_edits in [1] * 300 + [9] * 3
    ]


def pairs_on_one_template() -> list[str]:
    pages = [f"{generate_prose(0, 360)} {generate_prose(n, 60)}" for n in range(1, 301)]
    return [*pages, *(f"{page} Seen again." for page in pages), generate_prose(0, 324)]


@pytest.mark.parametrize("texts", [two_versions_with_strays, pairs_on_one_template])
def test_separates_similar_near_duplicate_groups_with_linear_work(
    spark, n_tiled, texts
):
    rows = list(enumerate(texts()))
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), block_documents=10
    )
    assert_same_rows(groups_df.drop("n_rows"), compute_expected_components(rows, 80))
    assert sum(n_tiled[1:]) <= n_tiled[0]


def test_tiles_pair_members_unless_both_are_inner_or_neither_can_lead(spark):
    rows = [(n % 2, n, n, 1, n % 3 == 0, n % 5 < 2) for n in range(60)] + [
        (2, 60, 60, 1, False, True)
    ]
    members_df = spark.createDataFrame(
        rows, ["pivot", "doc_id", "component_id", "load", "can_lead", "is_inner"]
    )
    tiles = (
        near_duplicates._assign_remaining_tiles(members_df, members_df["is_inner"], 4)
        .orderBy("doc_id")
        .collect()
    )
    candidate_pairs = [
        (a.doc_id, b.doc_id)
        for a, b in combinations(tiles, 2)
        if a[:3] == b[:3] and a.side != b.side
    ]
    assert sorted(candidate_pairs) == [
        (a.doc_id, b.doc_id)
        for a, b in combinations(members_df.collect(), 2)
        if a.pivot == b.pivot
        and (a.can_lead or b.can_lead)
        and not (a.is_inner and b.is_inner)
    ]


def test_deduplicates_edge_case_rows_to_one_per_group(spark, odd_rows):
    extra_rows = [
        (20, "ONE two three\n\nFOUR "),
        (21, "echo " * 9),
        (22, None),
        (23, "ä"),
        (24, "Ä"),
        (3, "one, longer"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*odd_rows, *extra_rows, odd_rows[-1]])
    )
    expected = [
        row
        for row in to_records(docs_df)
        if row["doc_id"] not in (20, 21) and row["text"] != "one"
    ]
    expected.remove(next(row for row in expected if row["doc_id"] == 12))
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_empty_input_produces_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_groups_match_brute_force_for_sample_documents(
    spark, data_dir, sample_documents
):
    components = compute_expected_components(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], 85
    )
    expected = [
        {**row, "kept": row["doc_id"] == row["component_id"]} for row in components
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
