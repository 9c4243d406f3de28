"""Tests for base quality metrics and Jensen-Shannon distances to per-language reference distributions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.quality_rules import (
    QualityRules,
    jensen_shannon_distance,
    evaluate_document_quality,
    filter_documents_by_quality,
    build_language_references,
)
from tests.llm.corpus import (
    make_documents_df,
    plain_words,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load, get_physical_plan, to_records

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_base_metrics(doc_id: int | None, text: str | None) -> dict:
    words = plain_words(text)
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    metrics = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return dict(zip(BASE_COLUMNS, (doc_id, *metrics, base_failed)))


def compute_jensen_shannon_distance(counts, ref_probs) -> float:
    doc_probs = np.array(counts) / sum(counts)
    ref_probs = np.array(ref_probs)

    def entropy(distribution):
        return -sum(p * np.log2(p) for p in distribution if p)

    return (
        max(
            entropy((doc_probs + ref_probs) / 2)
            - (entropy(doc_probs) + entropy(ref_probs)) / 2,
            0,
        )
        ** 0.5
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(
        make_documents_df(spark, [(n, generate_prose(n)) for n in range(50)])
    )


@pytest.mark.parametrize(
    ("counts", "shares"),
    [([2, 2], [0.5, 0.5]), ([3, 0], [0.0, 1.0]), ([1, 0, 7], [0.2, 0.3, 0.5])],
)
def test_jensen_shannon_distance_matches_definition(spark, counts, shares):
    distance = jensen_shannon_distance(F.lit(counts), F.lit(sum(counts)), F.lit(shares))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        compute_jensen_shannon_distance(counts, shares), abs=1e-7
    )


def test_reference_distributions_and_distances_for_small_corpus(spark):
    docs_df = make_documents_df(
        spark, [(1, "B b a, 1#"), (2, "b c a!\nÉ 中")], lang=None
    )
    references_df = build_language_references(docs_df, n_common_words=2)
    (reference,) = to_records(references_df)
    assert reference["class_shares"] == pytest.approx(
        np.array([5, 7, 2, 1, 1, 1, 1, 1, 0]) / 19
    )
    assert (
        reference["lang"],
        reference["common_words"],
        reference["reference_words"],
    ) == ("", ["b", "1#"], 9)
    assert reference["word_shares"] == pytest.approx([3 / 9, 1 / 9, 5 / 9])
    result = (
        evaluate_document_quality(docs_df, references_df).filter("doc_id = 1").first()
    )
    assert result.word_distance == pytest.approx(
        compute_jensen_shannon_distance([2, 1, 1], reference["word_shares"])
    )
    class_counts = [2, 3, 1, 0, 1, 1, 0, 1, 0]
    assert result.character_distance == pytest.approx(
        compute_jensen_shannon_distance(class_counts, reference["class_shares"])
    )


def test_distance_rules_apply_only_to_sufficiently_long_texts_in_known_languages(
    spark, references
):
    # Three kinds of synthetic low-quality text.
    uppercase, symbol_heavy = generate_prose(100).upper(), generate_prose(101).replace(
        " ", "### "
    )
    word_list = " ".join(
        word for word in generate_prose(102, 400).split() if len(word) > 5
    )
    rows = list(
        enumerate(
            [
                generate_prose(103),
                generate_prose(104, 50),
                uppercase,
                symbol_heavy,
                word_list,
            ]
        )
    )

    def get_passing_ids(lang: str, **thresholds) -> list[int]:
        results = evaluate_document_quality(
            make_documents_df(spark, rows, lang), references, QualityRules(**thresholds)
        ).collect()
        assert not any(row.base_failed for row in results)
        return sorted(row.doc_id for row in results if row.kept)

    assert get_passing_ids("en") == [0, 1]
    assert get_passing_ids("en", min_characters=10_000, min_histogram_words=10_000) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert (
        get_passing_ids("en", min_reference_words=10_000)
        == get_passing_ids("unlisted")
        == [0, 1, 2, 3, 4]
    )


def test_edge_case_rows_have_expected_metrics_and_filter_preserves_columns(
    spark, odd_rows, references
):
    docs_df = with_conflicting_columns(make_documents_df(spark, odd_rows))
    assert_same_rows(
        evaluate_document_quality(docs_df, references).select(*BASE_COLUMNS),
        [compute_expected_base_metrics(*row) for row in odd_rows],
    )
    filtered_df = filter_documents_by_quality(docs_df, references)
    assert_same_rows(
        filtered_df, [row for row in to_records(docs_df) if row["doc_id"] in (11, 12)]
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_filter_returns_no_rows_for_corpus_without_words(spark, rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert (
        filter_documents_by_quality(
            docs_df, build_language_references(docs_df)
        ).collect()
        == []
    )


def test_quality_rules_match_sample_labels_and_use_no_python_udfs(
    spark, data_dir, sample_documents
):
    results_df = queries.quality_verdicts(spark, data_dir)
    assert not uses_python_udf(results_df)
    assert_same_rows(
        results_df.select(*BASE_COLUMNS),
        [
            compute_expected_base_metrics(doc["doc_id"], doc["text"])
            for doc in sample_documents
        ],
    )
    passed_by_id = dict(
        results_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    confusion_counts = Counter(
        (row["quality"], passed_by_id.get(row["doc_id"]))
        for row in load(data_dir, "labels")
    )
    assert confusion_counts[1, False] <= 0.005 * confusion_counts[1, True]
    assert confusion_counts[0, True] <= 0.1 * confusion_counts[0, False]
