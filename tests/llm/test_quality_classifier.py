"""Tests for the document quality classifier and its additive model."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import quality_classifier, queries
from quayside.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from quayside.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    quality_score,
)
from quayside.llm.text_features import FEATURES, build_feature_matrix
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import compute_pairwise_auc, load, to_records

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_feature_values_for_short_text():
    features = dict(
        zip(FEATURES, build_feature_matrix(pa.array(["Ab ab #1!\nAb ab #1!"]))[0])
    )
    assert features["n_words"] == 6
    assert features["upper_case"] == features["symbols"] == pytest.approx(2 / 19)
    assert features["distinct_words"] == pytest.approx(2 / 6)
    assert features["top_word"] == pytest.approx(4 / 6)
    assert features["distinct_word_pairs"] == pytest.approx(3 / 5)
    assert features["distinct_word_triples"] == pytest.approx(3 / 4)
    assert features["distinct_lines"] == 0.5


def test_features_are_finite_and_independent_of_batching():
    batched = build_feature_matrix(pa.array(make_edge_case_texts()))
    assert np.isfinite(batched).all()
    assert np.allclose(
        batched,
        [
            build_feature_matrix(pa.array([text], pa.string()))[0]
            for text in make_edge_case_texts()
        ],
    )


def test_model_learns_nonlinear_main_effects_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (6000, 4))

    def fit_and_evaluate(labels, config):
        model = fit_additive_model(features[:5000], labels[:5000].astype(int), config)
        return model, np.mean(
            (model.probabilities(features[5000:]) > 0.5) == labels[5000:]
        )

    assert (
        fit_and_evaluate(abs(features[:, 0]) < 0.5, BoostingConfig(n_pairs=0))[1] > 0.97
    )
    same_sign = features[:, 1] * features[:, 3] > 0
    assert fit_and_evaluate(same_sign, BoostingConfig(n_pairs=0))[1] < 0.6
    model, accuracy = fit_and_evaluate(same_sign, BoostingConfig(n_pairs=1))
    assert (1, 3) in model.tables and accuracy > 0.95
    assert (
        AdditiveModel.from_json(model.to_json()).probabilities(features)
        == model.probabilities(features)
    ).all()


def test_held_out_auc_is_high_without_label_leakage(spark, data_dir, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in load(data_dir, "labels")}
    scored = {
        row["doc_id"]: row
        for row in to_records(queries.quality_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())
    held_out_ids = [doc_id for doc_id in labels if scored[doc_id]["held_out"]]
    assert (
        compute_pairwise_auc(
            np.array([labels[n] for n in held_out_ids]),
            np.array([scored[n]["score"] for n in held_out_ids]),
        )
        > 0.97
    )

    flipped = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*labels], "quality": pa.array(flipped, "int32")}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert {
        row["doc_id"]: row
        for row in to_records(queries.quality_scores(spark, str(tmp_path)))
    } == scored


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_rows):
    features_df = extract_document_features(
        with_conflicting_columns(make_documents_df(spark, odd_rows))
    )
    labels_df = spark.createDataFrame(
        [(0, 0), (0, 0), (3, None), (4, 7), (None, 1), (12, 1), (12, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(features_df, with_conflicting_columns(labels_df))
    scores = features_df.select("doc_id", quality_score(model, "features")).collect()
    assert model.intercept == pytest.approx(np.log(2 / 3))
    assert len(scores) == len(odd_rows) and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]


def test_scoring_handles_empty_labels_and_empty_corpus(spark):
    features_df = extract_document_features(make_documents_df(spark, [(1, "text")]))
    model = fit_quality_model(features_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert features_df.select(quality_score(model, "features")).first()[0] == 0.5
    assert (
        extract_document_features(make_documents_df(spark, []))
        .select(quality_score(model, "features"))
        .collect()
        == []
    )


def test_training_collects_at_most_max_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "fit_additive_model",
        lambda features, labels, boosting: len(labels),
    )
    features_df = extract_document_features(
        make_documents_df(spark, [(n, generate_prose(n, 5)) for n in range(400)])
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    assert 70 <= fit_quality_model(features_df, labels_df, max_rows=100) <= 100
