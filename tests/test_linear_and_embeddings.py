"""Tests for the linear baseline (checked against Newton's method) and the category embeddings."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from quayside.models import linear
from quayside.plans import features_sql, training
from quayside.schema import TEXT_FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    compute_pairwise_auc,
    current,
    load,
    read_json,
    run_duckdb_sql,
    write_tables,
)


def compute_exact_optimum(
    shipments: list[dict],
) -> tuple[np.ndarray, np.ndarray, pd.Series, float]:
    """Fit L2-regularized logistic regression and return the train mask, probabilities, coefficients and objective."""
    features = pd.DataFrame(map(brute_force.filled, shipments))
    is_train = np.array(
        [
            row["report_month"] < 202206 and row["y_be_delayed"] in (0, 1)
            for row in shipments
        ]
    )
    labels = np.array([row["y_be_delayed"] for row in shipments])[is_train]
    design_matrix = pd.get_dummies(
        features[list(TEXT_FEATURES)], prefix_sep="=", dtype=float
    )
    design_matrix["weight_kg=None"] = (
        features.weight_kg - features.weight_kg[is_train].mean()
    ) / features.weight_kg[is_train].std(ddof=0)
    design_matrix["(intercept)=None"] = 1.0
    x_train = design_matrix.to_numpy()[is_train]
    l2_penalty = np.append(np.full(x_train.shape[1] - 1, 0.001), 0)
    coefficients = np.zeros(x_train.shape[1])
    for _ in range(12):
        fitted = 1 / (1 + np.exp(-x_train @ coefficients))
        hessian = x_train.T * (fitted * (1 - fitted)) @ x_train / len(labels) + np.diag(
            l2_penalty
        )
        coefficients -= np.linalg.solve(
            hessian,
            x_train.T @ (fitted - labels) / len(labels) + l2_penalty * coefficients,
        )
    objective = (
        -np.log(np.where(labels, fitted, 1 - fitted)).mean()
        + l2_penalty @ coefficients**2 / 2
    )
    probabilities = 1 / (1 + np.exp(-design_matrix.to_numpy() @ coefficients))
    return (
        is_train,
        probabilities,
        pd.Series(coefficients, design_matrix.columns),
        objective,
    )


@pytest.mark.parametrize("folder", ["small_data_dir", "awkward_dir"])
def test_baseline_converges_to_optimum(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    shipments = sorted(load(data_dir, "shipments"), key=lambda row: row["shipment_id"])
    is_train, probabilities, coefficients, objective = compute_exact_optimum(shipments)
    predictions = (
        training.linear_late_baseline(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("shipment_id")
    )
    assert predictions.in_training.tolist() == is_train.tolist()
    np.testing.assert_allclose(predictions.proba_delay, probabilities, rtol=0.002)
    output_dir = current(tmp_path / "baseline")
    assert read_json(output_dir / "summary.json")["objective"] == pytest.approx(
        objective, rel=1e-5
    )
    for feature, token, coefficient in spark.read.parquet(
        str(output_dir / "coefficients")
    ).collect():
        assert coefficient == pytest.approx(
            coefficients.get(f"{feature}={token}", 0), abs=0.002
        )


@pytest.mark.parametrize("frequent_share", [linear.FREQUENT_SHARE, 0.01])
def test_baseline_converges_with_many_singleton_categories(
    spark, tmp_path, monkeypatch, frequent_share
):
    """A singleton only counts as rare in a large table, so the second case raises the threshold above one row."""
    monkeypatch.setattr(linear, "FREQUENT_SHARE", frequent_share)
    frequent_rows = [
        {
            "vessel_name": f"V{n % 4}",
            "y_be_delayed": int(n % 9 > n % 4),
            "weight_kg": n % 7,
        }
        for n in range(2400)
    ]
    singleton_rows = [
        {"vessel_name": f"ONCE {n}", "y_be_delayed": n % 2, "weight_kg": 4}
        for n in range(600)
    ]
    input_dir = write_tables(tmp_path, shipments=frequent_rows + singleton_rows)
    _, probabilities, _, objective = compute_exact_optimum(load(input_dir, "shipments"))
    predictions = (
        training.linear_late_baseline(spark, input_dir, str(tmp_path))
        .toPandas()
        .sort_values("shipment_id")
    )
    np.testing.assert_allclose(predictions.proba_delay, probabilities, rtol=0.002)
    assert read_json(current(tmp_path / "baseline") / "summary.json")[
        "objective"
    ] == pytest.approx(objective, rel=1e-5)


def test_baseline_predicts_null_when_training_set_has_one_class(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, shipments=[{}, {}, {"report_month": 202208, "y_be_delayed": 0}]
    )
    predictions = (
        training.linear_late_baseline(spark, input_dir).orderBy("shipment_id").collect()
    )
    assert [(row.in_training, row.proba_delay) for row in predictions] == [
        (True, None),
        (True, None),
        (False, None),
    ]


def test_baseline_ignores_weight_feature_with_zero_training_variance(spark, tmp_path):
    shipments = [{"weight_kg": 0.1, "y_be_delayed": label} for label in (1, 1, 0)] + [
        {"report_month": 202208}
    ]
    predictions = training.linear_late_baseline(
        spark, write_tables(tmp_path, shipments=shipments)
    ).toPandas()
    np.testing.assert_allclose(predictions.proba_delay, 2 / 3, rtol=0.001)


def test_every_token_has_finite_embedding_of_expected_dimension(spark, awkward_dir):
    embeddings = training.category_embeddings(spark, awkward_dir)
    assert_same_rows(
        embeddings.drop("embedding"),
        run_duckdb_sql(features_sql.TEXT_VOCABULARIES, awkward_dir),
    )
    for _, rows in embeddings.toPandas().groupby("feature"):
        vectors = np.stack(rows.embedding)
        assert vectors.shape[1] == math.isqrt(len(rows) + 1)
        assert np.isfinite(vectors).all()


def test_embeddings_cluster_by_delay_pattern(spark, tmp_path):
    """The "north" and "south" vessels have the same delay rate and differ only in the port where delays occur."""
    delayed_ports = {"always": "NS", "never": "", "north": "N", "south": "S"}
    shipments = [
        {
            "vessel_name": f"{group} {i}",
            "port_of_unlading": port,
            "y_be_delayed": int(port in ports),
        }
        for group, ports in delayed_ports.items()
        for i in range(20)
        for port in "NS" * (10 + i)
    ]
    embeddings = training.category_embeddings(
        spark, write_tables(tmp_path, shipments=shipments)
    )
    vessels = embeddings.where("feature = 'vessel_name' AND n_rows > 0").toPandas()
    vectors = np.stack(vessels.embedding)
    groups = vessels.token.str.split().str[0].to_numpy()
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    same_group = groups[:, None] == groups
    assert distances[same_group].max() < distances[~same_group].min()


def test_embeddings_predict_delays_on_holdout_rows(spark, data_dir, tmp_path):
    """Train the embeddings on half of the rows, fit a ridge model on a quarter and evaluate on the rest."""
    shipments = sorted(
        load(data_dir, "shipments"),
        key=lambda row: hashlib.sha256(b"%d" % row["shipment_id"]).digest(),
    )
    train_rows = shipments[::2]
    holdout_rows = shipments[1::2]
    embeddings = training.category_embeddings(
        spark, write_tables(tmp_path, shipments=train_rows)
    ).toPandas()
    holdout_features = pd.DataFrame(map(brute_force.filled, holdout_rows))
    inputs = np.hstack(
        [
            pd.DataFrame(np.stack(rows.embedding), rows.token).reindex(
                holdout_features[feature], fill_value=0
            )
            for feature, rows in embeddings.groupby("feature")
        ]
    )
    labels = np.array([row["y_be_delayed"] for row in holdout_rows])
    x_train = inputs[::2]
    coefficients = np.linalg.solve(
        x_train.T @ x_train + np.eye(inputs.shape[1]),
        x_train.T @ (labels[::2] - labels[::2].mean()),
    )
    assert compute_pairwise_auc(labels[1::2], inputs[1::2] @ coefficients) > 0.75
