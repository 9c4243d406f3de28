"""Tests for model maintenance: saved run reuse, class weighting experiments, cross-validation and fine-tuning."""

import numpy as np
import pandas as pd
import pytest
from quayside.jobs.weighting import compare_weightings
from quayside.models.fine_tuning import compute_gradients
from quayside.operators.vocabulary import count_tokens
from quayside.plans import training
from quayside.sources.feature_specs import FeatureSpec
from quayside.sources.tables import read_table
from tests.support import load
from tests.test_training import get_labels_and_probabilities, read_logged_metric


def assert_weights_and_aucs(predictions: pd.DataFrame, output_column: str) -> None:
    assert predictions.groupby("shipment_id").split_name.agg(
        ["size", "nunique"]
    ).drop_duplicates().values.tolist() == [[3, 1]]
    for weighting, run in predictions.groupby("weighting"):
        y_true, probabilities = get_labels_and_probabilities(run, output_column)
        counts = np.bincount(y_true[run.split_name == "train"])
        weights = {
            "none": counts**0,
            "balanced": counts.mean() / counts,
            "inverse": 1 / counts,
        }
        np.testing.assert_allclose(run.class_weight, weights[weighting][y_true])
        for _, split in run.groupby("split_name"):
            y_true, probabilities = get_labels_and_probabilities(split, output_column)
            actual, predicted = (
                np.eye(len(counts), dtype=bool)[labels]
                for labels in (y_true, probabilities.argmax(1))
            )
            present = actual.any(axis=0)
            aucs = [
                (p[a].mean() + 1 - p[~a].mean()) / 2
                for a, p in zip(actual.T[present], predicted.T[present])
            ]
            np.testing.assert_allclose(split.auc_macro, np.mean(aucs))
            np.testing.assert_allclose(
                split.auc_weighted,
                np.average(aucs, weights=actual.sum(axis=0)[present]),
            )
            np.testing.assert_allclose(
                split.auc_micro,
                (predicted[actual].mean() + 1 - predicted[~actual].mean()) / 2,
            )


def test_class_weights_increase_rarest_class_probability(spark, data_dir, tmp_path):
    predictions = training.compare_class_weightings(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert_weights_and_aucs(predictions, "dpd_delay")
    rarest_class_proba = (
        predictions.dpd_delay.str[-1].groupby(predictions.weighting).mean()
    )
    assert (
        min(rarest_class_proba["balanced"], rarest_class_proba["inverse"])
        > rarest_class_proba["none"]
    )
    logged_aucs = sorted(
        read_logged_metric(run_dir, "auc_micro_test")[0]
        for run_dir in tmp_path.glob("runs/*/*")
    )
    assert logged_aucs == pytest.approx(
        sorted(
            predictions[predictions.split_name == "test"]
            .groupby("weighting")
            .auc_micro.first()
        )
    )


def test_compare_weightings_supports_binary_target(spark, small_data_dir, tmp_path):
    shipments_df = read_table(spark, small_data_dir, "shipments")
    predictions = compare_weightings(
        shipments_df,
        FeatureSpec.of_model_table(count_tokens(shipments_df)),
        "y_be_delayed",
        str(tmp_path),
    )
    assert_weights_and_aucs(predictions.toPandas(), "proba_delay")


def test_stored_network_gradients_match_finite_differences(small_data_dir):
    tensors = {
        row["tensor_name"]: np.array(row["matrix"])
        for row in load(small_data_dir, "model_weights")
    }
    rng = np.random.default_rng(0)
    tensors["inputs"] = rng.normal(scale=0.1, size=(5, len(tensors["dense_1/kernel"])))
    targets = rng.integers(2, size=5), rng.integers(6, size=5)
    _, gradients, input_gradients = compute_gradients(
        tensors, tensors["inputs"], *targets
    )
    for name, gradient in {**gradients, "inputs": input_gradients}.items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = ({**tensors, name: tensors[name] + sign * step} for sign in (1, -1))
        loss_plus, loss_minus = (
            compute_gradients(params, params["inputs"], *targets)[0].sum()
            for params in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, step), rel=1e-3
        ), name
