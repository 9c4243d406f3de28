"""Tests for the training jobs: holdout performance, data leakage and run artifacts."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from quayside.operators.lookup import BROADCAST_LIMIT_SETTING
from quayside.plans import training
from quayside.schema import CLASSES
from quayside.sources.tables import read_table
from tests.support import compute_pairwise_auc, load

BINARY_REPORTS = {"flag_confusion", "test_score_medians", "test_score_density"}
MULTICLASS_REPORTS = {
    "class_confusion",
    "class_report",
    "class_report_text",
    "class_auc_hard",
}


def get_single_run_dir(output_dir: Path) -> Path:
    (run_dir,) = output_dir.glob("runs/*/*")
    return run_dir


def artifacts(run_dir: Path) -> set[str]:
    return {path.name for path in (run_dir / "artifacts").iterdir()}


def read_logged_metric(run_dir: Path, metric: str) -> list[float]:
    return [
        float(line.split()[1])
        for line in (run_dir / "metrics" / metric).read_text().splitlines()
    ]


def get_labels_and_probabilities(
    predictions: pd.DataFrame, output_column: str
) -> tuple[np.ndarray, np.ndarray]:
    if output_column == "proba_delay":
        return predictions.y_be_delayed.to_numpy(), np.column_stack(
            [1 - predictions.proba_delay, predictions.proba_delay]
        )
    return predictions.y_dpd_delayed.map(CLASSES.index).to_numpy(), np.stack(
        predictions.dpd_delay
    )


def compute_log_loss(
    predictions: pd.DataFrame, split: str, output_column: str
) -> float:
    y_true, probabilities = get_labels_and_probabilities(
        predictions[predictions.split_name == split], output_column
    )
    return -np.log(
        probabilities[np.arange(len(y_true)), y_true].clip(1e-7, 1 - 1e-7)
    ).mean()


def compute_holdout_auc(predictions: pd.DataFrame) -> float:
    test_rows = predictions[predictions.split_name == "test"]
    return compute_pairwise_auc(
        test_rows.y_be_delayed.to_numpy(), test_rows.proba_delay.to_numpy()
    )


def assert_beats_class_prior_baseline(
    predictions: pd.DataFrame, output_column: str
) -> None:
    y_true, probabilities = get_labels_and_probabilities(predictions, output_column)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    priors = (
        np.bincount(y_true[predictions.split_name == "train"])
        / (predictions.split_name == "train").sum()
    )
    assert (
        compute_log_loss(predictions, "test", output_column)
        < 0.8 * -np.log(priors[y_true[predictions.split_name == "test"]]).mean()
    )


def test_class_weights_centre_predicted_probabilities(spark, data_dir, tmp_path):
    predictions = training.train_class_weighted(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    train_rows = predictions[predictions.split_name == "train"]
    class_counts = Counter(train_rows.y_be_delayed)
    np.testing.assert_allclose(
        predictions.class_weight,
        len(train_rows) / (2 * predictions.y_be_delayed.map(class_counts)),
    )
    assert 0.45 < train_rows.groupby("y_be_delayed").proba_delay.mean().mean() < 0.55
    assert compute_holdout_auc(predictions) > 0.8
    assert "flag_confusion" in artifacts(get_single_run_dir(tmp_path))


def test_training_with_time_based_split(spark, data_dir, tmp_path):
    predictions = training.train_latest_month_holdout(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert predictions.groupby("split_name").report_month.max().to_dict() == {
        "train": 202205,
        "val": 202206,
        "test": 202207,
    }
    assert compute_holdout_auc(predictions) > 0.72
    assert read_logged_metric(get_single_run_dir(tmp_path), "auc_test") == [
        pytest.approx(compute_holdout_auc(predictions), abs=1e-5)
    ]
