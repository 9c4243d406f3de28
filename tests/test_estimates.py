"""Tests that quantile sketches and kernel density estimates stay within their error bounds."""

import numpy as np
import pytest

from quayside.operators.distributions import density
from quayside.plans import evaluation, evaluation_sql, preparation, preparation_sql
from tests.support import make_df, to_records, run_duckdb_sql


def index_by_key(rows, *key: str) -> dict:
    return {tuple(row[column] for column in key): row for row in to_records(rows)}


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def assert_near_density(curve, scores) -> None:
    scores = np.array(scores)
    grid = np.linspace(
        scores.min() - np.ptp(scores) / 2, scores.max() + np.ptp(scores) / 2, 1000
    )
    bandwidth = len(scores) ** -0.2 * scores.std(ddof=1)
    exact_density = np.array(
        [np.exp(-(((x - scores) / bandwidth) ** 2) / 2).mean() for x in grid]
    )
    exact_density /= bandwidth * np.sqrt(2 * np.pi)
    curve = curve.sort_values("point_no")
    np.testing.assert_allclose(curve.grid_x, grid, rtol=0, atol=1e-12)
    np.testing.assert_allclose(
        curve.density, exact_density, rtol=0, atol=1e-3 * exact_density.max()
    )


def test_score_quantiles(spark, any_data_dir):
    group_columns = ("model_name", "split_name", "y_be_delayed")
    expected = index_by_key(
        run_duckdb_sql(evaluation_sql.SCORE_LISTS, any_data_dir), *group_columns
    )
    quantiles = index_by_key(
        evaluation.approx_score_quantiles(spark, any_data_dir),
        *group_columns,
        "quantile_pct",
    )
    assert quantiles.keys() == {
        (*key, percentile) for key in expected for percentile in (5, 25, 50, 75, 95)
    }
    for key, row in quantiles.items():
        scores = expected[key[:-1]]["scores"]
        assert row["n_rows"] == len(scores)
        assert_near_quantile(row["approx_score"], scores, key[-1] / 100, 0.001)


def test_lane_delays(spark, any_data_dir):
    lane_columns = ("port_of_lading", "port_of_unlading")
    expected = index_by_key(
        run_duckdb_sql(preparation_sql.LANE_DELAY_LISTS, any_data_dir), *lane_columns
    )
    lanes = index_by_key(
        preparation.approx_lane_delays(spark, any_data_dir), *lane_columns
    )
    assert lanes.keys() == expected.keys()
    for key, row in lanes.items():
        assert row["n_bills"] == len(expected[key]["delays"])
        assert_near_quantile(row["median_delay"], expected[key]["delays"], 0.5, 0.01)
        assert_near_quantile(row["p90_delay"], expected[key]["delays"], 0.9, 0.01)


def test_score_density(spark, any_data_dir):
    group_columns = ["model_name", "split_name", "y_be_delayed"]
    expected = index_by_key(
        run_duckdb_sql(evaluation_sql.SCORE_LISTS, any_data_dir), *group_columns
    )
    curves = dict(
        list(
            evaluation.score_density(spark, any_data_dir)
            .toPandas()
            .groupby(group_columns)
        )
    )
    assert curves.keys() == {
        key for key, row in expected.items() if len(set(row["scores"])) > 1
    }
    for key, curve in curves.items():
        assert_near_density(curve, expected[key]["scores"])


@pytest.mark.parametrize("centre", [0.0, 0.5, 0.5004])
def test_density_handles_peak_narrower_than_grid_spacing(spark, centre):
    scores = [0.0, 1.0, *(centre + np.random.default_rng(1).exponential(2e-5, 60_000))]
    assert_near_density(
        density(
            make_df(spark, "scores", [{"proba_delay": p} for p in scores])
        ).toPandas(),
        scores,
    )
