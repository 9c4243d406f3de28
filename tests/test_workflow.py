"""End-to-end tests for the restartable bills-to-predictions pipeline."""

from dataclasses import replace

import pytest
from quayside.plans import preparation_sql, training
from tests import brute_force
from tests.support import run_duckdb_sql


def test_predictions_correlate_with_port_delay_rates(spark, data_dir):
    predictions = training.bills_to_predictions(spark, data_dir).toPandas()
    assert len(predictions) == sum(
        map(len, brute_force.load_valid_requests(data_dir).values())
    )
    model_table = run_duckdb_sql(preparation_sql.MODEL_TABLE, data_dir).to_pandas()
    port_delay_rates = predictions.port_of_unlading.map(
        model_table.groupby("port_of_unlading").y_be_delayed.mean()
    )
    assert predictions.proba_delay.corr(port_delay_rates) > 0.3
