"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from quayside.session import get_session
from tests import awkward
from tests.support import load, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks once to mimic a cluster.
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_dir):
    """Return a directory containing small edge-case tables and the sample model weights."""
    output_dir = tmp_path_factory.mktemp("awkward")
    return write_tables(
        output_dir, **awkward.tables(), model_weights=load(data_dir, "model_weights")
    )


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)
