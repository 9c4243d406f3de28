"""Tests for the pipeline's CLI commands."""

import re
from pathlib import Path

import pytest

from quayside import cli
from quayside.jobs.merge import read_merged_table
from quayside.plans import preparation_sql, streams_sql
from quayside.plans.catalog import named_queries
from quayside.streaming.monitoring import CONFUSION_COUNTS
from tests.support import assert_same_rows, current, read_json, run_duckdb_sql

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command with `tmp_path` as its output directory and returns stdout."""

    def run_command(command: str, **options) -> str:
        cli.main(
            [
                command,
                *(
                    f"--{name}={value}"
                    for name, value in {**options, "output": tmp_path}.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_merge(spark, run, small_data_dir, tmp_path):
    run("merge", bills=f"{small_data_dir}/bills.parquet")
    merged_df = read_merged_table(spark, str(tmp_path / "merged_table"))
    assert_same_rows(
        merged_df, run_duckdb_sql(preparation_sql.MODEL_TABLE, small_data_dir)
    )


def test_split(run, awkward_dir, tmp_path):
    run("split", table=f"{awkward_dir}/shipments.parquet", policy="unstratified")
    assert read_json(current(tmp_path / "split") / "summary.json") == {
        "train": 164,
        "val": 29,
        "test": 49,
    }


def test_follow(spark, run, small_data_dir, tmp_path):
    run("follow", keep="confusion", inputs=f"{small_data_dir}/scores.parquet*")
    counts_df = CONFUSION_COUNTS.read(spark, str(tmp_path / "live_confusion"))
    assert_same_rows(
        counts_df, run_duckdb_sql(streams_sql.CONFUSION_COUNTS, small_data_dir)
    )
    with pytest.raises(SystemExit, match="requests, replies"):
        run("follow", keep="matches", inputs=small_data_dir)


def test_every_named_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \| (.*) \|$", QUERY_DOCS_PATH.read_text(), re.MULTILINE
    )
    assert dict(documented_queries) == {
        name: query.__doc__ for name, query in named_queries().items()
    }


def test_command_cleans_up_intermediate_tables(spark, run, small_data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert "auc_hard" in run("query", name="roc_auc", data=small_data_dir)
    assert set(checkpoint_dir.iterdir()) == paths_before
