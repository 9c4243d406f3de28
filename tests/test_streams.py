"""Tests for the streaming jobs with incremental input, restarts and replayed micro-batches."""

import json
import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from quayside.plans import streams, streams_sql
from quayside.schema import CLASSES
from quayside.session import SHUFFLE_PARTITIONS_SETTING, overridden
from quayside.streaming import monitoring, preparation
from quayside.streaming.runtime import drop_local_duplicates
from tests import brute_force
from tests.support import make_arrow_table, assert_same_rows, load, run_duckdb_sql


def run_with_restarts(job, data_dir: str, tables: list[str], work_dir: Path) -> str:
    """Feed the shuffled tables to the job in three batches, restarting it for each, and return its output directory.

    The second batch's checkpoint commit is deleted to simulate a crash just after the output was written.
    """
    for table in tables:
        (work_dir / table).mkdir()
    for batch_id in range(3):
        for table in tables:
            rows = load(data_dir, table)
            random.Random(table).shuffle(rows)
            pq.write_table(
                make_arrow_table(table, rows[batch_id::3]),
                work_dir / table / f"{batch_id}.parquet",
            )
        job(
            *(str(work_dir / table) for table in tables), str(work_dir / "output")
        ).awaitTermination()
        if batch_id == 1:
            for name in ("1", ".1.crc"):
                (work_dir / "output" / "checkpoint" / "commits" / name).unlink()
    return str(work_dir / "output")


def compute_expected_hourly_traffic(data_dir: str) -> list[dict]:
    valid_requests = brute_force.load_valid_requests(data_dir)
    ids_by_hour = defaultdict(set)
    for request in load(data_dir, "requests"):
        ids_by_hour[
            request["received_at"].replace(minute=0, second=0, microsecond=0)
        ].add(request["request_id"])
    return [
        {
            "hour_start": hour,
            "n_requests": len(ids),
            "n_rejected": len(ids - valid_requests.keys()),
            "n_instances": sum(
                len(valid_requests[request_id])
                for request_id in ids & valid_requests.keys()
            ),
            "max_instances": max(
                (
                    len(valid_requests[request_id])
                    for request_id in ids & valid_requests.keys()
                ),
                default=None,
            ),
        }
        for hour, ids in ids_by_hour.items()
    ]


def compute_expected_responses(data_dir: str) -> dict[int, dict]:
    network = brute_force.ReferenceNetwork(data_dir)
    return {
        request_id: {
            "target": {"proba_delay": ["proba"], "dpd_delay": list(CLASSES)},
            "prediction": [
                {**scores, "proba_delay": [scores["proba_delay"]]}
                for scores in map(network, instances)
            ],
        }
        for request_id, instances in brute_force.load_valid_requests(data_dir).items()
    }


@pytest.mark.parametrize(
    ("job", "tables", "stored", "statement"),
    [
        (
            preparation.prepare_arriving_bills,
            ["bills"],
            preparation.MODEL_TABLE,
            streams_sql.MODEL_ROWS,
        ),
        (
            preparation.count_arriving_tokens,
            ["shipments"],
            preparation.VOCABULARY,
            streams_sql.VOCABULARY_COUNTS,
        ),
        (
            monitoring.count_confusions,
            ["scores"],
            monitoring.CONFUSION_COUNTS,
            streams_sql.CONFUSION_COUNTS,
        ),
        (
            monitoring.match_replies,
            ["requests", "replies"],
            monitoring.MATCHES,
            streams_sql.MATCHED_REPLIES,
        ),
    ],
    ids=["bills", "vocabulary", "confusion", "replies"],
)
def test_restarted_job_matches_batch_result(
    spark, awkward_dir, tmp_path, job, tables, stored, statement
):
    output_dir = run_with_restarts(
        lambda *paths: job(spark, *paths), awkward_dir, tables, tmp_path
    )
    assert_same_rows(
        stored.read(spark, output_dir), run_duckdb_sql(statement, awkward_dir)
    )


def test_replies_match_after_restart_with_different_shuffle_partitions(
    spark, awkward_dir, tmp_path
):
    partition_counts = iter(("8", "1", "8"))

    def start_job(*paths):
        with overridden(spark, {SHUFFLE_PARTITIONS_SETTING: next(partition_counts)}):
            return monitoring.match_replies(spark, *paths)

    output_dir = run_with_restarts(
        start_job, awkward_dir, ["requests", "replies"], tmp_path
    )
    assert_same_rows(
        monitoring.MATCHES.read(spark, output_dir),
        run_duckdb_sql(streams_sql.MATCHED_REPLIES, awkward_dir),
    )
    seen_ids = sorted(
        row.request_id
        for row in monitoring.SEEN_REQUESTS.read(spark, output_dir).collect()
    )
    assert seen_ids == sorted(
        {row["request_id"] for row in load(awkward_dir, "requests")}
    )


def test_drop_local_duplicates_keeps_one_row_per_key_per_partition(spark):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    deduplicated_df = drop_local_duplicates(df, "key")
    assert dict(deduplicated_df.groupBy(deduplicated_df.key < 0).count().collect()) == {
        True: 2,
        False: 60_000,
    }


@pytest.mark.parametrize("snapshot_every", [1, 2])
def test_snapshot_retains_unchanged_rows(
    spark, awkward_dir, tmp_path, monkeypatch, snapshot_every
):
    table = replace(monitoring.HOURLY_TRAFFIC, snapshot_every=snapshot_every)
    monkeypatch.setattr(monitoring, "HOURLY_TRAFFIC", table)
    output_dir = run_with_restarts(
        lambda *paths: monitoring.count_hourly_traffic(spark, *paths),
        awkward_dir,
        ["requests"],
        tmp_path,
    )
    assert_same_rows(
        table.read(spark, output_dir), compute_expected_hourly_traffic(awkward_dir)
    )


def test_hourly_traffic(spark, data_dir):
    assert_same_rows(
        streams.stream_request_traffic(spark, data_dir),
        compute_expected_hourly_traffic(data_dir),
    )


def test_every_request_is_scored_or_rejected(spark, data_dir):
    responses = compute_expected_responses(data_dir)
    expected = [
        {"request_id": request_id, "status": "ok", **document}
        for request_id, document in responses.items()
    ]
    rejected_ids = brute_force.load_parsed_requests(data_dir).keys() - responses.keys()
    expected += [
        {
            "request_id": request_id,
            "status": "rejected",
            "target": None,
            "prediction": None,
        }
        for request_id in rejected_ids
    ]
    assert_same_rows(streams.score_request_stream(spark, data_dir), expected)
