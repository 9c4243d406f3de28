"""Tests for stored model inference and the batch scoring jobs."""

import csv
import json

import numpy as np
import pytest
from quayside.operators.lookup import BROADCAST_LIMIT_SETTING
from quayside.plans import evaluation_sql, scoring, scoring_sql
from quayside.schema import CLASSES
from quayside.session import overridden
from quayside.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    current,
    load,
    read_json,
    to_records,
    run_duckdb_sql,
    read_text_lines,
    write_tables,
)

TARGET = {"proba_delay": ["proba"], "dpd_delay": list(CLASSES)}


@pytest.fixture(scope="module")
def network(data_dir):
    return brute_force.ReferenceNetwork(data_dir)


def compute_expected_scores(data_dir: str) -> list[dict]:
    network = brute_force.ReferenceNetwork(data_dir)
    return [
        {"shipment_id": row["shipment_id"], **network(row)}
        for row in load(data_dir, "shipments")
    ]


def test_stored_model_scores_match_reference(spark, any_data_dir):
    assert_same_rows(
        scoring.stored_model_scores(spark, any_data_dir),
        compute_expected_scores(any_data_dir),
    )


@pytest.mark.parametrize("limit", [100_000, 10**9])
def test_duplicate_tokens_use_first_row_in_join_and_broadcast_lookups(
    spark, small_data_dir, tmp_path, limit
):
    weights = load(small_data_dir, "model_weights")
    for tensor in weights:
        if tokens := tensor["tokens"]:
            half = len(tokens) // 2
            tensor["tokens"] = [None, *tokens[1:half], *tokens[:half]]
    input_dir = write_tables(
        tmp_path, model_weights=weights, shipments=load(small_data_dir, "shipments")
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert_same_rows(
            scoring.stored_model_scores(spark, input_dir),
            compute_expected_scores(input_dir),
        )


def test_batch_scoring_replaces_previous_output(
    spark, any_data_dir, small_data_dir, tmp_path, network
):
    valid_requests = brute_force.load_valid_requests(any_data_dir)
    expected = [
        dict(
            request_id=request_id,
            instance_pos=position,
            **brute_force.filled(row),
            **network(row),
            dpd_classes=[*CLASSES],
        )
        for request_id, instances in valid_requests.items()
        for position, row in enumerate(instances)
    ]
    scoring.score_request_files(spark, small_data_dir, str(tmp_path))
    assert_same_rows(
        scoring.score_request_files(spark, any_data_dir, str(tmp_path)), expected
    )

    output_dir, exported = current(tmp_path / "scoring"), []
    for path in (output_dir / "predictions_csv").glob("*.csv"):
        with path.open(newline="") as file:
            exported += [
                {
                    "vessel": row["vessel_name"],
                    "request": int(row["request_id"]),
                    "place": int(row["instance_pos"]),
                }
                | {"scores": json.loads(row["dpd_delay"])}
                for row in csv.DictReader(file)
            ]
    columns = ("vessel_name", "request_id", "instance_pos", "dpd_delay")
    assert_same_rows(
        exported, [dict(zip(exported[0], map(row.get, columns))) for row in expected]
    )
    rejected_ids = {
        row.request_id
        for row in spark.read.parquet(str(output_dir / "rejected_requests")).collect()
    }
    assert (
        rejected_ids
        == brute_force.load_parsed_requests(any_data_dir).keys() - valid_requests.keys()
    )


def test_responses_by_target(spark, any_data_dir, tmp_path, network):
    bodies = {
        request_id: {
            "targets": {"y_be_delayed": [], "y_dpd_delayed": list(CLASSES)},
            "predictions": {
                "y_be_delayed": [[network(row)["proba_delay"]] for row in instances],
                "y_dpd_delayed": [network(row)["dpd_delay"] for row in instances],
            },
        }
        for request_id, instances in brute_force.load_valid_requests(
            any_data_dir
        ).items()
    }
    responses_df = scoring.response_documents_by_target(
        spark, any_data_dir, str(tmp_path)
    )
    assert_same_rows(
        responses_df,
        [
            {"request_id": request_id, "status_code": 200, **body}
            for request_id, body in bodies.items()
        ],
    )
    documents = [{"statusCode": 200, "body": body} for body in bodies.values()]
    index = spark.read.parquet(
        str(current(tmp_path / "gateway") / "responses_index")
    ).collect()
    assert sorted(
        read_text_lines(current(tmp_path / "gateway") / "responses")
    ) == sorted(row.document for row in index)
    actual = [
        {"request_id": request_id, **json.loads(text)} for request_id, text in index
    ]
    assert_same_rows(
        actual,
        [
            {"request_id": request_id, **document}
            for request_id, document in zip(bodies, documents)
        ],
    )


def test_every_reply_is_exported_or_quarantined(spark, awkward_dir, tmp_path):
    scoring.response_documents_by_instance(spark, awkward_dir, str(tmp_path))
    output_dir = current(tmp_path / "reply_documents")
    documents = [json.loads(line) for line in read_text_lines(output_dir / "responses")]
    index = to_records(spark.read.parquet(str(output_dir / "responses_index")))
    assert [list(document) for document in documents] == [
        ["target", "prediction"]
    ] * len(index)
    invalid_replies = to_records(
        spark.read.parquet(str(output_dir / "unsound_replies"))
    )
    all_ids = [row["reply_id"] for row in load(awkward_dir, "replies")]
    assert sorted(row["reply_id"] for row in index + invalid_replies) == all_ids


def test_remote_predictions(spark, any_data_dir, tmp_path):
    valid_replies = run_duckdb_sql(
        f"FROM replies WHERE {scoring_sql.REPLY_IS_VALID} ORDER BY replied_at, reply_id",
        any_data_dir,
    )
    latest_replies = {
        (reply["request_id"], len(reply["dpd_delay"])): reply
        for reply in to_records(valid_replies)
    }
    expected, n_unmatched = [], 0
    for request_id, instances in brute_force.load_valid_requests(any_data_dir).items():
        reply = latest_replies.get((request_id, len(instances)))
        n_unmatched += reply is None
        expected += [
            {
                "request_id": request_id,
                "instance_pos": position,
                **instance,
                "reply_id": reply and reply["reply_id"],
                "proba_delay": reply and reply["proba_delay"][position][0],
                "dpd_delay": reply and reply["dpd_delay"][position],
                "dpd_classes": list(CLASSES),
            }
            for position, instance in enumerate(instances)
        ]
    assert_same_rows(
        scoring.remote_prediction_table(spark, any_data_dir, str(tmp_path)),
        expected,
        tolerance=0,
    )
    summary = read_json(current(tmp_path / "remote_scoring") / "summary.json")
    assert summary == {"requests_without_fitting_reply": n_unmatched}


def test_stored_model_is_evaluated_on_full_table(spark, awkward_dir, tmp_path, network):
    monthly_metrics_df = scoring.evaluate_stored_model(
        spark, awkward_dir, str(tmp_path)
    )
    scored_rows = [
        {**row, **network(row), "model_name": "stored"}
        for row in load(awkward_dir, "shipments")
    ]
    report_df = spark.read.parquet(str(current(tmp_path / "holdout") / "class_report"))
    assert_same_rows(
        report_df,
        run_duckdb_sql(
            evaluation_sql.CLASS_REPORT,
            write_tables(tmp_path / "whole", scores=scored_rows),
        ),
    )

    months_as_splits = [
        {**row, "split_name": str(row["report_month"])} for row in scored_rows
    ]
    monthly_sql = f"""
        SELECT split_name::INT AS report_month, * EXCLUDE (model_name, split_name)
        FROM ({evaluation_sql.MODEL_EVALUATION})
    """
    assert_same_rows(
        monthly_metrics_df,
        run_duckdb_sql(
            monthly_sql, write_tables(tmp_path / "monthly", scores=months_as_splits)
        ),
    )


@pytest.mark.parametrize("size", [2, 1000])
def test_spot_check(spark, awkward_dir, tmp_path, network, size):
    shipments = load(awkward_dir, "shipments")
    labelled = {
        r["shipment_id"]: r
        for r in shipments
        if r["y_be_delayed"] in (0, 1) and r["y_dpd_delayed"] in CLASSES
    }
    sample = to_records(
        scoring.holdout_spot_check(spark, awkward_dir, str(tmp_path), size)
    )
    expected = [
        {
            "shipment_id": shipment_id,
            "y_be_delayed": labelled[shipment_id]["y_be_delayed"],
            "y_one_hot": [
                int(label == labelled[shipment_id]["y_dpd_delayed"])
                for label in CLASSES
            ],
            **network(labelled[shipment_id]),
        }
        for shipment_id in {row["shipment_id"] for row in sample}
    ]
    errors = {
        "mae_binary": float(
            np.mean([abs(row["y_be_delayed"] - row["proba_delay"]) for row in expected])
        ),
        "mae_classes": float(
            np.mean(
                [
                    abs(np.subtract(row["y_one_hot"], row["dpd_delay"]))
                    for row in expected
                ]
            )
        ),
    }
    assert len(sample) == min(size, len(labelled))
    assert_same_rows(sample, [row | errors for row in expected])
    document = read_json(current(tmp_path / "spot_check") / "response.json")
    assert document["target"] == TARGET and len(document["prediction"]) == len(sample)
