"""Tests for request replay, drift detection and column screening against plain Python reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from quayside.functions.cleaning import WHITESPACE
from quayside.operators.screening import SCREENED_COLUMNS
from quayside.plans import preparation, scoring, scoring_sql
from quayside.schema import BILL_READ_COLUMNS, FEATURES, UNKNOWN_TOKEN
from tests import brute_force
from tests.support import (
    assert_same_rows,
    load,
    to_records,
    run_duckdb_sql,
    write_tables,
)


def test_request_replay_matches_reference(spark, any_data_dir):
    valid_replies = run_duckdb_sql(
        f"FROM replies WHERE {scoring_sql.REPLY_IS_VALID} ORDER BY replied_at, reply_id",
        any_data_dir,
    )
    latest_replies = {
        (reply["request_id"], len(reply["dpd_delay"])): reply
        for reply in to_records(valid_replies)
    }
    network = brute_force.ReferenceNetwork(any_data_dir)
    expected = []
    for request_id, instances in brute_force.load_valid_requests(any_data_dir).items():
        comparison = [None] * 4
        if instances and (reply := latest_replies.get((request_id, len(instances)))):
            local = np.array(
                [
                    [scores["proba_delay"], *scores["dpd_delay"]]
                    for scores in map(network, instances)
                ]
            )
            remote = np.hstack([reply["proba_delay"], reply["dpd_delay"]])
            flips = (local[:, 0] > 0.5) != (remote[:, 0] > 0.5), local[:, 1:].argmax(
                1
            ) != remote[:, 1:].argmax(1)
            comparison = [
                reply["reply_id"],
                float(abs(local - remote).max()),
                *(int(flip.sum()) for flip in flips),
            ]
        columns = (
            "request_id",
            "n_instances",
            "reply_id",
            "max_gap",
            "n_flag_flips",
            "n_class_flips",
        )
        expected += (
            [dict(zip(columns, (request_id, len(instances), *comparison)))]
            if instances
            else []
        )
    assert_same_rows(scoring.replay_requests(spark, any_data_dir), expected)


def test_daily_drift_matches_reference(spark, any_data_dir):
    shipments = [brute_force.filled(row) for row in load(any_data_dir, "shipments")]
    request_days = {
        request["request_id"]: request["received_at"].date()
        for request in load(any_data_dir, "requests")
    }
    instances_by_day, expected = defaultdict(list), []
    for request_id, instances in brute_force.load_valid_requests(any_data_dir).items():
        for instance in instances:
            instances_by_day[request_days[request_id]].append(
                brute_force.filled(instance)
            )
    for feature in FEATURES:
        baseline_counts = Counter(row[feature] for row in shipments)
        for day, instances in instances_by_day.items():
            day_counts = Counter(instance[feature] for instance in instances)
            share_diffs = np.array(
                [
                    day_counts[value] / day_counts.total()
                    - baseline_counts[value] / len(shipments)
                    for value in sorted(day_counts + baseline_counts)
                ]
            )
            distance = (
                abs(share_diffs.cumsum()).max()
                if feature == "weight_kg"
                else abs(share_diffs).sum() / 2
            )
            expected.append(
                dict(
                    request_day=day,
                    feature=feature,
                    n_instances=day_counts.total(),
                    distance=float(distance),
                )
            )
    assert_same_rows(scoring.request_drift(spark, any_data_dir), expected)


def test_column_screening_matches_reference(spark, any_data_dir):
    bills = {}
    for bill in sorted(load(any_data_dir, "bills"), key=lambda bill: bill["bill_id"]):
        delay = bill["arrival_date_delay"]
        if (
            bill["vessel_type"] == "container_ship"
            and delay is not None
            and -360 < delay <= 360
        ):
            dedup_key = tuple(
                None if pd.isna(bill[name]) else bill[name]
                for name in BILL_READ_COLUMNS
            )
            bills.setdefault(dedup_key, bill)
    is_late = np.array([bill["arrival_date_delay"] > 0 for bill in bills.values()])
    is_train = np.array([bill["report_month"] < 202206 for bill in bills.values()])
    base_rate, expected = is_late[is_train].mean(), []
    for name in SCREENED_COLUMNS:
        values = np.array(
            [
                UNKNOWN_TOKEN if bill[name] is None else bill[name].strip(WHITESPACE)
                for bill in bills.values()
            ]
        )
        train_counts, late_counts = Counter(values[is_train]), Counter(
            values[is_train & is_late]
        )
        smoothed_rates = np.array(
            [
                (late_counts[value] + 20 * base_rate) / (train_counts[value] + 20)
                for value in values
            ]
        )
        per_bill_metrics = {
            "seen_share": np.isin(values, values[is_train]),
            "test_error": (smoothed_rates - is_late) ** 2,
            "baseline_error": (base_rate - is_late) ** 2,
        }
        means = {
            metric: None if is_train.all() else float(metric_values[~is_train].mean())
            for metric, metric_values in per_bill_metrics.items()
        }
        expected.append({"column_name": name, "n_values": len(train_counts), **means})
    assert len(expected) == 13
    assert_same_rows(preparation.screen_bill_columns(spark, any_data_dir), expected)


def test_metrics_are_null_without_baseline_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, bills=[], shipments=[], requests=[{"body": "[{}]"}]
    )
    assert [
        row.distance for row in scoring.request_drift(spark, input_dir).collect()
    ] == [None] * 9
    assert [
        row[1:] for row in preparation.screen_bill_columns(spark, input_dir).collect()
    ] == [(0, None, None, None)] * 13
