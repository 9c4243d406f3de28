"""Edge-case test tables. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from quayside.schema import CLASSES, TEXT_FEATURES
from tests.support import INF, NAN, NOON

TEXTS = (
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "(UNKNOWN)",
        "!",
        "#note",
        "OSLO",
        "oslo",
        " OSLO",
        "OSLO\t",
    ),
    *(
        "\N{NO-BREAK SPACE}OSLO\N{IDEOGRAPHIC SPACE}",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash",
        "ends\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "OSLO\r\n",
        "1:2",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
    ),
    *(
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{SHIP}",
    ),
)
DELAYS = (
    None,
    NAN,
    -INF,
    -361.0,
    -360.0,
    -359.0,
    -0.0,
    0.0,
    0.5,
    3.0,
    3.5,
    7.0,
    14.0,
    21.0,
    22.0,
    360.0,
    361.0,
    INF,
)
CONTAINERS = (
    *(
        None,
        "",
        "NA",
        "0",
        "00",
        "1234",
        " ABC1",
        "AB-12",
        "ABCU12 34",
        "NA123",
        "abcu007",
        "A1, B2,C3, ",
    ),
    *("ABCU1, ABCU1", ", ", "ABCU\N{ARABIC-INDIC DIGIT THREE}4"),
)
SCORES = (
    None,
    NAN,
    -0.1,
    -0.0,
    0.0,
    1e-9,
    0.07,
    0.1,
    0.3,
    0.5,
    0.7,
    100 / 199,
    1 - 1e-12,
    1.0,
    1.1,
    INF,
)
CLASS_SCORES = (
    *(
        None,
        [],
        [0.5, 0.5],
        [0.0] * 6,
        [0.1] * 7,
        [0.1, 0.4, 0.4, 0.1, 0.0, 0.0],
        [0.0, 0.0, 0.0, 0.0, 0.0, 1.0],
    ),
    *(
        [0.5, 0.5, 0.0, 0.0, 0.0, 0.0],
        [None] + [0.2] * 5,
        [NAN] + [0.2] * 5,
        [1.5] + [0.0] * 5,
    ),
)
MONTHS = (201901, 202012, 202205, 202206, 202207, 202208)

# Pairs of (request body, expected validation status).
BODIES = (
    (None, "not_json"),
    ("", "not_json"),
    (" ", "not_json"),
    ("weight_kg=1&ade_month=MAY", "not_json"),
    ('[{"weight_kg": [1]}', "not_json"),
    ("[] []", "not_json"),
    ("[]]", "not_json"),
    ("[],1", "not_json"),
    ("[],1] trailing", "not_json"),
    ("[{},]", "not_json"),
    ("[{'weight_kg': [1]}]", "not_json"),
    ('[{"weight_kg": [NaN]}]', "not_json"),
    ('[{"weight_kg": [01]}]', "not_json"),
    ("null", "unknown_form"),
    ("7", "unknown_form"),
    ('"[]"', "unknown_form"),
    ("{}", "unknown_form"),
    ('{"Instances": []}', "unknown_form"),
    ('{"instances": [], "inputs": null}', "unknown_form"),
    ('{"instances": null}', "bad_fields"),
    ('{"instances": {}}', "bad_fields"),
    ('{"instances": "[]"}', "bad_fields"),
    ("[null]", "bad_fields"),
    ("[[]]", "bad_fields"),
    ('[{}, "{}"]', "bad_fields"),
    ('[{"weight_kg": 1}]', "bad_fields"),
    ('[{"weight_kg": null}]', "bad_fields"),
    ('[{"weight_kg": [null]}]', "bad_fields"),
    ('[{"weight_kg": [true]}]', "bad_fields"),
    ('[{"weight_kg": [[1]]}]', "bad_fields"),
    ('[{"weight_kg": [1e999]}]', "bad_fields"),
    ('[{"weight_kg": ["NaN"]}]', "bad_fields"),
    ('[{"weight_kg": ["1d"]}]', "bad_fields"),
    ('[{"weight_kg": ["12 kg"]}]', "bad_fields"),
    ('[{"weight_kg": [1, ""]}]', "bad_fields"),
    ('[{"vessel_name": [1.0]}]', "bad_fields"),
    ('[{"vessel_name": [false]}]', "bad_fields"),
    ('[{"vessel_name": [{"name": "A"}]}]', "bad_fields"),
    ('{"inputs": []}', "bad_fields"),
    ('{"inputs": {"weight_kg": 1}}', "bad_fields"),
    ('{"inputs": {"weight_kg": null}}', "bad_fields"),
    ('{"inputs": {"weight_kg": [1], "ade_month": []}}', "bad_fields"),
    ('{"dataframe_records": {"weight_kg": 1}}', "bad_fields"),
    ('{"dataframe_records": [{"weight_kg": [1]}]}', "bad_fields"),
    ('{"dataframe_records": [{"vessel_name": []}]}', "bad_fields"),
    ('{"dataframe_split": {"columns": ["weight_kg"]}}', "bad_fields"),
    ('{"dataframe_split": {"data": []}}', "bad_fields"),
    ('{"dataframe_split": {"columns": ["weight_kg"], "data": [[1, 2]]}}', "bad_fields"),
    ('{"dataframe_split": {"columns": ["weight_kg"], "data": [1]}}', "bad_fields"),
    (" [ ]\r\n", "ok"),
    ("[{}, {}]", "ok"),
    ('{"instances": [], "note": 1}', "ok"),
    ('{"instances": 1, "instances": [{}]}', "ok"),
    ('[{"weight_kg": [], "other": null, "Vessel_Name": 1}]', "ok"),
    ('[{"weight_kg": [null], "weight_kg": ["-2.50", 3]}]', "ok"),
    (
        '[{"weight_kg": [1e308], "vessel_name": [-12, "B"], "carrier_code": [12345678901234567890123]}]',
        "ok",
    ),
    (
        '[{"weight_kg": [0.1234567890123456789], "vessel_name": [" a\\"b\\\\c\\n"]}]',
        "ok",
    ),
    ('{"inputs": {}}', "ok"),
    ('{"inputs": {"weight_kg": [1, "2"], "other": [1]}}', "ok"),
    ('{"dataframe_split": {"columns": [], "data": [[], []]}}', "ok"),
    (
        '{"dataframe_split": {"data": [[null, {}, 5]], "columns": ["weight_kg", "other", "weight_kg"]}}',
        "ok",
    ),
)


def _generate_bills(rng: random.Random) -> list[dict]:
    arrival_estimates = (
        None,
        datetime(2020, 12, 31, 23, 59, 59, 999999),
        datetime(2021, 1, 1),
        datetime(2021, 5, 9),
    )
    bills = [
        {
            **{name: rng.choice(TEXTS) for name in TEXT_FEATURES},
            "report_month": rng.choice(MONTHS),
            "arrival_date_estimate": rng.choice(arrival_estimates),
            "arrival_date_delay": rng.choice(DELAYS),
            "container_id": rng.choice(CONTAINERS),
            "vessel_type": rng.choice(
                ["container_ship"] * 6 + [None, "Container_ship", "container_ship "]
            ),
            "weight_kg_outliers_off": rng.choice([None, NAN, 0.0, 912.5]),
        }
        for _ in range(150)
    ]
    bills += [
        {"arrival_date_delay": delay, "weight_kg_outliers_off": delay}
        for delay in (None, NAN, 0.0, -0.0)
    ]
    bills += [
        {"arrival_date_estimate": datetime(2021, 1, 1, microsecond=n)} for n in (1, 2)
    ]
    bills += [{"port_of_lading": "A"}, {"port_of_unlading": "A"}] + [
        {"vessel_name": "BUSY"}
    ] * 80
    rng.shuffle(bills)
    bills_with_ids = [
        {
            **bill,
            "bill_id": 1000 - 3 * i,
            "delivered_at": NOON - timedelta(days=rng.randrange(600)),
        }
        for i, bill in enumerate(bills)
    ]
    return bills_with_ids + bills_with_ids[:20]


def _generate_shipments(rng: random.Random) -> list[dict]:
    carrier_codes = [text for text in TEXTS if text not in (None, "(UNKNOWN)")]
    return [
        {
            **{name: rng.choice(TEXTS) for name in TEXT_FEATURES},
            "shipment_id": shipment_id,
            "carrier_code": rng.choice(carrier_codes),
            "vessel_name": f"V{rng.randrange(120)}",
            "report_month": rng.choice(MONTHS),
            "weight_kg": rng.choice(
                [NAN, INF, -INF, 0.0, 0.1 + 0.2, 1e-300, rng.uniform(0, 9e4)]
            ),
            "y_be_delayed": rng.choice([0, 0, 1, 1, 1, 2]),
            "y_dpd_delayed": rng.choice(
                [*CLASSES[:5], *CLASSES[:2], None, "", "[00] "]
            ),
        }
        for shipment_id in [*rng.sample(range(-500, 500), 240), 2**63 - 1, -(2**63)]
    ]


def _generate_scores(rng: random.Random) -> list[dict]:
    scores = [
        {
            "row_id": row_id,
            "model_name": model,
            "split_name": rng.choice(["train", "train", "val", "test"]),
            "report_month": rng.choice(MONTHS),
            "carrier_code": rng.choice(TEXTS[:7]),
            "port_of_unlading": rng.choice(TEXTS),
            "y_be_delayed": rng.choice([0, 0, 1, 1, 1, -1]),
            "y_dpd_delayed": rng.choice([*CLASSES[1:], None, "late"]),
            "proba_delay": rng.choice([rng.random(), rng.choice(SCORES)]),
            "dpd_delay": rng.choice(
                [[rng.random() for _ in CLASSES], rng.choice(CLASS_SCORES)]
            ),
        }
        for model in ("a", "B", "a/b=c")
        for row_id in rng.sample(range(200), 150)
    ]
    degenerate_scores = [
        {"row_id": 1, "model_name": "no scores"},
        {
            "row_id": 1,
            "model_name": "",
            "proba_delay": 0.5,
            "y_dpd_delayed": "[00]",
            "dpd_delay": [0.0] * 6,
        },
        *(
            {
                "row_id": n,
                "model_name": "never late",
                "y_be_delayed": 0,
                "proba_delay": n / 3,
            }
            for n in range(4)
        ),
    ]
    return scores + scores[:10] + degenerate_scores + [degenerate_scores[1]] * 1233


def _generate_requests(rng: random.Random) -> list[dict]:
    bodies = [body for body, _ in BODIES]
    bodies.append(
        json.dumps(
            [{"vessel_name": [text], "port_of_unlading": [text]} for text in TEXTS[1:]]
        )
    )
    requests = [
        {
            "request_id": i,
            "received_at": NOON + timedelta(minutes=15 * (i % 30)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return requests + rng.choices(requests, k=30)


def _generate_replies(rng: random.Random, requests: list[dict]) -> list[dict]:
    latencies_us = (-1, 0, 999, 1000, 3_600_000_000, 3_600_000_001)
    replies = []
    for request in requests * 4:
        n_predictions = rng.choice([0, 1, 1, 2])
        reply = {
            "request_id": rng.choice([request["request_id"]] * 9 + [-1]),
            "replied_at": request["received_at"]
            + timedelta(microseconds=rng.choice(latencies_us)),
            "proba_delay": [[rng.random()] for _ in range(n_predictions)],
            "dpd_delay": [
                [rng.random() for _ in CLASSES] for _ in range(n_predictions)
            ],
        }
        if rng.random() < 0.3:
            malformed_scores = rng.choice(
                [
                    None,
                    [None],
                    [[]],
                    [[NAN]],
                    [[None]],
                    [[0.1] * 5 + [NAN]],
                    [[0.1, 0.2]],
                ]
            )
            reply[rng.choice(["proba_delay", "dpd_delay"])] = malformed_scores
        replies.append(reply)
    return replies


def _generate_run_metrics(rng: random.Random) -> list[dict]:
    metrics = [
        {
            "run_id": f"run{run}",
            "experiment_id": str(run % 3),
            "metric": rng.choice(
                ["val_loss"] * 4
                + ["loss", "loss", "val_", "val_val_loss", "interval_loss"]
            ),
            "ts": rng.choice([1, 2, -(2**63)]),
            "metric_value": rng.choice(
                [None, NAN, -0.5, 0.5, 0.5, 0.7, INF, round(rng.random(), 1)]
            ),
            "step": rng.randrange(-1, 14),
        }
        for run in range(40)
        for _ in range(run + 1)
    ]
    runs_without_values = [
        {"run_id": f"missing{n}", "step": step} for n in (3, 4, 5) for step in range(n)
    ]
    long_run = [
        {"run_id": "long", "step": 2 * step, "metric_value": abs(step - 700) / 1000}
        for step in range(900)
    ]
    return metrics + metrics[:30] + runs_without_values + long_run


def _generate_run_files() -> list[dict]:
    contents_by_path = {
        "e/r/metrics/val_loss": "0 0.5 0\n1 1e-3 1\r\n\r\n2 nan 2\n2 nan 2\n3 -.5 3\n4 5. 4",
        "e/missing3/metrics/val_loss": "0 nan 0\n",
        "e/r/metrics/broken": "1  2 3\n1 2\n1 2 3 4\n 1 2 3\n1 2 3 \n1.0 2 3\n1 NaN 3\n1 inf 3\n1 2d 3\n1 2 3\r",
        "e/r/metrics/too_large": "99999999999999999999 1 1\n1 1 3000000000\n1 1e999 1\n",
        "e/r/metrics/deeper/loss": "1 2 3\n",
        "e/r/metrics/": "1 2 3\n",
        "e//metrics/loss": "1 2 3\n",
        "e/r/artifacts/metrics/loss": "1 2 3\n",
        "e/r/meta.yaml": "old_status: 9\r\nstatus:  3 \r\nstatus: 4\nlifecycle_stage: \nstart_time: 5\nend_time: 12",
        "e/r/tags/run_name": " padded\n",
        "e/r/params/b": "",
        "e/r/params/B": "1\n",
        "e/r/params/_a": "x",
        "e/r/params/nested/c": "x",
        "e/s/meta.yaml": "status: 3.0\nstatus: 3\nstart_time:7\nend_time: null\n",
        "f/r/notes": "",
        "e/meta.yaml": "status: 1\n",
    }
    return [
        {"file_path": path, "file_text": text}
        for path, text in contents_by_path.items()
    ]


def _generate_feature_specs() -> list[dict]:
    latest_spec = {
        "x": ["weight_kg", "vessel_name", "month", "unfiled", "vessel_name"],
        "y": ["y_dpd_delayed"],
        "type_x": {
            "text": ["vessel_name", "weight_kg"],
            "numeric_float": ["weight_kg"],
            "categorical_int_w_vocab": {"month": [12, 1, 1]},
            "categorical_str_w_vocab": {
                "vessel_name": ["V9", "V1", "V9", "gone"],
                "port_of_lading": TEXTS[:0:-1],
            },
        },
        "type_y": {"multiclass": {"y_dpd_delayed": CLASSES}},
    }
    raw_specs = (
        "",
        "[]",
        '{"x": ["a"]}',
        '{"x": "a", "y": []}',
        '{"x": ["a"], "y": []} !',
        '{"x": ["a"], "y": []}',
    )
    older_specs = [
        {"data_period": f"201901-20200{i}", "spec_json": text}
        for i, text in enumerate(raw_specs)
    ]
    return [
        {"data_period": "201901-202112", "spec_json": json.dumps(latest_spec)},
        *older_specs,
    ]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    requests = _generate_requests(rng)
    return {
        "bills": _generate_bills(rng),
        "shipments": _generate_shipments(rng),
        "scores": _generate_scores(rng),
        "requests": requests,
        "replies": _generate_replies(rng, requests),
        "run_metrics": _generate_run_metrics(rng),
        "run_files": _generate_run_files(),
        "feature_specs": _generate_feature_specs(),
    }
