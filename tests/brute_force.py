"""Row-by-row Python reference implementations of request parsing and model inference."""

import json
import math
import re

import numpy as np

from quayside.schema import FEATURES, TEXT_FEATURES, UNKNOWN_TOKEN, WEIGHT
from tests.support import load


class _ValidationError(Exception):
    """Raised when a request body does not match its format's schema or contains an invalid value."""


def _require_type(value, expected_type: type):
    if type(value) is not expected_type:
        raise _ValidationError
    return value


def _cast_value(feature: str, value):
    if feature != WEIGHT:
        return str(value) if type(value) is int else _require_type(value, str)
    is_numeric_str = type(value) is str and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII
    )
    if not (is_numeric_str or type(value) in (int, float)) or not math.isfinite(
        float(value)
    ):
        raise _ValidationError
    return float(value)


def _first_value(feature: str, instance: dict):
    values = [
        _cast_value(feature, value)
        for value in _require_type(instance.get(feature, []), list)
    ]
    return values[0] if values else None


def _extract_value_lists(payload_format: str, payload) -> list[dict]:
    """Normalize a payload to one dict per instance, mapping each feature name to a list of values."""
    if payload_format in ("list", "instances"):
        return [
            _require_type(instance, dict) for instance in _require_type(payload, list)
        ]
    if payload_format == "dataframe_records":
        pairs = [
            _require_type(record, dict).items()
            for record in _require_type(payload, list)
        ]
    elif payload_format == "inputs":
        columns = {
            name: _require_type(values, list)
            for name, values in _require_type(payload, dict).items()
            if name in FEATURES
        }
        pairs = [zip(columns, row) for row in zip(*columns.values(), strict=True)]
    else:
        column_names = [
            _require_type(name, str)
            for name in _require_type(_require_type(payload, dict).get("columns"), list)
        ]
        pairs = [
            zip(column_names, _require_type(row, list), strict=True)
            for row in _require_type(payload.get("data"), list)
        ]
    return [{name: [value] for name, value in instance} for instance in pairs]


def parse(body: str | None) -> tuple[str, str | None, list[dict] | None]:
    """Parse a request body into (validation status, payload format, instances)."""
    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return "not_json", None, None
    payloads_by_format = {"list": document} if isinstance(document, list) else {}
    if isinstance(document, dict):
        format_keys = ("instances", "inputs", "dataframe_records", "dataframe_split")
        payloads_by_format = {
            key: document[key] for key in format_keys if key in document
        }
    if len(payloads_by_format) != 1:
        return "unknown_form", None, None
    ((payload_format, payload),) = payloads_by_format.items()
    try:
        instances = [
            {name: _first_value(name, instance) for name in FEATURES}
            for instance in _extract_value_lists(payload_format, payload)
        ]
    except (_ValidationError, ValueError):
        return "bad_fields", payload_format, None
    return "ok", payload_format, instances


def load_parsed_requests(data_dir: str) -> dict[int, tuple]:
    return {
        request["request_id"]: parse(request["body"])
        for request in load(data_dir, "requests")
    }


def load_valid_requests(data_dir: str) -> dict[int, list[dict]]:
    return {
        request_id: instances
        for request_id, (status, _, instances) in load_parsed_requests(data_dir).items()
        if status == "ok"
    }


def filled(row: dict) -> dict:
    weight = (
        row[WEIGHT] if row[WEIGHT] is not None and math.isfinite(row[WEIGHT]) else 0.0
    )
    return {
        WEIGHT: weight,
        **{
            name: UNKNOWN_TOKEN if row[name] is None else row[name]
            for name in TEXT_FEATURES
        },
    }


class ReferenceNetwork:
    def __init__(self, data_dir: str) -> None:
        rows = load(data_dir, "model_weights")
        self.tensors = {row["tensor_name"]: np.array(row["matrix"]) for row in rows}
        self.tokens = {
            row["tensor_name"].split("/")[0]: row["tokens"]
            for row in rows
            if row["tokens"]
        }

    def _linear(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        return (
            inputs @ self.tensors[f"{layer}/kernel"] + self.tensors[f"{layer}/bias"][0]
        )

    def _norm(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        gamma, beta, mean, variance = (
            self.tensors[f"{layer}/{n}"][0]
            for n in ("gamma", "beta", "mean", "variance")
        )
        return gamma * (inputs - mean) / np.sqrt(variance + 0.001) + beta

    def __call__(self, row: dict) -> dict:
        row = filled(row)
        features = [
            (row[WEIGHT] - self.tensors["weight_kg/mean"][0])
            / np.sqrt(self.tensors["weight_kg/variance"][0])
        ]
        for name in TEXT_FEATURES:
            vocab = self.tokens[name]
            features.append(
                self.tensors[f"{name}/embedding"][
                    vocab.index(row[name]) + 1 if row[name] in vocab else 0
                ]
            )
        hidden = self._norm("norm_1", np.concatenate(features))
        for layer in ("dense_1", "dense_2"):
            hidden = self._linear(layer, hidden).clip(0)
        hidden = self._norm("norm_2", hidden)
        proba_delay = (1 + np.tanh(self._linear("proba_delay", hidden) / 2)) / 2
        class_head_input = np.append(
            self._linear("dense_3", hidden).clip(0), proba_delay
        )
        logits = self._linear("dpd_delay", self._norm("norm_3", class_head_input))
        exp_logits = np.exp(logits - logits.max())
        return {
            "proba_delay": float(proba_delay[0]),
            "dpd_delay": (exp_logits / exp_logits.sum()).tolist(),
        }
