"""Column names, class labels and table schemas."""

from collections.abc import Iterable, Mapping

# Placeholder for missing text values.
UNKNOWN_TOKEN = "(UNKNOWN)"
# The only vessel type that is modelled.
CONTAINER_SHIP = "container_ship"
# Seed for all random splits, samples and shuffles.
SEED = 42
# Rows per training batch and per request document.
BATCH_SIZE = 8184

# Delay classes and their bin edges in days: class i covers (edge i, edge i + 1].
CLASSES = ("[00]", "[01-03]", "[04-07]", "[08-14]", "[15-21]", "[22+]")
CLASS_EDGES = (-360, 0, 3, 7, 14, 21, 360)

WEIGHT = "weight_kg"
TEXT_FEATURES = (
    "ade_month",
    "carrier_code",
    "container_id_prefix",
    "container_type_of_service",
    "place_of_receipt",
    "port_of_lading",
    "port_of_unlading",
    "vessel_name",
)
FEATURES = (WEIGHT, *TEXT_FEATURES)

# The two targets, and the model outputs that predict them.
LATE_FLAG = "y_be_delayed"
DELAY_CLASS = "y_dpd_delayed"
LATE_SCORE = "proba_delay"
CLASS_SCORES = "dpd_delay"
TARGET_BY_OUTPUT = {LATE_SCORE: LATE_FLAG, CLASS_SCORES: DELAY_CLASS}

# Scored rows are evaluated per model and split.
SCORE_GROUP_COLUMNS = ("model_name", "split_name")

# Bill columns read during preparation. Together they form the deduplication key.
BILL_READ_COLUMNS = {
    "report_month": "int",
    "arrival_date_estimate": "timestamp_ntz",
    "arrival_date_delay": "double",
    "carrier_code": "string",
    "container_id": "string",
    "container_type_of_service": "string",
    "place_of_receipt": "string",
    "port_of_lading": "string",
    "port_of_unlading": "string",
    "vessel_name": "string",
    "vessel_type": "string",
    "weight_kg_outliers_off": "double",
}

BILL_COLUMNS = {
    "bill_id": "bigint",
    "delivered_at": "timestamp",
    **BILL_READ_COLUMNS,
    "carrier_name": "string",
    "consignee_name": "string",
    "consignee_address": "string",
    "notify_party_name": "string",
    "notify_party_address": "string",
    "shipper_name": "string",
    "shipper_address": "string",
    WEIGHT: "double",
}

# The columns of the model table, in alphabetical order.
MODEL_COLUMNS = {
    "ade_month": "string",
    "carrier_code": "string",
    "container_id_prefix": "string",
    "container_type_of_service": "string",
    "place_of_receipt": "string",
    "port_of_lading": "string",
    "port_of_unlading": "string",
    "report_month": "int",
    "vessel_name": "string",
    WEIGHT: "double",
    LATE_FLAG: "int",
    DELAY_CLASS: "string",
}

# Model table rows are keyed either by shipment ID or by bill ID and container position.
SHIPMENT_KEY = {"shipment_id": "bigint"}
CONTAINER_KEY = {"bill_id": "bigint", "container_pos": "int"}

TABLE_SCHEMAS = {
    "bills": BILL_COLUMNS,
    "shipments": SHIPMENT_KEY | MODEL_COLUMNS,
    "scores": {
        "row_id": "bigint",
        "model_name": "string",
        "split_name": "string",
        "report_month": "int",
        "carrier_code": "string",
        "port_of_unlading": "string",
        LATE_FLAG: "int",
        DELAY_CLASS: "string",
        LATE_SCORE: "double",
        CLASS_SCORES: "array<double>",
    },
    "requests": {"request_id": "bigint", "received_at": "timestamp", "body": "string"},
    "replies": {
        "reply_id": "bigint",
        "request_id": "bigint",
        "replied_at": "timestamp",
        LATE_SCORE: "array<array<double>>",
        CLASS_SCORES: "array<array<double>>",
    },
    "run_metrics": {
        "run_id": "string",
        "experiment_id": "string",
        "metric": "string",
        "ts": "bigint",
        "metric_value": "double",
        "step": "int",
    },
    "run_files": {"file_path": "string", "file_text": "string"},
    "feature_specs": {"data_period": "string", "spec_json": "string"},
    "model_weights": {
        "tensor_name": "string",
        "matrix": "array<array<double>>",
        "tokens": "array<string>",
    },
}


def to_ddl(
    column_types: Mapping[str, str], columns: Iterable[str] | None = None
) -> str:
    """Return a DDL schema string for the selected columns (all by default)."""
    names = list(column_types if columns is None else columns)
    unknown_columns = [name for name in names if name not in column_types]
    if unknown_columns:
        raise ValueError(
            f"unknown columns {unknown_columns}; the declared ones are {list(column_types)}"
        )
    return ", ".join(f"`{name}` {column_types[name]}" for name in names)
