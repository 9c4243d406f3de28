"""Test helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.schema import TABLE_SCHEMAS, to_ddl

NAN = float("nan")
INF = float("inf")
NOON = datetime(2023, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}

# Default column values for test rows; other unspecified columns are null.
_DEFAULTS = {
    "bills": {
        "delivered_at": NOON,
        "report_month": 202101,
        "vessel_type": "container_ship",
    },
    "shipments": {"report_month": 202101, "weight_kg": 1000.0, "y_be_delayed": 1},
    "scores": {
        "model_name": "m",
        "split_name": "test",
        "report_month": 202101,
        "y_be_delayed": 1,
    },
    "requests": {"received_at": NOON},
    "replies": {"replied_at": NOON},
    "run_metrics": {
        "run_id": "r",
        "experiment_id": "e",
        "metric": "val_loss",
        "ts": 0,
        "step": 0,
    },
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. A leading bigint ID column defaults to the row index."""
    schema = TABLE_SCHEMAS[name]
    first_column, first_type = next(iter(schema.items()))
    records = [
        {
            **({first_column: index} if first_type == "bigint" else {}),
            **_DEFAULTS.get(name, {}),
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each named table's rows to a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_records(data: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return (
        data.to_pylist() if isinstance(data, pa.Table) else [dict(row) for row in data]
    )


def current(output_dir: Path) -> Path:
    """Return the directory of the latest committed version in `output_dir`."""
    committed_dirs = (
        marker.parent for marker in output_dir.glob("version=*/_FINISHED")
    )
    return max(
        committed_dirs,
        key=lambda version_dir: int(version_dir.name.removeprefix("version=")),
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_json(path: Path) -> dict:
    return json.loads(path.read_text())


def read_text_lines(output_dir: Path) -> list[str]:
    """Return the lines of all Spark part files under `output_dir`."""
    return [
        line
        for path in sorted(output_dir.rglob("part-*"))
        for line in path.read_text().split("\n")[:-1]
    ]


def _sort_key(row: Mapping) -> tuple:
    """Build a sort key with exact values first, so floating-point rounding errors cannot reorder rows."""
    values = list(row.values())
    exact_values = [
        repr(value) for value in values if isinstance(value, str | int | None)
    ]
    return (
        exact_values,
        [f"{value + 0.0:.6e}" for value in values if isinstance(value, float)],
        repr(values),
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows and columns. Column order matters; row order does not."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def compute_pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing the scores of every positive/negative pair."""
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(np.sign(score_diffs) + 1) / 2)
