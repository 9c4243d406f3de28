"""Preparation job that builds a period's model table and feature specification from its bill files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.summary import report
from quayside.operators.preparation import prepare
from quayside.operators.vocabulary import build_text_vocabulary
from quayside.schema import BILL_READ_COLUMNS, MODEL_COLUMNS
from quayside.session import run_concurrently
from quayside.sources.bills import read_bills
from quayside.sources.csv_tables import write_csv
from quayside.sources.feature_specs import FeatureSpec, write_spec
from quayside.sources.tables import write_table
from quayside.sources.versions import new_version

BILL_INPUT_COLUMNS = ("bill_id", *BILL_READ_COLUMNS)

_VOCABULARY = "vocabulary"


@dataclass(frozen=True)
class PreparationResult:
    table: DataFrame
    table_path: str
    csv_path: str
    spec_path: str
    vocabulary_path: str


def infer_period(df: DataFrame) -> str:
    """Return the range of months in ``df`` as ``yyyymm-yyyymm``."""
    min_month, max_month = df.agg(F.min("report_month"), F.max("report_month")).first()
    return "empty" if min_month is None else f"{min_month}-{max_month}"


def _period_folder(parent_dir: str, period: str) -> str:
    if not re.fullmatch(r"[\w-]+", period):
        raise ValueError(
            f"period {period!r} becomes part of file names; use letters, digits, '-' and '_'"
        )
    return f"{parent_dir}/{period}"


def _store_spec(
    df: DataFrame, period: str, version_dir: str
) -> tuple[FeatureSpec, str]:
    spec = FeatureSpec.of_model_table(
        build_text_vocabulary(df, f"{version_dir}/{_VOCABULARY}")
    )
    return spec, write_spec(spec, version_dir, period)


def publish_spec(
    df: DataFrame, period: str, output_dir: str
) -> tuple[FeatureSpec, str]:
    """Publish ``specification/PERIOD`` for an existing model table and return the spec and its JSON path."""
    with new_version(
        df.sparkSession, _period_folder(f"{output_dir}/specification", period)
    ) as version_dir:
        return _store_spec(df, period, version_dir)


def prepare_period(
    spark: SparkSession,
    bill_files: Sequence[str],
    period: str,
    output_dir: str,
    *,
    blank_as_missing: bool = False,
) -> PreparationResult:
    """Publish the model table, CSV export, vocabularies and feature specification to ``preparation/PERIOD``.

    The bills are shuffled once; the export and vocabularies are built from the written table. Rerunning
    the job replaces only that period's outputs.
    """
    period_dir = _period_folder(f"{output_dir}/preparation", period)
    bills = read_bills(spark, bill_files, BILL_INPUT_COLUMNS)
    with new_version(spark, period_dir) as version_dir:
        table_path = f"{version_dir}/model_table"
        csv_path = f"{version_dir}/model_table_csv"
        prepared_df = write_table(
            prepare(bills, blank_as_missing=blank_as_missing), table_path
        )
        (_, spec_path), rows_loaded, rows_written, _ = run_concurrently(
            spark,
            lambda: _store_spec(prepared_df, period, version_dir),
            bills.count,
            prepared_df.count,
            lambda: write_csv(prepared_df.select(*MODEL_COLUMNS), csv_path),
        )
        report(
            spark,
            version_dir,
            {"rows_loaded": rows_loaded, "rows_written": rows_written},
        )
        return PreparationResult(
            prepared_df, table_path, csv_path, spec_path, f"{version_dir}/{_VOCABULARY}"
        )
