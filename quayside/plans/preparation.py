"""Queries for raw bill preparation and model table exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.export import export_holdout, export_model_table
from quayside.jobs.prepare import infer_period, prepare_period
from quayside.operators import bill_reports, preparation
from quayside.operators.screening import screen_columns
from quayside.operators.splits import LATEST_MONTHS
from quayside.schema import (
    BILL_READ_COLUMNS,
    DELAY_CLASS,
    LATE_FLAG,
    TABLE_SCHEMAS,
    WEIGHT,
)
from quayside.session import repartition_if_needed
from quayside.sources.csv_tables import read_csv, read_holdout
from quayside.sources.tables import read_table, table_path
from quayside.workspace import resolve_output_dir


def _read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "shipments"), ["shipment_id"]
    )


def prepare_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preparation job and return one row per container, with features and both delay targets."""
    period = infer_period(read_table(spark, data_dir, "bills"))
    return prepare_period(
        spark,
        [table_path(data_dir, "bills")],
        period,
        resolve_output_dir(spark, output_dir),
    ).table


def distinct_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bills, counting the source rows and distinct bill IDs in each group."""
    counts = (
        F.count("*").alias("n_rows"),
        F.count_distinct("bill_id").alias("n_bill_ids"),
    )
    bills_df = preparation.distinct_bills(read_table(spark, data_dir, "bills"), *counts)
    return bills_df.select("bill_id", *BILL_READ_COLUMNS, "n_rows", "n_bill_ids")


def bill_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bills into one row per container, with its owner prefix and serial number."""
    return preparation.list_containers(read_table(spark, data_dir, "bills"))


def bills_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the populated and missing value counts of each raw bill column."""
    return bill_reports.profile_columns(read_table(spark, data_dir, "bills"))


def preparation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts after each preparation stage."""
    return bill_reports.count_rows_by_stage(read_table(spark, data_dir, "bills"))


def unlabelled_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills that enter the model table without a delay class, with the reason for each."""
    return bill_reports.find_unlabelled_bills(read_table(spark, data_dir, "bills"))


def lateness_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of late containers and the delay class counts by port of unlading and month."""
    return bill_reports.lateness_by_port(read_table(spark, data_dir, "bills"))


def approx_lane_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay quantiles, in days, for each shipping lane."""
    return bill_reports.lane_delay_quantiles(read_table(spark, data_dir, "bills"))


def screen_bill_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each raw bill text column, including non-features, predicts lateness in later months."""
    return screen_columns(read_table(spark, data_dir, "bills"), LATEST_MONTHS.val_month)


def model_table_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model table to gzipped CSV and read it back."""
    path = export_model_table(
        _read_shipments(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return read_csv(spark, path, TABLE_SCHEMAS["shipments"])


def holdout_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a holdout set with one-hot encoded classes and read its targets back."""
    path = export_holdout(
        _read_shipments(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return read_holdout(spark, path).select(
        "shipment_id", WEIGHT, LATE_FLAG, "y_one_hot", DELAY_CLASS
    )
