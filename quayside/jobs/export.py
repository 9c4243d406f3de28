"""Jobs that export model tables for tools outside Spark."""

from pyspark.sql import DataFrame

from quayside.operators.requests import pack_requests
from quayside.sources.csv_tables import write_csv, write_holdout
from quayside.sources.documents import write_json_files
from quayside.sources.tables import write_table
from quayside.sources.versions import new_version


def export_model_table(df: DataFrame, output_dir: str) -> str:
    """Publish a model table as gzipped CSV to ``model_table_csv`` and return the version directory."""
    with new_version(df.sparkSession, f"{output_dir}/model_table_csv") as version_dir:
        write_csv(df, version_dir)
        return version_dir


def export_holdout(df: DataFrame, output_dir: str) -> str:
    """Publish holdout rows with one-hot labels as gzipped CSV to ``holdout_csv`` and return the version directory."""
    with new_version(df.sparkSession, f"{output_dir}/holdout_csv") as version_dir:
        write_holdout(df, version_dir)
        return version_dir


def export_requests(df: DataFrame, output_dir: str) -> DataFrame:
    """Publish a table of batches and one JSON request file per batch to ``request_export``; return the table."""
    with new_version(df.sparkSession, f"{output_dir}/request_export") as version_dir:
        batches = write_table(pack_requests(df), f"{version_dir}/batches")
        write_json_files(batches.select("body"), f"{version_dir}/documents")
        return batches
