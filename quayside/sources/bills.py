"""Readers for raw bill-of-lading files from the data provider."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cleaning import nan_to_null
from quayside.schema import BILL_COLUMNS, to_ddl
from quayside.session import run_concurrently
from quayside.sources import files

log = logging.getLogger(__name__)


def _validate_file_schema(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> None:
    """Check that the file exists and has ``columns``; an explicit schema silently reads missing ones as null."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"bill file {path} does not exist")
    file_columns = spark.read.parquet(path).columns
    missing_columns = [name for name in columns if name not in file_columns]
    if missing_columns:
        raise ValueError(f"bill file {path} lacks the columns {missing_columns}")


def read_bills(
    spark: SparkSession, paths: Sequence[str], columns: Iterable[str] | None = None
) -> DataFrame:
    """Read the selected columns (all by default) from Parquet datasets, matching columns by name."""
    if not paths:
        raise ValueError("no bill files to read")
    columns = list(columns or BILL_COLUMNS)
    schema = to_ddl(BILL_COLUMNS, columns)
    run_concurrently(
        spark, *(partial(_validate_file_schema, spark, path, columns) for path in paths)
    )
    return spark.read.schema(schema).parquet(*paths)


def read_bill_archive(
    spark: SparkSession,
    archive_dir: str,
    source_names: Sequence[str] | None = None,
    columns: Iterable[str] | None = None,
    *,
    drop_repeats: bool = True,
) -> DataFrame:
    """Read and union the named datasets in a directory (all by default), usually one per year.

    The ``source_name`` column records each row's source dataset. With ``drop_repeats``, NaN is converted
    to null and rows are deduplicated on the selected columns, keeping the source name that sorts first.
    """
    if source_names is None:
        source_names = list(files.list_names(spark, archive_dir))
    if not source_names:
        raise FileNotFoundError(f"no bill files in {archive_dir}")
    columns = list(columns or BILL_COLUMNS)

    def read_source(name: str) -> DataFrame:
        return read_bills(spark, [f"{archive_dir}/{name}"], columns).withColumn(
            "source_name", F.lit(name)
        )

    source_dfs = run_concurrently(
        spark, *(partial(read_source, name) for name in sorted(set(source_names)))
    )
    bills_df = reduce(DataFrame.unionByName, source_dfs)
    log.info("loaded %d rows from %d bill files", bills_df.count(), len(source_dfs))
    if not drop_repeats:
        return bills_df
    nan_to_null_exprs = {
        name: nan_to_null(name) for name in columns if BILL_COLUMNS[name] == "double"
    }
    return (
        bills_df.withColumns(nan_to_null_exprs)
        .groupBy(*columns)
        .agg(F.min("source_name").alias("source_name"))
    )
