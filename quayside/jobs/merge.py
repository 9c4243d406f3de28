"""Incremental upserts of bill batches into a model table partitioned by month.

Each table version holds a full rewrite of the partitions that one batch changed. Its manifest maps
every month in the table to a partition path, so readers need only the latest manifest. Partitions
that it does not list are superseded and may be expired.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.preparation import (
    container_rows,
    modelled_bills,
    on_container_ship,
    with_fingerprint,
)
from quayside.schema import CONTAINER_KEY, MODEL_COLUMNS, to_ddl
from quayside.session import cached
from quayside.sources.ledger import read_manifest, write_manifest
from quayside.sources.tables import read_folders, write_table
from quayside.sources.versions import (
    get_current_version,
    list_committed_versions,
    new_version,
    list_numbered_folders,
)

log = logging.getLogger(__name__)

_MONTH = "report_month"
_BILL_KEYS = ("fingerprint", "bill_id")
_STORED_COLUMNS = {"fingerprint": "binary", **CONTAINER_KEY, **MODEL_COLUMNS}


def _read_stored_rows(
    spark: SparkSession, table_path: str, months: Collection[int] | None
) -> DataFrame:
    manifest = read_manifest(spark, get_current_version(spark, table_path))
    paths = (
        f"{table_path}/{path}"
        for month, path in manifest.items()
        if months is None or int(month) in months
    )
    return read_folders(
        spark, paths, to_ddl(_STORED_COLUMNS), basePath=table_path
    ).select(*_STORED_COLUMNS)


def _collect_months(df: DataFrame) -> list[int]:
    return sorted(df.agg(F.collect_set(_MONTH)).first()[0])


def read_merged_table(
    spark: SparkSession, table_path: str, months: Collection[int] | None = None
) -> DataFrame:
    """Read the model table maintained by :func:`merge_delivery`, optionally limited to ``months``."""
    return _read_stored_rows(spark, table_path, months).drop("fingerprint")


def list_superseded_partitions(spark: SparkSession, table_path: str) -> list[str]:
    """List partition paths in committed versions that the latest manifest no longer references."""
    versions = list(list_committed_versions(spark, table_path))
    active_paths = {
        f"{table_path}/{path}"
        for path in read_manifest(spark, next(iter(versions), None)).values()
    }
    all_paths = (
        path
        for version in versions
        for path in list_numbered_folders(spark, version, _MONTH).values()
    )
    return sorted(set(all_paths) - active_paths)


def _find_changed_bills(incoming_df: DataFrame, table_path: str) -> DataFrame:
    """Return incoming bills that are new or have a smaller ``bill_id`` than the stored copy."""
    existing_df = (
        _read_stored_rows(
            incoming_df.sparkSession, table_path, _collect_months(incoming_df)
        )
        .filter(F.col("container_pos") == 0)
        .select(
            F.col("fingerprint").alias("known_fingerprint"),
            F.col("bill_id").alias("known_id"),
        )
    )
    is_duplicate = F.expr("fingerprint = known_fingerprint AND bill_id >= known_id")
    return incoming_df.join(existing_df, is_duplicate, "left_anti")


def _overwrite_month_partitions(df: DataFrame, table_path: str) -> list[int]:
    """Overwrite the month partitions present in ``df`` and return those months."""
    spark = df.sparkSession
    manifest = read_manifest(spark, get_current_version(spark, table_path))
    with new_version(spark, table_path) as version_dir:
        # Rebalance to avoid small files while still splitting months too large for one task.
        write_table(df.hint("rebalance", _MONTH), version_dir, partition_by=[_MONTH])
        months = sorted(list_numbered_folders(spark, version_dir, _MONTH))
        name = version_dir.removeprefix(f"{table_path}/")
        write_manifest(
            spark,
            version_dir,
            manifest | {str(month): f"{name}/{_MONTH}={month}" for month in months},
        )
    return months


def _upsert_bills(incoming_df: DataFrame, table_path: str) -> list[int]:
    with cached(incoming_df), cached(
        _find_changed_bills(incoming_df, table_path)
    ) as changes:
        months = _collect_months(changes)
        if not months:
            return []
        unchanged = _read_stored_rows(
            incoming_df.sparkSession, table_path, months
        ).join(changes, "fingerprint", "left_anti")
        return _overwrite_month_partitions(
            unchanged.unionByName(container_rows(changes, keep=_BILL_KEYS)), table_path
        )


def merge_delivery(bills: DataFrame, table_path: str) -> list[int]:
    """Upsert a batch of bills into the model table and return the months that changed.

    A partition is rewritten when a bill is new or arrives with a smaller ``bill_id``. All changed
    partitions commit atomically and the merge is idempotent, so batches may arrive out of order or
    more than once, and an interrupted merge is safe to retry.
    """
    # Drop bills with a null month, since it is the partition key.
    dated_bills = bills.filter(F.col(_MONTH).isNotNull())
    incoming_df = with_fingerprint(modelled_bills(dated_bills))
    if get_current_version(bills.sparkSession, table_path):
        months = _upsert_bills(incoming_df, table_path)
    elif dated_bills.filter(on_container_ship()).select(_MONTH).first() is None:
        months = []
    else:
        # On the initial load every bill is new, so skip change detection and caching.
        months = _overwrite_month_partitions(
            container_rows(incoming_df, keep=_BILL_KEYS), table_path
        )
    log.info("delivery changed %d months of %s", len(months), table_path)
    return months
