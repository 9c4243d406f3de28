"""Queries that split, sample and batch the model table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.split import split_bills, split_table
from quayside.operators import splits
from quayside.operators.ordering import select_at_positions
from quayside.operators.sampling import sample_exact, shuffle_into_batches
from quayside.operators.splits import SPLIT_COLUMN, SplitPolicy
from quayside.schema import CONTAINER_KEY, DELAY_CLASS, LATE_FLAG
from quayside.sources.tables import read_table
from quayside.workspace import resolve_output_dir

_KEY = ("shipment_id",)


def _split_and_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    policy: SplitPolicy,
    *shown: str
) -> DataFrame:
    split_df = split_table(
        read_table(spark, data_dir, "shipments"),
        policy,
        _KEY,
        resolve_output_dir(spark, output_dir),
    )
    return split_df.select(*_KEY, *shown, SPLIT_COLUMN)


def split_final_stratified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split 99/1 for the release model, stratified by delay class."""
    return _split_and_store(
        spark, data_dir, output_dir, splits.RELEASE_SPLIT, DELAY_CLASS
    )


def split_three_way_by_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split 81/9/10, stratified by delay class."""
    return _split_and_store(
        spark, data_dir, output_dir, splits.THREE_WAY_BY_CLASS, DELAY_CLASS
    )


def split_three_way_by_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split 81/9/10, stratified by the late flag."""
    return _split_and_store(
        spark, data_dir, output_dir, splits.THREE_WAY_BY_FLAG, LATE_FLAG
    )


def split_unstratified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split 68/12/20 without stratification."""
    return _split_and_store(spark, data_dir, output_dir, splits.UNSTRATIFIED)


def split_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split chronologically: train on earlier months, validate on one month and test on the next."""
    return _split_and_store(
        spark, data_dir, output_dir, splits.LATEST_MONTHS, "report_month"
    )


def split_by_bill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw bills 81/9/10, stratified by delay class, keeping each bill's containers in the same split."""
    split_df = split_bills(
        read_table(spark, data_dir, "bills"),
        splits.THREE_WAY_BY_CLASS,
        resolve_output_dir(spark, output_dir),
    )
    return split_df.select(*CONTAINER_KEY, DELAY_CLASS, SPLIT_COLUMN)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out rows whose features duplicate a training row, for the random and month-based splits."""
    policies = {name: splits.POLICIES[name] for name in ("by_class", "by_month")}
    return splits.count_leaked_rows(
        read_table(spark, data_dir, "shipments"), policies, _KEY
    )


def sample_shipments(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Return a uniform random sample of an exact size."""
    return sample_exact(read_table(spark, data_dir, "shipments"), size, _KEY)


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly order the whole table and return each row's position and training batch."""
    batches = shuffle_into_batches(read_table(spark, data_dir, "shipments"), _KEY)
    return batches.select(*_KEY, "shuffle_pos", "batch_no", LATE_FLAG, DELAY_CLASS)


def rows_by_position(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 1, 2, 41)
) -> DataFrame:
    """Return the rows at the given positions when ordered by shipment ID."""
    shipments = read_table(spark, data_dir, "shipments")
    return select_at_positions(shipments, _KEY, "row_pos", positions).select(
        "row_pos", *shipments.columns
    )
