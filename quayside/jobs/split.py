"""Jobs that split data into training, validation and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.jobs.summary import report
from quayside.operators.preparation import (
    bill_features,
    explode_containers,
    modelled_bills,
)
from quayside.operators.splits import SPLIT_COLUMN, SplitPolicy, split_sizes
from quayside.sources.tables import write_table
from quayside.sources.versions import new_version
from quayside.workspace import scratch_space


def _publish_split(split_df: DataFrame, output_dir: str) -> DataFrame:
    spark = split_df.sparkSession
    with new_version(spark, f"{output_dir}/split") as version_dir:
        written_df = write_table(
            split_df, f"{version_dir}/rows", partition_by=[SPLIT_COLUMN]
        )
        report(spark, version_dir, split_sizes(written_df))
        return written_df


def split_table(
    df: DataFrame, policy: SplitPolicy, key: Sequence[str], output_dir: str
) -> DataFrame:
    """Assign splits, publish the full rows to ``split`` under ``rows/split_name=NAME``, and return them."""
    return _publish_split(policy.assign(df, key), output_dir)


def split_bills(bills: DataFrame, policy: SplitPolicy, output_dir: str) -> DataFrame:
    """Build model rows from raw bills and split them like :func:`split_table`, with ratios applied to whole bills.

    Containers on the same bill share their targets and nearly all features, so keeping them in one
    split prevents data leakage between the training and test sets.
    """
    with scratch_space(bills.sparkSession) as scratch:
        features_df = scratch.store(bill_features(modelled_bills(bills)), "bills")
        return _publish_split(
            explode_containers(
                policy.assign(features_df, ["bill_id"]), ["bill_id", SPLIT_COLUMN]
            ),
            output_dir,
        )
