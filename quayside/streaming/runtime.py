"""Shared helpers for streaming jobs: file sources, deduplication and query startup."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.schema import TABLE_SCHEMAS, to_ddl
from quayside.session import (
    SHUFFLE_PARTITIONS_SETTING,
    SMALL_ARROW_BATCHES,
    get_default_parallelism,
    is_local,
    overridden,
    get_shuffle_partitions,
)
from quayside.sources.request_files import load_requests

# Late data must always be processed, so no job sets a watermark and state is never evicted. RocksDB
# keeps state on disk, changelog checkpointing saves only each batch's changes, and row count tracking
# is disabled to avoid a read before every write.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Source and trigger options for a streaming job.

    With an ``interval`` such as ``"30 seconds"``, the job keeps running on a processing-time trigger.
    Otherwise it processes all available data and stops.
    """

    file_format: str = "parquet"
    interval: str | None = None
    max_files_per_batch: int = 1000


AVAILABLE_NOW = StreamOptions()


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Stream files from a directory or glob using the declared schema of ``table_name``."""
    reader = spark.readStream.option("maxFilesPerTrigger", options.max_files_per_batch)
    if table_name == "requests":
        return load_requests(reader, path, options.file_format)
    return reader.load(path, options.file_format, to_ddl(TABLE_SCHEMAS[table_name]))


def drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` already appeared in the current or previous Arrow batch, without a shuffle.

    A hot key appears in every batch, so it is emitted only once per task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = None
        for batch in batches:
            keys = pc.unique(batch[key])
            new_keys = (
                keys
                if previous_keys is None
                else keys.filter(pc.invert(pc.is_in(keys, previous_keys)))
            )
            previous_keys = keys
            yield batch.take(pc.index_in(new_keys, batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how far apart the duplicates arrive.

    Spark shuffles every duplicate to the task that holds the key's state, so deduplicate locally first to limit skew.
    """
    return drop_local_duplicates(stream_df, key).dropDuplicates([key])


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions, capped at the default parallelism in local mode.

    Each partition opens a RocksDB instance, and one machine gains nothing from more partitions than cores.
    """
    return (
        min(get_shuffle_partitions(spark), get_default_parallelism(spark))
        if is_local(spark)
        else get_shuffle_partitions(spark)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query with its checkpoint under ``output_dir``, so it resumes when restarted with the same directory."""
    spark_conf = (
        _STATE_STORE_CONFIG
        | SMALL_ARROW_BATCHES
        | {SHUFFLE_PARTITIONS_SETTING: str(get_state_partition_count(spark))}
    )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with overridden(spark, spark_conf):
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
